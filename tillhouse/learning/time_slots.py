"""Chain-wide hourly order forecast: the recent rate times seasonal, weekday and hour-of-day factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.times import build_hour_key
from tillhouse.learning.holdout import (
    Holdout,
    decayed_daily_rate,
    compute_seasonal_lift,
    compute_weekday_shares,
)
from tillhouse.operators.series import DateSpan

HALF_LIFE_DAYS = 60
# Order count at which a weekday's hourly distribution and the whole-week prior have equal weight.
HOUR_PRIOR_ORDERS = 2000.0


def count_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Aggregate orders into the model's input: a `count` per `order_date` and `hour`."""
    return orders.groupBy(
        "time_id", "order_date", F.hour("order_timestamp").alias("hour")
    ).count()


def fit(hourly_counts: DataFrame, training: DateSpan, days: int) -> DataFrame:
    """Fit expected `orders` per `weekday` and `hour` for the next `days` days; empty if there are no orders."""
    count = F.col("count")
    lift = compute_seasonal_lift(hourly_counts, count, training, days, HALF_LIFE_DAYS)
    weekday_shares = F.lit(compute_weekday_shares(hourly_counts, count, training))
    totals = hourly_counts.agg(
        (decayed_daily_rate(count, training, HALF_LIFE_DAYS) * lift * 7).alias(
            "weekly_orders"
        ),
        total(count).alias("in_all"),
    )
    slots = (
        totals.filter("in_all > 0")
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    observed = hourly_counts.groupBy(
        F.weekday("order_date").alias("weekday"), "hour"
    ).agg(F.sum(count).alias("count"))
    slot_counts = slots.join(observed, ["weekday", "hour"], "left").fillna(0, ["count"])
    prior_share = F.expr("sum(count) OVER (PARTITION BY hour) / in_all")
    hour_share = (F.col("count") + prior_share * HOUR_PRIOR_ORDERS) / (
        F.expr("sum(count) OVER (PARTITION BY weekday)") + HOUR_PRIOR_ORDERS
    )
    expected = F.col("weekly_orders") * F.get(weekday_shares, "weekday") * hour_share
    return slot_counts.select("weekday", "hour", expected.alias("orders"))


def predict(model: DataFrame, dates: DateSpan) -> DataFrame:
    """Predict the order count for every hour in `dates`."""
    hourly_forecast = model.withColumn("day", dates.each_date()).filter(
        "weekday(day) = weekday"
    )
    return hourly_forecast.select(build_hour_key("day", "hour"), "orders").toDF(
        "time_id", "predicted_orders"
    )


def evaluate(model: DataFrame, hourly_counts: DataFrame, holdout: Holdout) -> DataFrame:
    """Return holdout predictions with actuals and a baseline of mean hourly orders in the training period."""
    actual = holdout.held_out_rows(hourly_counts).selectExpr(
        "time_id", "count AS actual_orders"
    )
    training_orders = holdout.training_rows(hourly_counts).agg(total("count")).scalar()
    evaluation = (
        predict(model, holdout.held_out).join(actual, "time_id", "left").fillna(0)
    )
    return evaluation.withColumn(
        "baseline_orders", training_orders / (24 * max(holdout.training.days, 1))
    )
