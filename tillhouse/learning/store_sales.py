"""Daily order and revenue forecast per store: the recent rate times seasonal and weekday factors."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.learning.holdout import (
    Holdout,
    decayed_daily_rate,
    compute_seasonal_lift,
    compute_weekday_shares,
)
from tillhouse.operators.series import DateSpan

HALF_LIFE_DAYS = 60
# Order count at which a store's weekday distribution and the chain-wide prior have equal weight.
WEEKDAY_PRIOR_ORDERS = 1000.0


def _median_daily_order_values(orders: DataFrame) -> DataFrame:
    """Return each store's median daily average order `value`, which is robust to outlier orders."""
    mean = safe_divide(total("total_value"), F.count("*")).alias("mean")
    daily_means = orders.groupBy("store_name", "order_date").agg(mean)
    return daily_means.groupBy("store_name").agg(
        F.greatest(F.median("mean"), F.lit(0.0)).alias("value")
    )


def fit(orders: DataFrame, training: DateSpan, days: int) -> DataFrame:
    """Fit expected `orders` and typical order `value` per store and `weekday` for the next `days` days."""
    one = F.lit(1)
    lift = compute_seasonal_lift(orders, one, training, days, HALF_LIFE_DAYS)
    chain_shares = compute_weekday_shares(orders, one, training)
    store_shares = [
        (F.count_if(F.weekday("order_date") == weekday) + share * WEEKDAY_PRIOR_ORDERS)
        / (F.count("*") + WEEKDAY_PRIOR_ORDERS)
        for weekday, share in enumerate(chain_shares)
    ]
    stores = (
        orders.filter("store_name IS NOT NULL")
        .groupBy("store_name")
        .agg(
            (decayed_daily_rate(one, training, HALF_LIFE_DAYS) * lift * 7).alias(
                "weekly_orders"
            ),
            F.array(*store_shares).alias("shares"),
        )
    )
    with_order_values = stores.join(_median_daily_order_values(orders), "store_name")
    weekdays = with_order_values.select(
        "*", F.posexplode("shares").alias("weekday", "share")
    )
    return weekdays.selectExpr(
        "store_name", "weekday", "weekly_orders * share AS orders", "value"
    )


def predict(model: DataFrame, dates: DateSpan) -> DataFrame:
    """Predict expected orders and median revenue per store and date.

    The median minimizes absolute error. Assuming Poisson order counts and exponential order values, it
    is 0 when P(no orders) >= 0.5, and otherwise about half an order's value below the mean.
    """
    orders = F.col("orders")
    median_revenue = F.when(
        orders > math.log(2), (orders - 0.5) * F.col("value")
    ).otherwise(0.0)
    daily_forecast = model.withColumn("order_date", dates.each_date()).filter(
        "weekday(order_date) = weekday"
    )
    return daily_forecast.select(
        "store_name",
        "order_date",
        orders.alias("predicted_orders"),
        median_revenue.alias("predicted_revenue"),
    )


def evaluate(model: DataFrame, orders: DataFrame, holdout: Holdout) -> DataFrame:
    """Return holdout predictions with actuals and a baseline that repeats the last training week."""
    sales = orders.groupBy("store_name", "order_date").agg(
        F.count("*"), total("total_value")
    )
    actual = sales.toDF("store_name", "order_date", "actual_orders", "actual_revenue")
    last_week = DateSpan(holdout.training.last - timedelta(6), holdout.training.last)
    baseline = actual.filter(last_week.contains("order_date")).selectExpr(
        "store_name",
        "weekday(order_date) AS weekday",
        "actual_orders AS baseline_orders",
        "actual_revenue AS baseline_revenue",
    )
    return (
        predict(model, holdout.held_out)
        .join(holdout.held_out_rows(actual), ["store_name", "order_date"], "left")
        .withColumn("weekday", F.weekday("order_date"))
        .join(baseline, ["store_name", "weekday"], "left")
        .fillna(0)
    )
