"""Product demand forecast: order line rate times line size times a seasonal factor.

Line size is the geometric mean of the product's quantities. This preserves the scale of products
that always sell in bulk while limiting the effect of a one-off bulk order.

Seasonality is relative to the whole assortment: a product's share of sales around the same date in
previous years, compared with its overall share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.holdout import (
    PRIOR_COUNT,
    YEAR,
    Holdout,
    decayed_daily_rate,
    compute_seasonal_lift,
)
from tillhouse.operators.series import DateSpan

HALF_LIFE_DAYS = 240
# The seasonal window extends this many days before and after the forecast period.
SEASON_MARGIN_DAYS = 28


def fit(sales: DataFrame, training: DateSpan, days: int) -> DataFrame:
    """Fit each product's `daily_units` and `season` factor for the next `days` days."""
    one = F.lit(1)
    lift = compute_seasonal_lift(sales, one, training, days, HALF_LIFE_DAYS)
    days_ahead = F.datediff("order_date", F.lit(training.last))
    season_offset = F.pmod(days_ahead + SEASON_MARGIN_DAYS, F.lit(YEAR.days))
    season_lines = F.count_if(season_offset <= days + 2 * SEASON_MARGIN_DAYS)
    total_season_lines, total_lines = sales.agg(season_lines, F.count("*")).first()
    expected_season_lines = F.count("*") * (total_season_lines / max(total_lines, 1))
    line_size = F.exp(F.avg(F.log("quantity").cast("decimal(14,12)")))
    return sales.groupBy("product_id").agg(
        F.sum("quantity").alias("training_units"),
        (decayed_daily_rate(one, training, HALF_LIFE_DAYS) * line_size * lift).alias(
            "daily_units"
        ),
        ((season_lines + PRIOR_COUNT) / (expected_season_lines + PRIOR_COUNT)).alias(
            "season"
        ),
    )


def predict(model: DataFrame, days: int) -> DataFrame:
    """Predict each product's total units over `days` days."""
    expected = F.col("daily_units") * F.col("season") * days
    return model.select(
        "product_id", "training_units", expected.alias("predicted_units")
    )


def evaluate(model: DataFrame, sales: DataFrame, holdout: Holdout) -> DataFrame:
    """Return holdout predictions with actuals and a baseline of the mean training rate across products."""
    actual = (
        holdout.held_out_rows(sales)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("actual_units"))
    )
    mean_units = model.agg(F.avg("training_units")).scalar()
    evaluation = (
        predict(model, holdout.days).join(actual, "product_id", "left").fillna(0)
    )
    return evaluation.withColumn(
        "baseline_units", mean_units * holdout.days / max(holdout.training.days, 1)
    )
