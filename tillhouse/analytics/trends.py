"""Growth trends and short-term forecasts using least-squares linear regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import aggregate_orders
from tillhouse.functions.numbers import safe_divide, snap_to_zero
from tillhouse.functions.times import period_number
from tillhouse.operators.series import DateSpan, fit_linear_trends, forecast_trend
from tillhouse.storage.scratch import materialize


def _trend_direction(slope: Column) -> Column:
    return F.when(slope > 0, "growing").when(slope < 0, "declining").otherwise("flat")


def _explode_forecast_steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))


def compute_product_growth(dated_product_lines: DataFrame, span: DateSpan) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue."""
    slope = snap_to_zero(F.col("slope"))
    return fit_linear_trends(
        dated_product_lines, ["product_id"], "line_total", span, "month"
    ).select(
        "product_id",
        F.col("series_total").alias("revenue"),
        F.col("active_periods").alias("active_months"),
        slope.alias("slope"),
        _trend_direction(slope).alias("direction"),
    )


def compute_store_growth(orders: DataFrame) -> DataFrame:
    """Compute each store's weekly revenue trend, both absolute and relative to its weekly mean."""
    sales = materialize(
        aggregate_orders(orders, "store_name", "order_date").drop("item_count")
    )
    slope = snap_to_zero(F.col("slope"))
    mean = F.col("mean")
    return fit_linear_trends(
        sales, ["store_name"], "revenue", DateSpan.of(sales), "week"
    ).select(
        "store_name",
        snap_to_zero(mean).alias("mean_weekly_revenue"),
        slope.alias("slope"),
        snap_to_zero(F.when(mean > 0, slope / mean)).alias("weekly_growth"),
        _trend_direction(slope).alias("direction"),
    )


def forecast_revenue(orders: DataFrame, horizon_days: int) -> DataFrame:
    """Extrapolate the daily revenue trend over `horizon_days`. Forecasts may be negative."""
    sales = materialize(aggregate_orders(orders, "order_date").drop("item_count"))
    span = DateSpan.of(sales)
    days_ahead = F.col("days_ahead")
    trend = fit_linear_trends(sales, [], "revenue", span, "day").filter(
        "active_periods > 0"
    )
    # The sum of a linear trend over steps 1 to k equals k times its value at the midpoint.
    cumulative = forecast_trend(span, "day", (days_ahead + 1) / 2) * days_ahead
    return trend.withColumn("days_ahead", _explode_forecast_steps(horizon_days)).select(
        F.date_add(F.lit(span.last), days_ahead).alias("forecast_date"),
        "days_ahead",
        snap_to_zero(forecast_trend(span, "day", days_ahead)).alias("forecast_revenue"),
        snap_to_zero(cumulative).alias("cumulative_revenue"),
    )


def forecast_demand(
    dated_product_lines: DataFrame, span: DateSpan, horizon_days: int
) -> DataFrame:
    """Extrapolate each product's daily unit sales trend over `horizon_days`, with a lower bound of 0."""
    days_ahead = F.col("days_ahead")
    trends = fit_linear_trends(
        dated_product_lines, ["product_id"], "quantity", span, "day"
    )
    return trends.withColumn(
        "days_ahead", _explode_forecast_steps(horizon_days)
    ).select(
        "product_id",
        F.date_add(F.lit(span.last), days_ahead).alias("forecast_date"),
        snap_to_zero(F.coalesce("slope", F.lit(0.0))).alias("slope"),
        snap_to_zero(
            F.greatest(forecast_trend(span, "day", days_ahead), F.lit(0.0))
        ).alias("forecast_units"),
    )


def forecast_order_value(orders: DataFrame, horizon_weeks: int) -> DataFrame:
    """Extrapolate the trend in weekly average order value over `horizon_weeks`.

    Weeks without orders have no average and are excluded from the fit, but still count as elapsed time.
    """
    weekly_averages = (
        orders.filter("total_value IS NOT NULL")
        .groupBy(F.trunc("order_date", "week").alias("week"))
        .agg(safe_divide(F.sum("total_value"), F.count("*")).alias("value"))
        .withColumn("week_no", period_number("week", "week"))
    )
    trend = weekly_averages.agg(
        F.coalesce(F.regr_slope("value", "week_no"), F.lit(0.0)).alias("slope"),
        F.avg("value").alias("mean"),
        (F.max("week_no") - F.avg("week_no")).alias("centre_to_last"),
        F.max("week").alias("last_week"),
        F.count("*").alias("point_count"),
    )
    return (
        trend.filter("point_count > 0")
        .withColumn("weeks_ahead", _explode_forecast_steps(horizon_weeks))
        .select(
            F.expr("date_add(last_week, 7 * weeks_ahead) AS week_start"),
            "weeks_ahead",
            snap_to_zero(F.expr("mean + slope * (centre_to_last + weeks_ahead)")).alias(
                "forecast_value"
            ),
            snap_to_zero(F.col("slope")).alias("slope"),
            "point_count",
        )
    )
