"""Sales over time and by store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.times import hour_bucket, period_number, weekday_name
from tillhouse.model.extensions import with_returns_policy
from tillhouse.operators.joins import with_totals
from tillhouse.operators.ranking import with_global_rank
from tillhouse.operators.rows import last_of, explode_variants
from tillhouse.operators.series import fill_missing_dates

ORDER_METRICS = ("order_count", "item_count", "revenue")
MOVING_AVERAGE_DAYS = 7


def aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Group orders by `keys` and compute the `ORDER_METRICS`."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"),
        total("num_items").alias("item_count"),
        total("total_value").alias("revenue"),
    )


def month_start() -> Column:
    """Truncate `order_date` to the first day of the month."""
    return F.trunc("order_date", "month").alias("month_start")


def explode_periods(date_col: str, *grains: str) -> Column:
    """Generate one (`grain`, `period_start`) row per grain: day, week, month, year or all (null start)."""
    starts = {"day": F.col(date_col), "all": F.lit(None).cast("date")}
    return explode_variants(
        {
            "grain": grain,
            "period_start": (
                starts[grain] if grain in starts else F.trunc(date_col, grain)
            ),
        }
        for grain in grains
    )


def aggregate_by_period(orders: DataFrame) -> DataFrame:
    """Roll up daily order count, item count and revenue to each day, week and month that has orders."""
    daily_sales = aggregate_orders(orders, "order_date")
    periods = daily_sales.select(
        explode_periods("order_date", "day", "week", "month"), *ORDER_METRICS
    )
    return periods.groupBy("grain", "period_start").agg(
        *(F.sum(metric).alias(metric) for metric in ORDER_METRICS)
    )


def compute_average_order_value(orders: DataFrame) -> DataFrame:
    """Compute the average of non-null order values per month, per year and overall."""
    monthly_sales = orders.groupBy(month_start()).agg(
        F.count("*").alias("order_count"),
        F.count("total_value").alias("valued_orders"),
        total("total_value").alias("revenue"),
    )
    metrics = monthly_sales.columns[1:]
    default_overall_row = orders.sparkSession.sql("VALUES ('all', NULL, 0, 0, 0)")
    return (
        monthly_sales.select(
            explode_periods("month_start", "month", "year", "all"), *metrics
        )
        .union(default_overall_row)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .withColumn("average_value", safe_divide("revenue", "valued_orders"))
    )


def build_dense_daily_sales(orders: DataFrame) -> DataFrame:
    """Return daily order count and revenue from the first order to the last, including dates with no orders."""
    return fill_missing_dates(
        aggregate_orders(orders, "order_date").drop("item_count"), "order_date"
    )


def compute_weekday_profile(orders: DataFrame) -> DataFrame:
    """Compute mean order count and revenue per weekday (Monday = 0), including dates with no orders."""
    by_weekday = build_dense_daily_sales(orders).groupBy(
        F.weekday("order_date").alias("order_weekday"),
        weekday_name("order_date").alias("order_weekday_name"),
    )
    return by_weekday.agg(
        F.count("*").alias("day_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        safe_divide(F.sum("order_count"), F.count("*")).alias("mean_daily_orders"),
        safe_divide(F.sum("revenue"), F.count("*")).alias("mean_daily_revenue"),
    )


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with day-over-day change, seven-day moving average and running total."""
    # An unpartitioned window is safe here: there is one row per day, regardless of order volume.
    date_window = Window.orderBy("order_date")
    rolling_window = date_window.rowsBetween(1 - MOVING_AVERAGE_DAYS, Window.currentRow)
    prev_revenue = F.lag("revenue").over(date_window)
    return build_dense_daily_sales(orders).withColumns(
        {
            "revenue_change": F.col("revenue") - prev_revenue,
            "change_ratio": safe_divide(F.col("revenue") - prev_revenue, prev_revenue),
            "moving_average": safe_divide(
                F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
            ),
            "running_total": F.sum("revenue").over(date_window),
        }
    )


def compute_year_over_year(orders: DataFrame) -> DataFrame:
    """Compare each store's monthly revenue with the same month of the prior year, if it had orders then."""
    monthly_sales = aggregate_orders(orders, "store_name", month_start()).drop(
        "item_count"
    )
    store_window = Window.partitionBy("store_name").orderBy(
        period_number("month_start", "month")
    )
    prev_revenue = F.sum("revenue").over(store_window.rangeBetween(-12, -12))
    return monthly_sales.withColumns(
        {
            "previous_revenue": prev_revenue,
            "revenue_growth": F.when(
                prev_revenue > 0,
                safe_divide(F.col("revenue") - prev_revenue, prev_revenue),
            ),
        }
    )


def store_ranking(orders: DataFrame) -> DataFrame:
    """Rank stores by descending revenue, with revenue share. Orders with a null store form their own group."""
    store_sales = aggregate_orders(orders, "store_name")
    sort_order = [F.desc("revenue"), F.asc_nulls_last("store_name")]
    ranked = with_global_rank(
        store_sales, sort_order, "revenue_rank", running="revenue"
    )
    revenue_share = safe_divide("revenue", "grand_total").alias("revenue_share")
    return ranked.select(*store_sales.columns, revenue_share, "revenue_rank")


def aggregate_by_time_slot(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by store and time slot (morning, afternoon, night).

    The slot is derived from the order timestamp because `dim_time` may have no row for that hour.
    """
    slot_sales = aggregate_orders(
        orders, "store_name", hour_bucket("order_timestamp").alias("order_hour_bucket")
    )
    store_order_count = F.sum("order_count").over(Window.partitionBy("store_name"))
    return slot_sales.drop("item_count").withColumn(
        "order_share", safe_divide("order_count", store_order_count)
    )


def aggregate_by_status(orders: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate monthly order count and revenue by the status of each order's latest post, if any."""
    latest_statuses = posts.groupBy("order_id").agg(*last_of(["post_status"], "row_no"))
    status_sales = aggregate_orders(
        orders.join(latest_statuses, "order_id", "left"), month_start(), "post_status"
    )
    status_sales = status_sales.drop("item_count")
    totals = with_totals(status_sales, "order_count", {"month_orders": ["month_start"]})
    return totals.select(
        *status_sales.columns,
        safe_divide("order_count", "month_orders").alias("order_share"),
    )


def compute_gross_to_net(dated_lines: DataFrame) -> DataFrame:
    """Break down revenue per store and month: net revenue = gross sales - discounts - returns + adjustments."""
    discounts = total(
        F.col("line_subtotal") - F.col("line_total"), where=F.col("line_kind") == "sale"
    )
    return (
        with_returns_policy(dated_lines)
        .groupBy("store_name", month_start())
        .agg(
            (total("sold_amount") + discounts).alias("gross_sales"),
            discounts.alias("discounts"),
            total("returned_amount").alias("returned"),
            total("adjusted_amount").alias("adjustments"),
            total("line_total").alias("net_revenue"),
            total("line_tax").alias("tax"),
        )
    )
