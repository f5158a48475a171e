"""Staff workload, assignment delay and reassignment metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import month_start
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.times import seconds_between
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import describe_integers, with_global_rank
from tillhouse.operators.rows import first_per_key
from tillhouse.storage.scratch import materialize


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Keep the first row per staff member and order. A reassigned order counts for each assignee."""
    keys = ["staff_id", "order_id"]
    df = assignments.select(
        *keys, "assignment_timestamp", "num_items", "total_value", "row_no"
    )
    return first_per_key(df.dropna(subset=keys), keys)


def rank_staff(assignments: DataFrame, staff: DataFrame) -> DataFrame:
    """Rank staff by number of orders handled, then by total order value."""
    workload = (
        deduplicate_assignments(assignments)
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("orders_handled"),
            total("num_items").alias("item_count"),
            total("total_value").alias("handled_value"),
        )
    )
    enriched = staff.select("staff_id", "staff_name_clean", "store_name").join(
        workload, "staff_id"
    )
    return with_global_rank(
        enriched,
        [F.desc("orders_handled"), F.desc("handled_value"), "staff_id"],
        "staff_rank",
    )


def rank_staff_in_peak_hours(
    assignments: DataFrame, staff: DataFrame, num_peak_hours: int
) -> DataFrame:
    """Rank staff by orders handled in the `num_peak_hours` busiest hours of the day across all stores."""
    hourly = materialize(
        deduplicate_assignments(assignments)
        .filter("assignment_timestamp IS NOT NULL")
        .groupBy("staff_id", F.hour("assignment_timestamp").alias("hour"))
        .agg(F.count("*").alias("orders"), total("total_value").alias("value"))
    )
    orders_by_hour = hourly.groupBy("hour").agg(F.sum("orders").alias("orders"))
    peak_hours = [
        row.hour
        for row in orders_by_hour.orderBy(F.desc("orders"), "hour").take(num_peak_hours)
    ]
    is_peak = F.col("hour").isin(peak_hours)
    workload = hourly.groupBy("staff_id").agg(
        total("orders", where=is_peak).alias("peak_orders"),
        total("value", where=is_peak).alias("peak_value"),
        safe_divide(total("orders", where=is_peak), total("orders")).alias(
            "peak_share"
        ),
    )
    enriched = staff.select("staff_id", "staff_name_clean").join(
        workload.filter("peak_orders > 0"), "staff_id"
    )
    return with_global_rank(enriched, [F.desc("peak_orders"), "staff_id"], "peak_rank")


def compute_assignment_delays(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the time to first assignment per store and month, with exact quantiles.

    Assignments timestamped before their order are treated as clock errors and ignored.
    """
    order_times = orders.select(
        "order_id", "store_name", month_start(), "order_timestamp"
    )
    assignment_times = assignments.select(
        "order_id", "staff_id", "assignment_timestamp"
    )
    delay = seconds_between("order_timestamp", "assignment_timestamp")
    # Every order is derived from an assignment row, so the inner join drops no orders.
    delays = (
        lookup_join(assignment_times, order_times, "order_id", how="inner")
        .groupBy("order_id", "store_name", "month_start")
        .agg(
            F.min(F.when(F.col("staff_id").isNotNull() & (delay >= 0), delay)).alias(
                "delay"
            )
        )
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return describe_integers(
        delays, ["store_name", "month_start"], "delay", quantiles
    ).withColumnsRenamed(
        {
            "row_count": "order_count",
            "value_count": "assigned_orders",
            "mean": "mean_seconds",
        }
    )


def summarize_reassignments(assignments: DataFrame) -> DataFrame:
    """Summarize reassigned orders by first and last assignee.

    `median_seconds` is measured from first to last assignment, for orders where both timestamps are valid.
    """
    timestamp_col = "assignment_timestamp"
    orders = (
        assignments.dropna(subset=["order_id", "staff_id"])
        .groupBy("order_id")
        .agg(
            F.min_by("staff_id", "row_no").alias("from_staff_id"),
            F.max_by("staff_id", "row_no").alias("to_staff_id"),
            seconds_between(
                F.min_by(timestamp_col, "row_no"), F.max_by(timestamp_col, "row_no")
            ).alias("seconds"),
        )
    )
    group_keys = ["from_staff_id", "to_staff_id"]
    reassigned = orders.filter("from_staff_id != to_staff_id")
    stats = describe_integers(
        reassigned, group_keys, "seconds", {"median_seconds": Fraction(1, 2)}
    )
    return stats.selectExpr(*group_keys, "row_count AS order_count", "median_seconds")
