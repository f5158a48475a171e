"""Order status transitions across exports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import seconds_between, to_time
from tillhouse.model import silver
from tillhouse.operators.joins import with_totals
from tillhouse.operators.ranking import describe_integers

TRANSITION_KEYS = ["first_status", "last_status"]
QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def summarize_status_transitions(
    bronze_posts: DataFrame, formats: silver.ValueFormats
) -> DataFrame:
    """Compute order counts and exact duration statistics by first and last post status.

    An order has a duration only if its status changed and both timestamps are valid and chronological.
    """
    posts = silver.with_text_columns(bronze_posts, ["post_modified"])
    posts = posts.withColumn(
        "changed_at", to_time("post_modified", formats.time_pattern)
    )
    orders = (
        silver.posts(posts, formats)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min_by("post_status", "row_no").alias("first_status"),
            F.max_by("post_status", "row_no").alias("last_status"),
            F.min_by("changed_at", "row_no").alias("first_time"),
            F.max_by("changed_at", "row_no").alias("last_time"),
        )
    )
    is_valid_transition = F.expr(
        "first_status IS DISTINCT FROM last_status AND last_time >= first_time"
    )
    durations = orders.withColumn(
        "seconds",
        F.when(is_valid_transition, seconds_between("first_time", "last_time")),
    )
    stats = describe_integers(durations, TRANSITION_KEYS, "seconds", QUANTILES)
    return with_totals(stats, "row_count", {"started": ["first_status"]}).select(
        *TRANSITION_KEYS,
        F.col("row_count").alias("order_count"),
        safe_divide("row_count", "started").alias("order_share"),
        F.col("value_count").alias("timed_orders"),
        F.col("mean").alias("mean_seconds"),
        *QUANTILES,
    )
