"""Reconciliation checks between sources that should agree. Differences are reported, never corrected."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.times import seconds_between
from tillhouse.model.silver import (
    REDUNDANT_ORDER_ID_COLUMNS,
    id_column,
    order_id_mismatches,
)
from tillhouse.operators.rows import union_all

log = logging.getLogger(__name__)

# Lines are rounded individually, so their sum may differ from the order total by this much.
ROUNDING_TOLERANCE = Decimal("0.01")


def mismatch_counts(assignments: DataFrame) -> list[Column]:
    """Build aggregates over Bronze assignments that count mismatches in each redundant `order_id` column."""
    return [
        F.count_if(is_mismatch).alias(column)
        for column, is_mismatch in order_id_mismatches(assignments).items()
    ]


def log_mismatches(counts: Mapping[str, int]) -> None:
    """Log a warning for each non-zero result of `mismatch_counts`."""
    for column, row_count in counts.items():
        if row_count:
            log.warning(
                "%s differs from order_id in %d assignment rows", column, row_count
            )


def find_mismatched_order_ids(assignments: DataFrame) -> DataFrame:
    """Return the Bronze assignment rows whose three order ids are not all equal (null-safe comparison)."""
    mismatch_flags = dict.fromkeys(
        REDUNDANT_ORDER_ID_COLUMNS, F.lit(False)
    ) | order_id_mismatches(assignments)
    return assignments.select(
        "row_no",
        "run_date",
        *(
            id_column(assignments, name).alias(name)
            for name in ("order_id", *REDUNDANT_ORDER_ID_COLUMNS)
        ),
        mismatch_flags["order_id_x"].alias("x_differs"),
        mismatch_flags["order_id_y"].alias("y_differs"),
    ).filter("x_differs OR y_differs")


def reconcile_exports(
    items: DataFrame, assignments: DataFrame, posts: DataFrame
) -> DataFrame:
    """Count each order's rows in three Silver tables and compare its assignment and post export times."""
    combined = union_all(
        [
            items.selectExpr("order_id", "row_no AS line_no"),
            assignments.selectExpr(
                "order_id", "row_no AS assignment_no", "fecha AS time"
            ),
            posts.selectExpr(
                "order_id", "row_no AS post_no", "order_timestamp AS time"
            ),
        ]
    )
    gap_seconds = seconds_between(
        F.min_by("time", "assignment_no"), F.min_by("time", "post_no")
    )
    return (
        combined.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("line_no").alias("line_rows"),
            F.count("assignment_no").alias("assignment_rows"),
            F.count("post_no").alias("post_rows"),
            gap_seconds.alias("clock_gap_seconds"),
        )
        .withColumn("in_sync", F.expr("line_rows > 0 AND clock_gap_seconds <=> 0"))
    )


def reconcile_orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's item count and total with the sums of its lines."""
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("line_units"),
        total("total_with_tax").alias("line_value"),
    )
    units_gap = F.col("num_items") - F.col("line_units")
    value_gap = F.col("total_value") - F.col("line_value")
    status = (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(units_gap.isNull() | value_gap.isNull(), "unknown")
        .when((units_gap != 0) | (F.abs(value_gap) > ROUNDING_TOLERANCE), "mismatch")
        .otherwise("match")
    )
    return (
        orders.select("order_id", "num_items", "total_value")
        .join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "line_units", "line_value"])
        .withColumns({"units_gap": units_gap, "value_gap": value_gap, "status": status})
    )
