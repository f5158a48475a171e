"""Write the model's tables and run the associated data quality checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError
from tillhouse.model import gold, silver
from tillhouse.model.warehouse import (
    GOLD_TABLES,
    LAYER_BY_TABLE,
    SILVER_TABLES,
    Warehouse,
)
from tillhouse.quality.reconciliation import mismatch_counts, log_mismatches
from tillhouse.session import run_in_parallel
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.storage.lake import GOLD, QUARANTINE, SILVER, Lake
from tillhouse.storage.scratch import Scratch

UNTIMED_ORDERS = "untimed_orders"


def require_valid_orders(orders: DataFrame) -> None:
    """Raise `DataQualityError` unless `order_id` is unique and `time_id` is never null."""
    counts = orders.groupBy("order_id").agg(
        F.count("*").alias("copies"), F.count("time_id").alias("timed")
    )
    duplicate_count, untimed_count = counts.selectExpr(
        "count_if(copies > 1)", "count_if(timed < copies)"
    ).first()
    if duplicate_count:
        raise DataQualityError(
            f"dim_order: {duplicate_count} values of order_id are repeated"
        )
    if untimed_count:
        raise DataQualityError(f"dim_order: {untimed_count} orders have no time_id")


def validate_and_quarantine_orders(
    candidates: DataFrame, lake: Lake, *, strict: bool
) -> DataFrame:
    """Validate the output of `get_first_order_rows` and return the valid orders.

    This is a blocking check that runs before any Gold write. Orders without a valid timestamp are
    quarantined. In `strict` mode they fail the check instead, and nothing is written.
    """
    orders = gold.filter_timed_orders(candidates).select(*gold.ORDER_COLUMNS)
    require_valid_orders(candidates if strict else orders)
    if not strict:
        lake.save(QUARANTINE, UNTIMED_ORDERS, gold.filter_untimed_orders(candidates))
    return orders


def write_orders(orders: DataFrame, lake: Lake) -> DataFrame:
    """Write `dim_order` sorted by `order_id`, so that point lookups can skip most files."""
    return lake.write(GOLD, "dim_order", orders.orderBy("order_id"))


def _write_assignments(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Write the assignments, counting order id mismatches in the same pass."""
    bronze = warehouse.bronze(ASSIGNMENTS)
    observation = Observation()
    metrics = mismatch_counts(bronze)
    observed = bronze.observe(observation, *metrics) if metrics else bronze
    assignments = silver.staff_assignment(observed, warehouse.formats)
    stored = lake.write(SILVER, "silver_staff_assignment", assignments)
    if metrics:
        log_mismatches(observation.get)
    return stored


def write_model_table(warehouse: Warehouse, lake: Lake, name: str) -> DataFrame:
    """Overwrite one Silver or Gold table and point the warehouse at the stored copy."""
    if name == "silver_staff_assignment":
        warehouse[name] = _write_assignments(warehouse, lake)
    elif name == "dim_order":
        warehouse[name] = write_orders(warehouse.dim_order, lake)
    else:
        warehouse[name] = lake.write(LAYER_BY_TABLE[name], name, warehouse[name])
    return warehouse[name]


def write_model_tables(warehouse: Warehouse, lake: Lake, names: Iterable[str]) -> None:
    """Write several tables in parallel. They must not depend on each other."""
    run_in_parallel(
        lake.spark, lambda name: write_model_table(warehouse, lake, name), names
    )


def publish_model(warehouse: Warehouse, lake: Lake, *, strict: bool) -> None:
    """Write Silver, validate the orders, and write Gold from the stored Silver tables."""
    write_model_tables(warehouse, lake, SILVER_TABLES)
    with Scratch(lake.spark) as scratch:
        candidates = scratch.materialize(
            gold.get_first_order_rows(warehouse.silver_staff_assignment)
        )
        warehouse["dim_order"] = validate_and_quarantine_orders(
            candidates, lake, strict=strict
        )
        write_model_tables(warehouse, lake, GOLD_TABLES)
