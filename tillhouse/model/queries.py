"""Queries that each build one table of the model from the Bronze history in `data`.

A query that takes `output_dir` writes its table there, overwriting earlier output, and returns the
stored table. Without `output_dir`, a new folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import customers, drift, extensions, gold
from tillhouse.model.publish import (
    UNTIMED_ORDERS,
    validate_and_quarantine_orders,
    write_orders,
    write_model_table,
)
from tillhouse.model.silver import with_text_columns
from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.operators.versions import require_disjoint_versions
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.customers import read_customers, read_purchases
from tillhouse.sources.datasets import ITEM_META
from tillhouse.storage.lake import AUDIT, GOLD, Lake
from tillhouse.storage.scratch import Scratch

log = logging.getLogger(__name__)


def _store(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse.open(spark, data, unknown_columns=True)
    stored = write_model_table(warehouse, Lake.for_output(spark, output_dir), name)
    return cast_decimals_to_double(stored.drop("run_date"))


def silver_order_items(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Clean the order lines, splitting each item name into name, colour and size."""
    return _store(spark, data, output_dir, "silver_order_items")


def silver_order_itemmeta(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Pivot the key-value metadata to one typed row per line, keeping the latest value for each key."""
    return _store(spark, data, output_dir, "silver_order_itemmeta")


def silver_staff_assignment(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Cast and clean the assignments, logging a warning if their order id columns do not match."""
    return _store(spark, data, output_dir, "silver_staff_assignment")


def silver_posts(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Filter the site's posts to shop orders."""
    return _store(spark, data, output_dir, "silver_posts")


def dim_order(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate and write the order dimension; quarantine orders without a timestamp, or raise if `strict`."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    with Scratch(spark) as scratch:
        candidates = scratch.materialize(
            gold.get_first_order_rows(warehouse.silver_staff_assignment)
        )
        return cast_decimals_to_double(
            write_orders(
                validate_and_quarantine_orders(candidates, lake, strict=strict), lake
            )
        )


def dim_time(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the time dimension: every hour with an order or an assignment."""
    return _store(spark, data, output_dir, "dim_time")


def dim_staff(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the staff dimension."""
    return _store(spark, data, output_dir, "dim_staff")


def fact_order_items(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the order line fact table: product, quantity, amounts, unit price and total with tax."""
    return _store(spark, data, output_dir, "fact_order_items")


def fact_orders_time(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the bridge table between orders and the time dimension."""
    return _store(spark, data, output_dir, "fact_orders_time")


def fact_staff_orders(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table of order assignments to staff."""
    return _store(spark, data, output_dir, "fact_staff_orders")


def dim_product(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension, keyed by product and variation."""
    products = extensions.dim_product(
        Warehouse.open(spark, data).product_lines("variation_id")
    )
    return Lake.for_output(spark, output_dir).write(GOLD, "dim_product", products)


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, with lifetime value, recent spend and a churn risk flag."""
    dimension = customers.dim_customer(
        read_customers(spark, data_dir), read_purchases(spark, data_dir)
    )
    return Lake.for_output(spark, output_dir).write(GOLD, "dim_customer", dimension)


def dim_order_filled_times(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Build the order dimension, filling missing timestamps from posts and reporting any still missing."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    orders = extensions.dim_order_with_filled_times(
        warehouse.silver_staff_assignment, warehouse.silver_posts
    )
    stored = lake.write(GOLD, "dim_order_filled_times", orders)
    if untimed_count := lake.write(
        AUDIT, UNTIMED_ORDERS, gold.filter_untimed_orders(stored)
    ).count():
        log.warning(
            "%d orders still have no time: see %s",
            untimed_count,
            lake.path(AUDIT, UNTIMED_ORDERS),
        )
    return cast_decimals_to_double(stored)


def fact_items_with_lineage(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    *,
    ingested_at: datetime | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Write the order line fact with lineage, and return its keys, main measures and lineage columns.

    `processed_at` defaults to the current UTC time, and `ingested_at` to `processed_at`.
    """
    warehouse = Warehouse.open(spark, data, unknown_columns=True)
    processed_at = processed_at or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    fact = extensions.fact_with_lineage(
        warehouse.silver_order_items,
        warehouse.silver_order_itemmeta,
        ingested_at or processed_at,
        processed_at,
    )
    stored = Lake.for_output(spark, output_dir).write(
        GOLD, "fact_items_with_lineage", fact
    )
    fact_columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "line_total",
        "total_with_tax",
    ]
    return cast_decimals_to_double(
        stored.select("row_no", *fact_columns, *extensions.LINEAGE_COLUMNS)
    )


def assigned_aliases(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return each assignment's staff member and store, with names normalized to title case."""
    aliased = extensions.with_assigned_aliases(
        Warehouse.open(spark, data).silver_staff_assignment
    )
    return aliased.select(
        "row_no",
        "order_id",
        "assigned_staff_id",
        "assigned_staff_name",
        "assigned_store_name",
    )


def returns_policy(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Classify each line as a sale, a return or an adjustment, and split its amount accordingly."""
    lines = extensions.with_returns_policy(Warehouse.open(spark, data).priced_lines())
    line_columns = [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "line_kind",
        "unit_price",
    ]
    return cast_decimals_to_double(
        lines.select(*line_columns, "sold_amount", "returned_amount", "adjusted_amount")
    )


def bi_sales_extract(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Denormalize the star schema to one wide row per line, for reporting tools."""
    warehouse = Warehouse.open(spark, data)
    extract = extensions.sales_extract(
        warehouse.priced_lines(),
        warehouse.dim_order,
        warehouse.dim_time,
        warehouse.silver_staff_assignment,
        warehouse.dim_staff,
    )
    return cast_decimals_to_double(
        Lake.for_output(spark, output_dir).write(GOLD, "bi_sales_extract", extract)
    )


def staff_store_history(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of staff home stores, and check that versions do not overlap."""
    versions = extensions.staff_store_versions(
        Warehouse.open(spark, data).silver_staff_assignment
    )
    stored = Lake.for_output(spark, output_dir).write(
        GOLD, "staff_store_history", versions
    )
    require_disjoint_versions(stored, "staff_id")
    return stored


def product_name_history(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of product names, since `dim_product` keeps only the earliest."""
    versions = extensions.product_name_versions(
        Warehouse.open(spark, data).dated_product_lines()
    )
    return Lake.for_output(spark, output_dir).write(
        GOLD, "product_name_history", versions
    )


def product_price_history(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of list prices, inferred from sales since no export has a price list."""
    warehouse = Warehouse.open(spark, data)
    lines = warehouse.dated_product_lines("quantity", "line_subtotal")
    meta = warehouse.bronze(ITEM_META)
    versions = extensions.product_price_versions(
        lines, meta, warehouse.formats.decimal_mark
    )
    return Lake.for_output(spark, output_dir).write(
        GOLD, "product_price_history", versions
    )


def assignments_with_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every archived assignment export, regardless of schema, and return their union.

    `till_code` is present in only some exports, and Silver passes it through unchanged.
    """
    archive = ExportArchive.read(spark, data_dir)
    merged = drift.clean_assignment_exports(archive, Lake.for_output(spark, output_dir))
    return cast_decimals_to_double(
        with_text_columns(merged, ["till_code"]).select(
            "row_no",
            "run_date",
            "order_id",
            "store_name",
            "staff_id",
            "staff_name",
            "num_items",
            "total_value",
            "fecha",
            "assignment_timestamp",
            "till_code",
            "ids_agree",
        )
    )
