"""Optional tables and columns that extend the core star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    has_wrong_decimal_mark,
    quantize_unit_price,
    safe_divide,
)
from tillhouse.functions.text import title_case
from tillhouse.model import gold, silver
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import first_of, last_of
from tillhouse.operators.versions import build_scd2_versions, count_monthly_values
from tillhouse.storage.scratch import materialize

LINEAGE_COLUMNS = ["file_date", "ingestion_timestamp", "processing_timestamp"]


def fact_with_lineage(
    items: DataFrame, meta: DataFrame, ingested_at: datetime, processed_at: datetime
) -> DataFrame:
    """Build the order line fact with lineage columns: `row_no`, the export date and the run timestamps.

    The timestamps are passed in rather than read from the system clock, so runs are reproducible.
    """
    if ingested_at > processed_at:
        raise ValueError("rows cannot be processed before they are ingested")
    lineage = F.struct(
        "row_no",
        F.col("run_date").alias("file_date"),
        F.lit(ingested_at.isoformat())
        .cast("timestamp_ntz")
        .alias("ingestion_timestamp"),
        F.lit(processed_at.isoformat())
        .cast("timestamp_ntz")
        .alias("processing_timestamp"),
    )
    fact = gold.fact_order_items(items.withColumn("_lineage", lineage), meta)
    return fact.select("*", "_lineage.*").drop("_lineage")


def with_assigned_aliases(assignments: DataFrame) -> DataFrame:
    """Add the `assigned_` columns, with staff and store names normalized to title case."""
    return assignments.withColumns(
        {
            "assigned_staff_id": F.col("staff_id"),
            "assigned_staff_name": title_case("staff_name"),
            "assigned_store_name": title_case("store_name"),
        }
    )


def dim_order_with_filled_times(assignments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return all orders, filling a missing timestamp from the order's first post that has one.

    `time_source` records where the timestamp came from: assignment, post or none.
    """
    post_times = (
        gold.filter_timed_orders(posts)
        .groupBy("order_id")
        .agg(F.min_by("order_timestamp", "row_no").alias("post_timestamp"))
    )
    time_source = (
        F.when(F.col("order_timestamp").isNotNull(), "assignment")
        .when(F.col("post_timestamp").isNotNull(), "post")
        .otherwise("none")
    )
    filled = (
        gold.get_first_order_rows(assignments)
        .join(post_times, "order_id", "left")
        .withColumn("time_source", time_source)
        .withColumn("order_timestamp", F.coalesce("order_timestamp", "post_timestamp"))
    )
    return gold.with_order_calendar(filled).select(*gold.ORDER_COLUMNS, "time_source")


def with_returns_policy(lines: DataFrame) -> DataFrame:
    """Classify lines as sale, return or adjustment by the sign of the quantity, not the amount.

    Only sales get a `unit_price`. `sold_amount - returned_amount + adjusted_amount` is the total.
    """
    line_kind = F.when(F.col("quantity") > 0, "sale").when(
        F.col("quantity") < 0, "return"
    )

    def get_amount_for_kind(kind: str, amount: Column) -> Column:
        return F.coalesce(F.when(F.col("line_kind") == kind, amount), F.lit(0))

    return lines.withColumn("line_kind", line_kind.otherwise("adjustment")).withColumns(
        {
            "unit_price": F.when(
                F.col("line_kind") == "sale", safe_divide("line_total", "quantity")
            ),
            "sold_amount": get_amount_for_kind("sale", F.col("line_total")),
            "returned_amount": get_amount_for_kind("return", -F.col("line_total")),
            "adjusted_amount": get_amount_for_kind("adjustment", F.col("line_total")),
        }
    )


def dim_product(product_lines: DataFrame) -> DataFrame:
    """Build one row per product and variation, using the labels from its earliest line.

    A `name_count` above 1 indicates a product that was renamed or has inconsistent spellings.
    """
    label_stats = product_lines.groupBy(
        "product_id", "variation_id", *gold.ITEM_LABELS
    ).agg(F.min("order_item_id").alias("first_line"), F.count("*").alias("lines"))
    return label_stats.groupBy("product_id", "variation_id").agg(
        *first_of(gold.ITEM_LABELS, "first_line"),
        F.sum("lines").alias("line_count"),
        F.count_distinct("order_item_name").alias("name_count"),
    )


def sales_extract(
    lines: DataFrame,
    orders: DataFrame,
    time_dim: DataFrame,
    assignments: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Build one denormalized row per line, with its order, hour and last assigned staff member.

    Order-level attributes are joined first, so that the lines are shuffled only once.
    """
    hour_labels = time_dim.select("time_id", "order_hour_bucket", "is_weekend")
    order_details = lookup_join(
        orders.select("order_id", "store_name", "order_date", "time_id"),
        hour_labels,
        "time_id",
    )
    latest_assignments = (
        assignments.dropna(subset=["order_id", "staff_id"])
        .groupBy("order_id")
        .agg(*last_of(["staff_id"], "row_no"))
    )
    order_staff = lookup_join(
        latest_assignments, staff.select("staff_id", "staff_name_clean"), "staff_id"
    )
    order_attributes = order_details.drop("time_id").join(
        order_staff, "order_id", "full"
    )
    line_attributes = lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        *gold.ITEM_LABELS,
        "quantity",
        "line_total",
        "total_with_tax",
    )
    return lookup_join(line_attributes, order_attributes, "order_id")


def staff_store_versions(assignments: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each staff member's home store, their most frequent store per month."""
    valid_rows = assignments.filter("staff_id IS NOT NULL AND store_name != ''")
    store_counts = count_monthly_values(
        valid_rows, "staff_id", "store_name", F.col("assignment_timestamp").cast("date")
    )
    return build_scd2_versions(store_counts, "staff_id", "store_name")


def product_name_versions(dated_product_lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each product's name, using its most frequent name per month.

    Names are normalized to title case, so that a difference in case is not treated as a rename.
    """
    named_lines = dated_product_lines.filter("order_item_name != ''")
    name_counts = (
        count_monthly_values(named_lines, "product_id", "order_item_name", "order_date")
        .groupBy(
            "product_id", "month", title_case("order_item_name").alias("product_name")
        )
        .agg(F.sum("votes").alias("votes"))
    )
    return build_scd2_versions(name_counts, "product_id", "product_name")


def product_price_versions(
    dated_product_lines: DataFrame, meta: DataFrame, decimal_mark: str
) -> DataFrame:
    """Build SCD Type 2 versions of each product's list price, its most frequent pre-discount price per month.

    Prices are rounded to cents. Sales whose subtotal in `meta` has the wrong decimal mark are excluded
    and counted per product in `mistyped_sales`. A product with no other sales has no price.
    """
    is_mistyped = F.max_by(
        has_wrong_decimal_mark("meta_value", decimal_mark), "row_no"
    ).alias("mistyped")
    subtotal_flags = (
        silver.meta_values(meta, ["_line_subtotal"])
        .groupBy("order_item_id")
        .agg(is_mistyped)
    )
    sales = dated_product_lines.filter("quantity > 0 AND line_subtotal > 0")
    price = F.when(
        F.isnull("mistyped"),
        quantize_unit_price("line_subtotal", "quantity", 100) / 100,
    )
    priced_sales = sales.join(
        subtotal_flags.filter("mistyped"), "order_item_id", "left"
    ).withColumn("list_price", price)
    price_counts = materialize(
        count_monthly_values(priced_sales, "product_id", "list_price", "order_date")
    )
    mistyped_counts = (
        price_counts.filter("list_price IS NULL")
        .groupBy("product_id")
        .agg(F.sum("votes").alias("mistyped_sales"))
    )
    versions = build_scd2_versions(
        price_counts.filter("list_price IS NOT NULL"), "product_id", "list_price"
    )
    return versions.join(mistyped_counts, "product_id", "left").fillna(
        0, "mistyped_sales"
    )
