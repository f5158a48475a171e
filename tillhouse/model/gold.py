"""Gold layer: the three dimensions and three facts of the star schema, each built only from Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import as_column, times
from tillhouse.functions.numbers import null_safe_add, safe_divide
from tillhouse.functions.text import title_case
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import first_of, first_per_key, union_all
from tillhouse.sources.datasets import LOADER_COLUMNS

ORDER_VALUES = ["store_name", "num_items", "total_value"]
ORDER_COLUMNS = ["order_id", "order_timestamp", "order_date", "time_id", *ORDER_VALUES]
ORDER_SCHEMA = (
    "order_id bigint, order_timestamp timestamp_ntz, order_date date, time_id bigint,"
    " store_name string, num_items bigint, total_value decimal(18,4)"
)
ITEM_LABELS = ["order_item_name", "order_item_color", "order_item_size"]
LINE_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "variation_id",
    *ITEM_LABELS,
    "quantity",
    "line_total",
    "line_tax",
    "line_subtotal",
    "line_subtotal_tax",
    "unit_price",
    "total_with_tax",
]
STAFF_COLUMNS = [
    "staff_id",
    "staff_name",
    "store_name",
    "staff_name_clean",
    "first_seen_date",
    "last_seen_date",
]


def with_order_calendar(orders: DataFrame) -> DataFrame:
    """Derive `order_date` and `time_id` from `order_timestamp`."""
    timestamp = F.col("order_timestamp")
    return orders.withColumns(
        {"order_date": timestamp.cast("date"), "time_id": times.hour_key(timestamp)}
    )


def extract_order_rows(assignments: DataFrame) -> DataFrame:
    """Select the order attributes and loader columns from assignment rows with a non-null `order_id`."""
    loader_columns = [name for name in LOADER_COLUMNS if name in assignments.columns]
    order_rows = assignments.select(
        "order_id",
        F.col("fecha").alias("order_timestamp"),
        *ORDER_VALUES,
        *loader_columns,
    )
    return order_rows.filter("order_id IS NOT NULL")


def get_first_order_rows(assignments: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the first assignment row for each order, even if that row has no valid timestamp.

    The result has the columns of `dim_order` and that row's loader columns. With
    `per=["run_date"]`, each export is deduplicated separately.
    """
    first_rows = with_order_calendar(
        first_per_key(extract_order_rows(assignments), [*per, "order_id"])
    )
    return first_rows.select(
        *ORDER_COLUMNS, *(name for name in LOADER_COLUMNS if name in first_rows.columns)
    )


def filter_timed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a valid timestamp."""
    return orders.filter("order_timestamp IS NOT NULL")


def filter_untimed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders without a valid timestamp, which `dim_order` excludes."""
    return orders.filter("order_timestamp IS NULL")


def dim_order(assignments: DataFrame) -> DataFrame:
    """Build one row per order entirely from its first assignment row, if that has a valid timestamp."""
    return filter_timed_orders(get_first_order_rows(assignments)).select(*ORDER_COLUMNS)


def dim_time(posts: DataFrame, assignments: DataFrame | None = None) -> DataFrame:
    """Build one row per hour in which an order was posted or, if `assignments` is given, assigned.

    If `assignments` is omitted, those made in an hour without orders have no matching dimension row.
    `ts` is the hour's first timestamp in row order, with posts taking precedence over assignments.
    """
    sources = [posts.selectExpr("order_timestamp AS ts", "row_no AS post_no")]
    if assignments is not None:
        sources.append(
            assignments.selectExpr(
                "assignment_timestamp AS ts", "row_no AS assignment_no"
            )
        )
    first_ts = F.coalesce(*(F.min_by("ts", source.columns[1]) for source in sources))
    hours = (
        union_all(sources)
        .groupBy(times.hour_key("ts").alias("time_id"))
        .agg(first_ts.alias("ts"))
    )
    return hours.filter("ts IS NOT NULL").select(
        "time_id",
        "ts",
        F.col("ts").cast("date").alias("order_date"),
        F.year("ts").alias("order_year"),
        F.month("ts").alias("order_month"),
        times.month_name("ts").alias("order_month_name"),
        F.day("ts").alias("order_day"),
        F.hour("ts").alias("order_hour"),
        times.hour_bucket("ts").alias("order_hour_bucket"),
        F.weekday("ts").alias("order_weekday"),
        times.weekday_name("ts").alias("order_weekday_name"),
        times.is_weekend("ts").alias("is_weekend"),
    )


def aggregate_staff_activity(assignments: DataFrame) -> DataFrame:
    """Pre-aggregate assignments by staff id, name and store, as input to `combine_sightings`.

    Keeping the string columns in the grouping key lets Spark use hash rather than sort aggregation.
    """
    return (
        assignments.filter("staff_id IS NOT NULL")
        .groupBy("staff_id", "staff_name", "store_name")
        .agg(
            F.min("assignment_timestamp").alias("first_seen_date"),
            F.max("assignment_timestamp").alias("last_seen_date"),
            F.count("*").alias("assignment_rows"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def combine_sightings(sightings: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per staff member, with the name and store from their first row."""
    return sightings.groupBy("staff_id").agg(
        *first_of(["staff_name", "store_name"], "first_row_no"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("assignment_rows").alias("assignment_rows"),
        F.min("first_row_no").alias("first_row_no"),
    )


def with_clean_staff_name(staff: DataFrame) -> DataFrame:
    """Add `staff_name_clean`, the name in title case."""
    return staff.withColumn("staff_name_clean", title_case("staff_name"))


def dim_staff(assignments: DataFrame) -> DataFrame:
    """Build one row per staff member, with a normalized name and first and last assignment timestamps."""
    return with_clean_staff_name(
        combine_sightings(aggregate_staff_activity(assignments))
    ).select(*STAFF_COLUMNS)


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add `unit_price` and `total_with_tax`. If a line has no tax, its total is treated as tax-inclusive."""
    return lines.withColumns(
        {
            "unit_price": safe_divide("line_total", "quantity"),
            "total_with_tax": null_safe_add("line_total", "line_tax"),
        }
    )


def fact_order_items(items: DataFrame, meta: DataFrame) -> DataFrame:
    """Build one row per Silver line, including duplicates, joined to its metadata where available."""
    known_columns = {*LINE_COLUMNS, *LOADER_COLUMNS}
    extra_columns = [
        as_column(name) for name in items.columns if name.lower() not in known_columns
    ]
    lines = items.select("order_item_id", "order_id", *ITEM_LABELS, *extra_columns)
    return with_line_metrics(lookup_join(lines, meta, "order_item_id")).select(
        *LINE_COLUMNS, *extra_columns
    )


def deduplicate_lines(items: DataFrame) -> DataFrame:
    """Keep the first Silver row per `order_item_id`, so that a re-exported line is counted once."""
    lines = items.select("order_item_id", "order_id", *ITEM_LABELS, "row_no")
    return first_per_key(lines.filter("order_item_id IS NOT NULL"), ["order_item_id"])


def get_distinct_lines_with_meta(items: DataFrame, meta: DataFrame) -> DataFrame:
    """Return the deduplicated lines, joined to their metadata where available."""
    # Both sides are unique on the join key and already partitioned by it: no skew, no further shuffle.
    return deduplicate_lines(items).join(meta, "order_item_id", "left")


def fact_orders_time(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the bridge from orders to `dim_time`: one row per distinct order, post time and `extra_columns`."""
    order_times = posts.select("order_id", "order_timestamp", *extra_columns).distinct()
    return order_times.withColumn("time_id", times.hour_key("order_timestamp"))


def fact_staff_orders(assignments: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one row per assignment, including duplicates and reassignments, with a foreign key to `dim_time`."""
    return assignments.select(
        "order_id",
        "staff_id",
        "assignment_timestamp",
        "num_items",
        "total_value",
        times.hour_key("assignment_timestamp").alias("assignment_time_id"),
        F.lit(1).cast("long").alias("orders_handled"),
        *extra_columns,
    )
