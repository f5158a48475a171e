"""Silver layer: typed and cleaned versions of the Bronze datasets.

The builders accept ids as strings or integers. Missing columns are filled with nulls and unexpected
columns pass through, so schema drift in the exports does not lose data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions import as_column, built_once
from tillhouse.functions.numbers import to_integer, to_money
from tillhouse.functions.text import clean_text, split_item_name
from tillhouse.functions.times import to_time
from tillhouse.operators.rows import last_of
from tillhouse.sources.datasets import (
    ASSIGNMENTS,
    ITEM_META,
    ORDER_ITEMS,
    POSTS,
    Dataset,
)

# Maps each order line metadata key to its output column.
LINE_ATTRIBUTES = {
    "_line_subtotal": "line_subtotal",
    "_line_subtotal_tax": "line_subtotal_tax",
    "_line_tax": "line_tax",
    "_line_total": "line_total",
    "_product_id": "product_id",
    "_qty": "quantity",
    "_variation_id": "variation_id",
}
ATTRIBUTES = tuple(LINE_ATTRIBUTES.values())
MONEY_KEYS = [key for key in LINE_ATTRIBUTES if key.startswith("_line_")]
MONEY_ATTRIBUTES = [LINE_ATTRIBUTES[key] for key in MONEY_KEYS]
# An upstream join leaves these copies of `order_id` in the assignment export.
REDUNDANT_ORDER_ID_COLUMNS = ("order_id_x", "order_id_y")
ORDER_POST_TYPE = "shop_order"


@dataclass(frozen=True)
class ValueFormats:
    """Amount and timestamp formats used in the shop's exports; see `to_money` and `to_time`."""

    decimal_mark: str = ","
    time_pattern: str | None = None


def with_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each of `names` missing from `df`."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: F.lit(None).cast("string")
        for name in names
        if name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def id_column(bronze: DataFrame, name: str) -> Column:
    """Return an id column as a long regardless of its Bronze type, or null if it is missing."""
    if name not in bronze.columns:
        return F.lit(None).cast("long")
    if isinstance(bronze.schema[name].dataType, IntegralType):
        return F.col(name).cast("long")
    return to_integer(name)


def _select_silver_columns(
    bronze: DataFrame, dataset: Dataset, cleaned: Mapping[str, Column]
) -> DataFrame:
    known_names = {name.lower() for name in ["row_no", *dataset.columns, *cleaned]}
    extra_cols = [
        as_column(name) for name in bronze.columns if name.lower() not in known_names
    ]
    typed_cols = [value.alias(name) for name, value in cleaned.items()]
    return with_text_columns(bronze, dataset.columns).select(
        "row_no", *typed_cols, *extra_cols
    )


def order_items(bronze: DataFrame) -> DataFrame:
    """Return one row per exported line of any type, splitting the item name into name, colour and size."""
    name, color, size = split_item_name("order_item_name")
    cleaned = {
        "order_item_id": id_column(bronze, "order_item_id"),
        "order_id": id_column(bronze, "order_id"),
        "order_item_name": name,
        "order_item_color": color,
        "order_item_size": size,
    }
    return _select_silver_columns(bronze, ORDER_ITEMS, cleaned)


@built_once
def clean_meta_key(key: str) -> Column:
    """Clean a metadata key. Most keys already match a known key and skip the cleaning."""
    return F.when(F.col(key).isin(*LINE_ATTRIBUTES), F.col(key)).otherwise(
        clean_text(key)
    )


def meta_values(bronze: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return the unparsed, non-null order line metadata values whose cleaned key is in `keys`."""
    normalized = with_text_columns(bronze, ITEM_META.columns).withColumns(
        {
            "order_item_id": id_column(bronze, "order_item_id"),
            "meta_key": clean_meta_key("meta_key"),
        }
    )
    return normalized.filter(F.col("meta_key").isin(*keys)).dropna(
        subset=["order_item_id", "meta_value"]
    )


def attribute_updates(
    bronze: DataFrame,
    formats: ValueFormats = ValueFormats(),
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return one parsed row per non-null value of `attributes`, in the schema of `latest_attributes`.

    `<attribute>_row_no` is populated only for the attribute that the row updates. Values are parsed
    before aggregation because fixed-width buffers let Spark use hash aggregation, which reduces a hot
    key to one row per task without sorting the table.
    """
    keys = [key for key, name in LINE_ATTRIBUTES.items() if name in attributes]
    indexed = meta_values(bronze, keys).select(
        "order_item_id",
        "row_no",
        "meta_value",
        F.array_position(F.lit(keys), F.col("meta_key")).alias("key"),
    )
    is_money = F.col("key").isin(
        [keys.index(key) + 1 for key in keys if key in MONEY_KEYS]
    )
    parsed = indexed.withColumns(
        {
            "money": F.when(is_money, to_money("meta_value", formats.decimal_mark)),
            "whole": F.when(~is_money, to_integer("meta_value")),
        }
    )
    select_exprs = []
    for key_index, key in enumerate(keys, start=1):
        name, value_col = LINE_ATTRIBUTES[key], (
            "money" if key in MONEY_KEYS else "whole"
        )
        select_exprs += [
            f"{value_col} AS {name}",
            f"IF(key = {key_index}, row_no, NULL) AS {name}_row_no",
        ]
    return parsed.selectExpr("order_item_id", *select_exprs, "1L AS update_count")


def latest_attributes(updates: DataFrame) -> DataFrame:
    """Return each line's latest attribute values, their `<attribute>_row_no`, and its `update_count`.

    An unparseable latest value yields null instead of falling back to the previous value. The result
    can be re-aggregated with new updates, which is how merges and streams update it incrementally.
    """
    agg_exprs = []
    for name in ATTRIBUTES:
        if name in updates.columns:
            agg_exprs += [
                *last_of([name], f"{name}_row_no"),
                F.max(f"{name}_row_no").alias(f"{name}_row_no"),
            ]
    return updates.groupBy("order_item_id").agg(
        *agg_exprs, F.sum("update_count").alias("update_count")
    )


def order_itemmeta(
    bronze: DataFrame,
    formats: ValueFormats = ValueFormats(),
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Pivot key-value metadata to one typed row per line, with nulls for missing keys."""
    updates = attribute_updates(bronze, formats, attributes)
    return latest_attributes(updates).select("order_item_id", *attributes)


def order_id_mismatches(bronze: DataFrame) -> dict[str, Column]:
    """Map each copy of `order_id` to a mismatch condition; empty unless all three id columns exist."""
    if not {"order_id", *REDUNDANT_ORDER_ID_COLUMNS} <= set(bronze.columns):
        return {}
    order_id = id_column(bronze, "order_id")
    return {
        name: ~id_column(bronze, name).eqNullSafe(order_id)
        for name in REDUNDANT_ORDER_ID_COLUMNS
    }


def staff_assignment(
    bronze: DataFrame, formats: ValueFormats = ValueFormats()
) -> DataFrame:
    """Return one typed row per exported assignment. `fecha` is the timestamp of the order itself."""
    cleaned = {
        "order_id": id_column(bronze, "order_id"),
        "store_name": clean_text("store_name"),
        "staff_id": id_column(bronze, "staff_id"),
        "staff_name": clean_text("staff_name"),
        "num_items": to_integer("num_items"),
        "total_value": to_money("total_value", formats.decimal_mark),
        "fecha": to_time("fecha", formats.time_pattern),
        "assignment_timestamp": to_time("post_date", formats.time_pattern),
        "post_date": F.col("post_date"),
    }
    return _select_silver_columns(bronze, ASSIGNMENTS, cleaned)


def posts(bronze: DataFrame, formats: ValueFormats = ValueFormats()) -> DataFrame:
    """Filter the site's posts to shop orders of any status, adding an order id and timestamp."""
    cleaned = {
        "post_date": F.col("post_date"),
        "post_title": clean_text("post_title"),
        "post_status": clean_text("post_status"),
        "order_id": id_column(bronze, "ID" if "ID" in bronze.columns else "id"),
        "order_timestamp": to_time("post_date", formats.time_pattern),
    }
    orders = with_text_columns(bronze, ["post_type"]).filter(
        F.col("post_type") == ORDER_POST_TYPE
    )
    return _select_silver_columns(orders, POSTS, cleaned)
