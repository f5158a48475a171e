"""Key uniqueness checks. Repeated nulls count as duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import union_all

UNIQUE_KEYS = {
    "silver_order_items": ["order_item_id"],
    "silver_posts": ["order_id"],
    "silver_staff_assignment": ["order_id", "staff_id", "assignment_timestamp"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_staff_orders": ["order_id", "staff_id"],
    "fact_orders_time": ["order_id"],
}


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `key`, with their row count in `copies`."""
    return df.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise `DataQualityError` if `key` has duplicate values."""
    if not find_duplicate_keys(df, key).isEmpty():
        raise DataQualityError(f"{table} is not unique on ({', '.join(key)})")


def find_all_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Return the duplicate values of all `UNIQUE_KEYS`. Columns outside a table's key are null."""
    duplicates = union_all(
        find_duplicate_keys(warehouse.keys_of(table), key).withColumn(
            "table_name", F.lit(table)
        )
        for table, key in UNIQUE_KEYS.items()
    )
    return duplicates.select(
        "table_name",
        "order_id",
        "order_item_id",
        "staff_id",
        "assignment_timestamp",
        "copies",
    )
