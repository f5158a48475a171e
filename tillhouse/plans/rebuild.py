"""Rebuild Silver and Gold from the full Bronze history, without the source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.publish import publish_model
from tillhouse.model.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.operators.rows import union_all
from tillhouse.plans.daily import INTEGRITY_SUMMARY
from tillhouse.plans.reports import sum_amount
from tillhouse.quality.integrity import DIMENSION_KEYS, integrity_summary
from tillhouse.storage.lake import AUDIT, Lake


def rebuild(warehouse: Warehouse, lake: Lake) -> None:
    """Write all ten tables and their integrity summary. Orders without a timestamp are quarantined."""
    publish_model(warehouse, lake, strict=False)
    lake.save(AUDIT, INTEGRITY_SUMMARY, integrity_summary(warehouse))


def describe_model(lake: Lake) -> DataFrame:
    """Return the row count, distinct key count and total amount of each stored Silver and Gold table."""
    reports = []
    for name, layer in LAYER_BY_TABLE.items():
        df = lake.read(layer, name)
        key = (
            "order_item_id"
            if "order_item_id" in df.columns
            else DIMENSION_KEYS.get(name, "order_id")
        )
        reports.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(layer).alias("layer"),
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("key_count"),
                sum_amount(name).alias("amount"),
            )
        )
    return union_all(reports)
