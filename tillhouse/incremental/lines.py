"""Incremental order line fact table, handling lines and metadata that arrive separately or are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.incremental.exports import MergeJob
from tillhouse.model import gold, silver
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import last_of, union_all
from tillhouse.sources.datasets import ITEM_META, ORDER_ITEMS
from tillhouse.storage.merging import (
    MergeBatch,
    MergedTable,
    MergeStore,
    partition_by_id_range,
)

# Store each value with its source row number so that an older value cannot overwrite it.
ATTRIBUTES_SCHEMA = ", ".join(
    f"{name} {MONEY_TYPE if name in silver.MONEY_ATTRIBUTES else 'bigint'}, {name}_row_no bigint"
    for name in silver.ATTRIBUTES
)
# A null `line_row_no` marks metadata whose order line has not arrived yet.
LINE_STATES = MergedTable(
    "line_states",
    "order_item_id bigint, order_id bigint, order_item_name string, order_item_color string,"
    f" order_item_size string, line_row_no bigint, {ATTRIBUTES_SCHEMA}, update_count bigint",
    partition_by_id_range("order_item_id"),
    key=("order_item_id",),
)


def _get_latest_state(states: DataFrame) -> DataFrame:
    """Return the latest state of each order line.

    Text columns are aggregated separately so that the far more numerous attribute rows need no sort.
    """
    lines = (
        states.filter("line_row_no IS NOT NULL")
        .groupBy("order_item_id")
        .agg(*last_of(["order_id", *gold.ITEM_LABELS, "line_row_no"], "line_row_no"))
    )
    attributes = silver.latest_attributes(states.filter("update_count IS NOT NULL"))
    return lines.join(attributes, "order_item_id", "full")


def merge_lines(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Upsert the latest version of each line, updating only the attributes present in the batch."""
    lines = arrivals.silver_order_items.selectExpr(
        "order_item_id", "order_id", *gold.ITEM_LABELS, "row_no AS line_row_no"
    )
    updates = union_all(
        [lines.filter("order_item_id IS NOT NULL"), arrivals.attribute_updates]
    )
    batch.merge(LINE_STATES, updates, _get_latest_state)


def current_lines(store: MergeStore) -> DataFrame:
    """Return the current fact table, with one row per ingested order line."""
    ingested_lines = store.read(LINE_STATES).filter("line_row_no IS NOT NULL")
    return gold.with_line_metrics(ingested_lines).select(*gold.LINE_COLUMNS)


LINES_JOB = MergeJob((ORDER_ITEMS, ITEM_META), merge_lines, current_lines)
