"""Streaming upserts of the product, quantity and amounts of every order line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.incremental.exports import MergeJob
from tillhouse.incremental.lines import ATTRIBUTES_SCHEMA
from tillhouse.model.silver import ATTRIBUTES, latest_attributes
from tillhouse.model.warehouse import Warehouse
from tillhouse.sources.datasets import ITEM_META
from tillhouse.storage.merging import (
    MergeBatch,
    MergedTable,
    MergeStore,
    partition_by_id_range,
)

LINE_METADATA = MergedTable(
    "line_metadata",
    f"order_item_id bigint, {ATTRIBUTES_SCHEMA}, update_count bigint",
    partition_by_id_range("order_item_id"),
    key=("order_item_id",),
)


def merge_metadata(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Upsert key-value changes in any arrival order; a lower `row_no` never overwrites a higher one."""
    batch.merge(LINE_METADATA, arrivals.attribute_updates, latest_attributes)


def current_metadata(store: MergeStore) -> DataFrame:
    """Return the current attributes and update count of each order line."""
    return store.read(LINE_METADATA).select(
        "order_item_id", *ATTRIBUTES, "update_count"
    )


METADATA_JOB = MergeJob((ITEM_META,), merge_metadata, current_metadata)
