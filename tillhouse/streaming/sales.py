"""Streaming aggregation of hourly sales per store."""

from __future__ import annotations

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.incremental.exports import MergeJob
from tillhouse.incremental.orders import METRICS_SCHEMA, apply_summary_delta
from tillhouse.model import gold
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import first_per_key
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.storage.merging import MergeBatch, MergedTable, partition_by_id_range

# First rows with a null timestamp are kept too; otherwise a later row would be treated as the order's first.
FIRST_ORDER_ROWS = MergedTable(
    "first_order_rows",
    "order_id bigint, order_timestamp timestamp_ntz, store_name string, num_items bigint,"
    f" total_value {MONEY_TYPE}, row_no bigint",
    partition_by_id_range("order_id"),
    key=("order_id",),
)
HOURLY_SALES = MergedTable(
    "hourly_sales",
    f"time_id bigint, store_name string, {METRICS_SCHEMA}",
    "time_id div 10000",
    key=("time_id", "store_name"),
)


def merge_hourly_sales(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Deduplicate orders to their first row and aggregate by the hour placed, however late they arrive."""
    order_rows = gold.extract_order_rows(arrivals.silver_staff_assignment)
    versions = batch.merge(
        FIRST_ORDER_ROWS, order_rows, lambda df: first_per_key(df, ["order_id"])
    )
    before, after = (
        gold.with_order_calendar(gold.filter_timed_orders(orders))
        for orders in versions
    )
    apply_summary_delta(batch, HOURLY_SALES, before, after)


HOURLY_SALES_JOB = MergeJob(
    (ASSIGNMENTS,), merge_hourly_sales, lambda store: store.read(HOURLY_SALES)
)
