"""Streaming audit of orphan order lines, which arrive before their parent order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.incremental.exports import MergeJob
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.sources.datasets import ASSIGNMENTS, ORDER_ITEMS
from tillhouse.storage.merging import MergeBatch, MergedTable, partition_by_id_range

LINE_COLUMNS = ["row_no", "order_item_id", "order_id", "run_date"]
KNOWN_ORDERS = MergedTable(
    "known_orders",
    "order_id bigint, resolved_on date",
    partition_by_id_range("order_id"),
    key=("order_id",),
)
# Lines with a null order id never resolve. They are partitioned by month to avoid rewriting history.
ORPHAN_CASES = MergedTable(
    "orphan_cases",
    "row_no bigint, order_item_id bigint, order_id bigint, run_date date, resolved_on date, wait_days int",
    f"IF(order_id IS NULL, -coalesce(year(run_date) * 100 + month(run_date), 1), {KNOWN_ORDERS.part})",
    KNOWN_ORDERS.key,
)


def merge_cases(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Open a case for each line whose order is missing on its run date; resolve it when the order arrives.

    If the order was exported on time and the assignment feed merely lagged, the case is deleted.
    """
    orders = arrivals.silver_staff_assignment.selectExpr(
        "order_id", "run_date AS resolved_on"
    ).dropna()
    new_lines = arrivals.silver_order_items.select(*LINE_COLUMNS)
    scope = batch.reach(ORPHAN_CASES, union_all([orders, new_lines]))
    order_dates = batch.read(KNOWN_ORDERS, scope).union(orders)
    earliest_dates = order_dates.groupBy("order_id").agg(
        F.min("resolved_on").alias("resolved_on")
    )
    known_orders = batch.rewrite(KNOWN_ORDERS, scope, earliest_dates)
    lines = lookup_join(
        batch.read(ORPHAN_CASES, scope).select(*LINE_COLUMNS).union(new_lines),
        known_orders,
        "order_id",
    )
    cases = lines.filter("resolved_on IS NULL OR resolved_on > run_date")
    batch.rewrite(
        ORPHAN_CASES,
        scope,
        cases.withColumn("wait_days", F.datediff("resolved_on", "run_date")),
    )


ORPHAN_CASES_JOB = MergeJob(
    (ORDER_ITEMS, ASSIGNMENTS), merge_cases, lambda store: store.read(ORPHAN_CASES)
)
