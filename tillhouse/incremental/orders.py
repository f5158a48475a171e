"""Incremental order dimension and daily sales aggregates. Later exports supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import ORDER_METRICS
from tillhouse.functions.numbers import total
from tillhouse.incremental.exports import MergeJob
from tillhouse.model import gold
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import last_of
from tillhouse.quality.keys import require_unique
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.storage.merging import MergeBatch, MergedTable, partition_by_id_range

METRICS_SCHEMA = "order_count bigint, item_count bigint, revenue decimal(38,4)"

CURRENT_ORDERS = MergedTable(
    "current_orders",
    f"{gold.ORDER_SCHEMA}, first_run_date date, last_run_date date, export_count bigint",
    partition_by_id_range("order_id"),
    key=("order_id",),
)
DAILY_SALES = MergedTable(
    "daily_sales",
    f"order_date date, store_name string, {METRICS_SCHEMA}",
    "year(order_date) * 100 + month(order_date)",
    key=("order_date", "store_name"),
)


def _latest_offer(offers: DataFrame) -> DataFrame:
    return offers.groupBy("order_id").agg(
        *last_of(gold.ORDER_COLUMNS[1:], "last_run_date"),
        F.min("first_run_date").alias("first_run_date"),
        F.max("last_run_date").alias("last_run_date"),
        F.sum("export_count").alias("export_count"),
    )


def upsert_orders(
    batch: MergeBatch, arrivals: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Insert new orders and fully overwrite existing ones with their latest exported version.

    Each export is deduplicated and filtered independently, using the `dim_order` rules. Returns the
    stored versions of the batch's orders before and after the merge.
    """
    assignments = arrivals.silver_staff_assignment
    updates = gold.filter_timed_orders(
        gold.get_first_order_rows(assignments, per=["run_date"])
    ).selectExpr(
        *gold.ORDER_COLUMNS,
        "run_date AS first_run_date",
        "run_date AS last_run_date",
        "1L AS export_count",
    )
    return batch.merge(CURRENT_ORDERS, updates, _latest_offer, keys=assignments)


def merge_order_dimension(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Upsert orders and reject the batch if it would violate `order_id` uniqueness."""
    _, after = upsert_orders(batch, arrivals)
    require_unique(after, ["order_id"], CURRENT_ORDERS.name)


def apply_summary_delta(
    batch: MergeBatch, summary: MergedTable, before: DataFrame, after: DataFrame
) -> None:
    """Apply the delta between the `before` and `after` orders to a summary table.

    Groups with unchanged metrics are skipped, and groups with no remaining orders are deleted.
    """

    def select_signed_metrics(orders: DataFrame, sign: str) -> DataFrame:
        metric_exprs = [f"{sign}1L", f"{sign}num_items", f"{sign}total_value"]
        return orders.selectExpr(*summary.key, *metric_exprs).toDF(
            *summary.key, *ORDER_METRICS
        )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*summary.key).agg(
            *(total(metric).alias(metric) for metric in ORDER_METRICS)
        )

    deltas = sum_metrics(
        select_signed_metrics(after, "+").union(select_signed_metrics(before, "-"))
    )
    nonzero_deltas = deltas.filter(
        " OR ".join(f"{metric} != 0" for metric in ORDER_METRICS)
    )
    batch.merge(
        summary,
        batch.scratch.materialize(nonzero_deltas),
        lambda df: sum_metrics(df).filter("order_count > 0"),
    )


def merge_daily_sales(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Upsert orders and refresh daily sales per store for both their old and new order dates."""
    apply_summary_delta(batch, DAILY_SALES, *upsert_orders(batch, arrivals))


ORDERS_JOB = MergeJob(
    (ASSIGNMENTS,), merge_order_dimension, lambda store: store.read(CURRENT_ORDERS)
)
DAILY_SALES_JOB = MergeJob(
    (ASSIGNMENTS,), merge_daily_sales, lambda store: store.read(DAILY_SALES)
)
