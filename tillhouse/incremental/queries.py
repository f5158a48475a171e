"""Queries that load incremental tables from the Bronze history in `data`, in `batches` of run dates.

State is stored in `output_dir`. Rerunning a query against the same directory merges only new run
dates, so each query also serves as the nightly job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import lines, orders, snapshots, staff
from tillhouse.incremental.exports import MergeJob, load_history
from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.sources.archive import ExportArchive
from tillhouse.storage.merging import MergeStore
from tillhouse.storage.scratch import resolve_output_dir


def _run_incremental_load(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None,
    batches: int,
    job: MergeJob,
) -> DataFrame:
    store = MergeStore(spark, resolve_output_dir(spark, output_dir))
    load_history(store, job, Warehouse.open(spark, data), batches)
    return cast_decimals_to_double(job.result(store))


def dim_order_upsert(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert and return the order dimension, with later exports superseding earlier ones."""
    return _run_incremental_load(spark, data, output_dir, batches, orders.ORDERS_JOB)


def daily_sales_refresh(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Refresh and return daily sales per store, including late-arriving and corrected orders."""
    return _run_incremental_load(
        spark, data, output_dir, batches, orders.DAILY_SALES_JOB
    )


def fact_order_items_upsert(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert and return the order line fact table. Lines and metadata may arrive in either order."""
    return _run_incremental_load(spark, data, output_dir, batches, lines.LINES_JOB)


def dim_staff_merge(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge and return the staff dimension, extending activity date ranges using only each new batch."""
    return _run_incremental_load(spark, data, output_dir, batches, staff.STAFF_JOB)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between consecutive archived exports."""
    return cast_decimals_to_double(
        snapshots.diff_archived_orders(ExportArchive.read(spark, data_dir))
    )
