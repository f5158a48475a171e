"""Build each streaming table by replaying the history in `data` through its query, in `batches`.

The feeds, checkpoint and tables are written to `output_dir`, which must be new. For a continuous feed,
call `read_feed` on its landing directory and pass the result to `start_merge_stream` or `start_ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.exports import MergeJob
from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.sources.archive import ExportArchive
from tillhouse.storage.merging import MergeStore
from tillhouse.storage.scratch import resolve_output_dir
from tillhouse.streaming import ingest, matching, metadata, orphans, sales, sessions
from tillhouse.streaming.feeds import start_merge_stream, replay_tables


def _replay_job(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None,
    batches: int,
    job: MergeJob,
) -> DataFrame:
    """Replay a single feed in arrival order, or multiple feeds by run date, their only shared ordering."""
    history = Warehouse.open(spark, data)
    store = MergeStore(spark, resolve_output_dir(spark, output_dir))
    replay_tables(
        [dataset.without_ignored(history.bronze(dataset)) for dataset in job.datasets],
        store.folder,
        lambda *feeds: [start_merge_stream(store, job, feeds, history.formats)],
        by="row_no" if len(job.datasets) == 1 else "run_date",
        batches=batches,
    )
    return cast_decimals_to_double(job.result(store))


def stream_source_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream archived records into Bronze or quarantine, and count accepted and rejected rows per file."""
    archive = ExportArchive.read(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    files = archive.ingested_files()
    replay_tables(
        [archive.all_records],
        base_dir,
        lambda records: [ingest.start_ingest(records, files, base_dir)],
        by="row_no",
        batches=batches,
    )
    return ingest.ingest_report(files, base_dir)


def stream_hourly_store_sales(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Aggregate hourly sales per store from the assignment feed, counting each order once."""
    return _replay_job(spark, data, output_dir, batches, sales.HOURLY_SALES_JOB)


def stream_line_metadata(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Return the current attributes of every order line from the key-value change feed."""
    return _replay_job(spark, data, output_dir, batches, metadata.METADATA_JOB)


def stream_order_assignment_match(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Match orders to their assignments; orders not assigned within an hour get nulls."""
    return _replay_job(spark, data, output_dir, batches, matching.MATCHES_JOB)


def stream_staff_sessions(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Return each staff member's work sessions and assignment counts from the assignment feed."""
    return _replay_job(spark, data, output_dir, batches, sessions.SESSIONS_JOB)


def stream_orphan_lines(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Return the lines that arrived before their order, with the wait time for resolved cases."""
    return _replay_job(spark, data, output_dir, batches, orphans.ORPHAN_CASES_JOB)
