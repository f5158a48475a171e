"""Helpers to read file streams, merge them into tables, and replay historical data as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.incremental.exports import MergeJob, batch_run_dates
from tillhouse.model.silver import ValueFormats
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import union_all
from tillhouse.session import run_in_parallel
from tillhouse.sources.datasets import Dataset
from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path
from tillhouse.storage.merging import MergeStore


def read_feed(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that land in `landing_dir` or any of its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(literal_path(landing_dir))


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger a micro-batch every `interval`; without one, process all available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_merge_stream(
    store: MergeStore,
    job: MergeJob,
    feeds: Sequence[DataFrame],
    formats: ValueFormats = ValueFormats(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges the feeds, one per dataset of the job, into the store.

    The store records the last committed batch id, so a micro-batch that Spark replays is skipped.
    """
    # Spark cannot prune columns through `foreachBatch`, so the large text columns are dropped here.
    tagged_feeds = [
        dataset.without_ignored(feed).select(F.struct("*").alias(dataset.name))
        for dataset, feed in zip(job.datasets, feeds, strict=True)
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def get_bronze(dataset: Dataset) -> DataFrame:
            return batch_df.filter(f"{dataset.name} IS NOT NULL").select(
                f"{dataset.name}.*"
            )

        last_batch_id = store.progress()
        if last_batch_id is None or batch_id > last_batch_id:
            job.apply(store, Warehouse(get_bronze, formats), batch_id)

    writer = union_all(tagged_feeds).writeStream.option(
        "checkpointLocation", store.path("checkpoint")
    )
    return with_trigger(writer, interval).foreachBatch(merge_batch).start()


def _compute_batch_boundaries(
    tables: Sequence[DataFrame], by: str, batches: int
) -> list[date] | list[int]:
    """Return the inclusive upper bound of the `by` column for each batch except the last."""
    if by == "run_date":
        return [run_dates[-1] for run_dates in batch_run_dates(tables, batches)[:-1]]
    percentiles = [i / batches for i in range(1, batches + 1)]
    values = union_all(table.select(by) for table in tables)
    return sorted(
        set(values.agg(F.percentile_approx(by, percentiles)).first()[0] or [])
    )[:-1]


def replay_tables(
    tables: Sequence[DataFrame],
    base_dir: str,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    *,
    by: str,
    batches: int,
) -> None:
    """Replay stored tables through streaming queries, split into `batches` in ascending `by` order.

    `start_queries` receives one feed per table and starts queries that stop once they have caught up.
    Every batch after the first therefore restarts them from their checkpoints, as after a deployment.
    """
    spark = tables[0].sparkSession
    fs = HadoopFileSystem(spark)
    boundaries = _compute_batch_boundaries(tables, by, batches)
    table_indices = range(len(tables))
    batch_indices = range(len(boundaries) + 1)
    landing_dirs = [
        join_path(base_dir, "feeds", str(table_idx)) for table_idx in table_indices
    ]

    def get_staging_path(table_idx: int, batch_idx: int) -> str:
        return join_path(base_dir, "waiting", f"{table_idx}-{batch_idx}")

    def stage_batch(table_idx: int, batch_idx: int) -> None:
        lower_filter = (
            F.col(by) > boundaries[batch_idx - 1] if batch_idx > 0 else F.lit(True)
        )
        upper_filter = (
            F.col(by) <= boundaries[batch_idx]
            if batch_idx < len(boundaries)
            else F.lit(True)
        )
        tables[table_idx].filter(lower_filter & upper_filter).write.parquet(
            get_staging_path(table_idx, batch_idx)
        )
        fs.make_folder(landing_dirs[table_idx])

    run_in_parallel(
        spark,
        lambda indices: stage_batch(*indices),
        product(table_indices, batch_indices),
    )
    feeds = [
        read_feed(spark, path, table.schema)
        for path, table in zip(landing_dirs, tables)
    ]
    for batch_idx in batch_indices:
        for table_idx in table_indices:
            fs.move(
                get_staging_path(table_idx, batch_idx),
                join_path(landing_dirs[table_idx], str(batch_idx)),
            )
        await_all(start_queries(*feeds))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, and stop them all if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
