"""The export source interface and the routing rules that select files for ingestion."""

from __future__ import annotations

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv import Dialect
from tillhouse.functions.numbers import total
from tillhouse.sources.datasets import infer_dataset
from tillhouse.storage.scratch import Scratch

CSV_SUFFIX = ".csv"
INGESTED = "ingested"
LISTING_SCHEMA = "file_id bigint, run_date date, file_name string, header_line string"
FILES_SCHEMA = (
    "file_id bigint, run_date date, file_name string, column_names array<string>"
)
RECORDS_SCHEMA = "row_no bigint, file_id bigint, record_bytes binary"


class Exports(Protocol):
    """A source of export files and raw records, backed by date-partitioned folders or an archive table."""

    dialect: Dialect

    def files(self) -> DataFrame:
        """Return one `FILES_SCHEMA` row per file. Empty files have null `column_names`."""

    def records(self, file_ids: Collection[int], scratch: Scratch) -> DataFrame:
        """Return one `RECORDS_SCHEMA` row per record in `file_ids`, valid for the lifetime of `scratch`."""


def route_files(files: DataFrame) -> DataFrame:
    """Add each file's `dataset` and `status`: not_csv, unknown, superseded, empty or ingested.

    When several files share a dataset and run date, the one whose name sorts last supersedes the others,
    because retried exports reuse the original name with a later timestamp.
    """
    is_csv = F.col("file_name").endswith(CSV_SUFFIX)
    latest_first = Window.partitionBy("run_date", "dataset").orderBy(
        F.desc("file_name"), F.desc("file_id")
    )
    status = (
        F.when(~is_csv, "not_csv")
        .when(F.col("dataset").isNull(), "unknown")
        .when(F.row_number().over(latest_first) > 1, "superseded")
        .when(F.col("column_names").isNull(), "empty")
        .otherwise(INGESTED)
    )
    routed = files.withColumn(
        "dataset", F.when(is_csv, infer_dataset(F.col("file_name")))
    )
    return routed.withColumn("status", status)


def file_manifest(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's dataset, status, record count and byte count. Counts include malformed records."""
    file_stats = records.groupBy("file_id").agg(
        F.count("*").alias("record_count"),
        total(F.length("record_bytes")).alias("byte_count"),
    )
    routed = route_files(files).select(
        "file_id", "run_date", "file_name", "dataset", "status"
    )
    return routed.join(file_stats, "file_id", "left").fillna(
        0, ["record_count", "byte_count"]
    )
