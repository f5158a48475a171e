"""Streaming ingestion: every incoming record is written to Bronze or to quarantine, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.csv import Dialect
from tillhouse.functions.numbers import total
from tillhouse.operators.rows import union_all
from tillhouse.sources.records import parse_files
from tillhouse.storage.files import join_path, literal_path
from tillhouse.storage.lake import BRONZE, QUARANTINE
from tillhouse.streaming.feeds import with_trigger

PARTITION_COLUMNS = ["dataset", "run_date"]
# Headers vary between files, so values are stored as an array; look up their names by `file_id`.
# Accepted records store their field values; rejected records store the reason and the raw bytes.
SCHEMA = (
    "row_no bigint, file_id bigint, field_values array<string>, reason string, record_bytes binary,"
    " zone string, dataset string, run_date date"
)


def start_ingest(
    records: DataFrame,
    files: DataFrame,
    output_dir: str,
    dialect: Dialect = Dialect(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append the streamed records of the ingested `files` to `records/zone=bronze` or `zone=quarantine`.

    Both zones share one write, so each record is parsed once. Spark's file sink commits each
    micro-batch to its metadata log, so a restart produces no duplicates.
    """
    parsed_df = parse_files(records, files, dialect).selectExpr(
        "row_no",
        "file_id",
        "IF(reason IS NULL, field_values, NULL) AS field_values",
        "reason",
        "IF(reason IS NULL, NULL, record_bytes) AS record_bytes",
        f"IF(reason IS NULL, '{BRONZE}', '{QUARANTINE}') AS zone",
        *PARTITION_COLUMNS,
    )
    return (
        with_trigger(parsed_df.writeStream, interval)
        .partitionBy("zone", *PARTITION_COLUMNS)
        .option("checkpointLocation", join_path(output_dir, "checkpoint"))
        .start(join_path(output_dir, "records"), format="parquet")
    )


def ingest_report(files: DataFrame, output_dir: str) -> DataFrame:
    """Count accepted rows, rejected rows and null fields in accepted rows for each ingested file."""
    records = files.sparkSession.read.schema(SCHEMA).parquet(
        literal_path(join_path(output_dir, "records"))
    )
    record_counts = records.selectExpr(
        *PARTITION_COLUMNS,
        f"int(zone = '{BRONZE}') AS accepted_rows",
        f"int(zone = '{QUARANTINE}') AS rejected_rows",
        "array_size(field_values) - array_size(array_compact(field_values)) AS null_fields",
    )
    combined_df = union_all([files.select(*PARTITION_COLUMNS), record_counts])
    metrics = ["accepted_rows", "rejected_rows", "null_fields"]
    return combined_df.groupBy("run_date", "dataset").agg(
        *(total(name).alias(name) for name in metrics)
    )
