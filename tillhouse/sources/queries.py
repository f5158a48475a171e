"""Queries over the delivered files and parsed records of the export archive in `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv import Dialect
from tillhouse.functions.numbers import to_integer, to_money
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.exports import file_manifest
from tillhouse.sources.records import filter_accepted, filter_rejected
from tillhouse.storage.lake import QUARANTINE, Lake


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered file with its dataset, size and ingestion status."""
    archive = ExportArchive.read(spark, data_dir)
    return file_manifest(archive.files(), archive.all_records)


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of all ingested files, split into fields but otherwise unchanged."""
    archive = ExportArchive.read(spark, data_dir)
    records = archive.parsed(archive.ingested_files())
    return filter_accepted(records).select(
        "row_no", "run_date", "dataset", "field_values"
    )


def csv_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed records with their raw bytes, and list them with the rejection reason."""
    archive = ExportArchive.read(spark, data_dir)
    lake = Lake.for_output(spark, output_dir)
    rejected = filter_rejected(archive.parsed(archive.ingested_files()))
    metadata_columns = ["row_no", "run_date", "dataset", "reason"]
    quarantined = lake.write(
        QUARANTINE, "csv_records", rejected.select(*metadata_columns, "record_bytes")
    )
    return quarantined.select(
        *metadata_columns, F.length("record_bytes").cast("long").alias("byte_count")
    )


def csv_regional_dialect(
    spark: SparkSession,
    data_dir: str,
    separator: str = ";",
    encoding: str = "iso-8859-1",
    date_columns: Sequence[str] = ("fecha", "post_date"),
) -> DataFrame:
    """Read typed orders from the point-of-sale exports, which use their own separator and encoding."""
    archive = ExportArchive.read(spark, data_dir, Dialect(separator, encoding))
    matching_files = archive.listing.filter(
        F.col("header_line").contains(separator)
    ).drop("header_line")
    columns = ["order_id", "store_name", "staff_name", "total_value"]
    orders = archive.read_columns(matching_files, columns, date_columns)
    typed_columns = {
        "order_id": to_integer("order_id"),
        "total_value": to_money("total_value"),
    }
    return cast_decimals_to_double(orders.withColumns(typed_columns).drop("run_date"))
