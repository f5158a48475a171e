"""Export archive stored as two tables: `export_files` (metadata) and `export_records` (raw records)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv import BYTE_ORDER_MARK, Dialect, header_names
from tillhouse.functions.times import to_time
from tillhouse.operators.control import create_small_table
from tillhouse.operators.rows import explode_variants
from tillhouse.sources.datasets import Dataset
from tillhouse.sources.exports import (
    CSV_SUFFIX,
    INGESTED,
    LISTING_SCHEMA,
    RECORDS_SCHEMA,
    Exports,
    route_files,
)
from tillhouse.sources.records import filter_accepted, get_field_by_name, parse_files
from tillhouse.storage.files import join_path
from tillhouse.storage.scratch import Scratch


@dataclass(frozen=True)
class ExportArchive:
    """Export files for any number of run dates, split into records but not yet parsed.

    The listing has only a few rows per run date regardless of file size, so it is safe to collect.
    """

    listing: DataFrame
    all_records: DataFrame
    dialect: Dialect = Dialect()

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, dialect: Dialect = Dialect()
    ) -> ExportArchive:
        """Read the archive in `data_dir`, parsing its headers with `dialect`."""
        listing = spark.read.schema(LISTING_SCHEMA).parquet(
            join_path(data_dir, "export_files.parquet")
        )
        records = spark.read.schema(RECORDS_SCHEMA).parquet(
            join_path(data_dir, "export_records.parquet")
        )
        header = F.regexp_replace("header_line", rf"\A{BYTE_ORDER_MARK}", "")
        return cls(
            listing.withColumn("column_names", header_names(header, dialect)),
            records,
            dialect,
        )

    @classmethod
    def of(cls, exports: Exports, scratch: Scratch) -> ExportArchive:
        """Build an archive from any export source, such as a folder. Valid for the lifetime of `scratch`."""
        files = exports.files()
        csv_file_ids = [
            file.file_id
            for file in files.collect()
            if file.file_name.endswith(CSV_SUFFIX)
        ]
        return cls(files, exports.records(csv_file_ids, scratch), exports.dialect)

    def on(self, run_date: date) -> ExportArchive:
        """Return a copy of the archive with the listing filtered to one run date."""
        return replace(self, listing=self.listing.filter(F.col("run_date") == run_date))

    def run_dates(self) -> list[date]:
        return sorted(
            row.run_date for row in self.listing.select("run_date").distinct().collect()
        )

    def files(self) -> DataFrame:
        return self.listing.select("file_id", "run_date", "file_name", "column_names")

    def records(
        self, file_ids: Collection[int], scratch: Scratch | None = None
    ) -> DataFrame:
        return self.all_records.filter(F.col("file_id").isin(list(file_ids)))

    def ingested_files(self, dataset: Dataset | None = None) -> DataFrame:
        """Return the files routed to Bronze as a local table, at most one per run date and `dataset`."""
        routed = (
            route_files(self.files()).filter(F.col("status") == INGESTED).drop("status")
        )
        selected_files = [
            file
            for file in routed.collect()
            if dataset is None or file.dataset == dataset.name
        ]
        return create_small_table(routed.sparkSession, selected_files, routed.schema)

    def parsed(self, files: DataFrame) -> DataFrame:
        """Return all parsed records of `files`, including rejected ones, with the columns of `files`."""
        return parse_files(self.all_records, files, self.dialect)

    def read_columns(
        self,
        files: DataFrame,
        columns: Sequence[str],
        date_columns: Sequence[str] = (),
        time_pattern: str | None = None,
    ) -> DataFrame:
        """Read the named columns from `files`, whose headers may differ, skipping malformed records.

        `date_columns` are parsed as timestamps; all other values remain strings.
        """
        # As in `with_pushdown_barrier`, the generator stops downstream filters from re-splitting each record.
        fields = explode_variants(
            [{name: get_field_by_name(name) for name in [*columns, *date_columns]}]
        )
        records = filter_accepted(self.parsed(files)).select(
            "row_no", "file_id", "run_date", fields
        )
        return records.withColumns(
            {name: to_time(name, time_pattern) for name in date_columns}
        )
