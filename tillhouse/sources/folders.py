"""Read the CSV exports that the shop delivers to `<base_dir>/source/YYYY/MM/DD/`."""

from __future__ import annotations

import codecs
import logging
import re
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv import Dialect, header_names
from tillhouse.functions.times import to_time
from tillhouse.operators.control import create_small_table
from tillhouse.operators.rows import union_all
from tillhouse.sources.exports import CSV_SUFFIX, LISTING_SCHEMA, RECORDS_SCHEMA
from tillhouse.sources.framing import assemble_records
from tillhouse.sources.lines import read_lines
from tillhouse.sources.records import build_bronze_table, parse_records, filter_rejected
from tillhouse.storage.files import FileEntry, HadoopFileSystem, join_path
from tillhouse.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

# In a multipart export, these prefixes identify marker files such as `_SUCCESS` rather than data files.
MARKER_PREFIXES = (".", "_")


def source_folder(base_dir: str, run_date: date) -> str:
    """Return the source folder path for a run date."""
    return join_path(base_dir, "source", *run_date.isoformat().split("-"))


class CsvFiles:
    """An export source backed by files from one run date. Only names ending in `suffix` are opened.

    A large export may arrive as a folder named like the file, containing part files that are split at
    line boundaries and ordered by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        exports: Sequence[FileEntry],
        run_date: date | None,
        dialect: Dialect,
        suffix: str = "",
    ) -> None:
        self.spark = spark
        self.run_date = run_date
        self.dialect = dialect
        self._files = HadoopFileSystem(spark)
        self._names = [export.name for export in exports]
        self._pieces = [
            self._pieces_of(export) if export.name.endswith(suffix) else []
            for export in exports
        ]

    @classmethod
    def delivered_on(
        cls,
        spark: SparkSession,
        base_dir: str,
        run_date: date,
        dialect: Dialect = Dialect(),
    ) -> CsvFiles:
        """Create a source from all entries in a run date's source folder."""
        entries = HadoopFileSystem(spark).entries(source_folder(base_dir, run_date))
        return cls(spark, entries, run_date, dialect, CSV_SUFFIX)

    def _pieces_of(self, export: FileEntry) -> list[FileEntry]:
        parts = [export]
        if export.is_folder:
            parts = [
                p
                for p in self._files.entries(export.path)
                if not p.name.startswith(MARKER_PREFIXES)
            ]
        return [part for part in parts if part.size and not part.is_folder]

    def _frame(self, file_ids: Collection[int], scratch: Scratch) -> DataFrame:
        lines = union_all(
            read_lines(self.spark, self._pieces[file_id]).selectExpr(
                f"{file_id}L AS file_id", "*"
            )
            for file_id in file_ids
        )
        return assemble_records(lines, self.dialect, scratch)

    def _read_header(self, file_id: int) -> bytes:
        """Read the first line, or the whole first record if a quoted column name spans multiple lines."""
        line = self._files.first_line(self._pieces[file_id][0].path).removeprefix(
            codecs.BOM_UTF8
        )
        if not re.fullmatch(self.dialect.open_record_pattern.encode(), line):
            return line
        with Scratch(self.spark) as scratch:
            record = (
                self._frame([file_id], scratch)
                .filter("row_no = 1")
                .first()
                .record_bytes
            )
        header_match = re.match(
            rf"{self.dialect.record_pattern}(?=\r|\Z)".encode(), record
        )
        return bytes(header_match[0]) if header_match else line

    @cached_property
    def _headers(self) -> list[bytes | None]:
        return [
            self._read_header(file_id) if parts else None
            for file_id, parts in enumerate(self._pieces)
        ]

    def files(self) -> DataFrame:
        encoding = self.dialect.encoding
        rows = [
            (
                file_id,
                self.run_date,
                name,
                header if header is None else header.decode(encoding, "replace"),
            )
            for file_id, (name, header) in enumerate(zip(self._names, self._headers))
        ]
        names = header_names("header_line", self.dialect).alias("column_names")
        return create_small_table(self.spark, rows, LISTING_SCHEMA).select(
            "file_id", "run_date", "file_name", names
        )

    def records(self, file_ids: Collection[int], scratch: Scratch) -> DataFrame:
        """Return the records after each header. `row_no` is the record's starting line number in its file."""
        non_empty_ids = [file_id for file_id in file_ids if self._pieces[file_id]]
        if not non_empty_ids:
            return create_small_table(self.spark, [], RECORDS_SCHEMA)
        # With CR-only line endings, the whole file is read as the first record. Keep it so it gets rejected.
        header_length = F.lit([len(header or b"") for header in self._headers])[
            F.col("file_id").cast("int")
        ]
        is_data = (F.col("row_no") > 1) | (F.length("record_bytes") > header_length)
        return self._frame(non_empty_ids, scratch).filter(is_data)


def warn_of_damage(damaged: DataFrame) -> None:
    """Log how many records were rejected for each reason."""
    for reason, count, first_line in (
        damaged.groupBy("reason").agg(F.count("*"), F.min("row_no")).collect()
    ):
        log.warning(
            "left out %d records (%s), the first on line %d", count, reason, first_line
        )


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    date_columns: Collection[str] = (),
    time_pattern: str | None = None,
    on_damage: Callable[[DataFrame], object] = warn_of_damage,
) -> DataFrame:
    """Read a single CSV file using the ingestion rules, returning `row_no` and the file's columns.

    `date_columns` are parsed as timestamps; all other values remain strings. `on_damage` is called with
    a DataFrame of malformed records containing `row_no`, `reason` and `record_bytes`.
    """
    source = CsvFiles(spark, [HadoopFileSystem(spark).entry(str(path))], None, dialect)
    column_names = source.files().first().column_names or []
    with Scratch(spark) as scratch:
        parsed = parse_records(source.records([0], scratch), len(column_names), dialect)
        rejected_bytes = F.when(F.col("reason").isNotNull(), F.col("record_bytes"))
        parsed = materialize(parsed.withColumn("record_bytes", rejected_bytes))
    on_damage(filter_rejected(parsed).select("row_no", "reason", "record_bytes"))
    timestamp_columns = {name: to_time(name, time_pattern) for name in date_columns}
    return build_bronze_table(parsed, column_names).withColumns(timestamp_columns)
