"""The layered Parquet tables that the jobs publish."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path
from tillhouse.storage.scratch import resolve_output_dir

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUARANTINE = "quarantine"
AUDIT = "audit"
MODELS = "models"

# Written to a table's directory after its data. It stores the schema, and Parquet readers ignore it.
COMPLETE_MARKER = "_COMPLETE"


def parse_run_date(value: date | str | None) -> date:
    """Parse a run date from a date or a strict `YYYY-MM-DD` string; None means today."""
    if value is None:
        return date.today()
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return date.fromisoformat(value)
    except ValueError:
        pass
    raise ValueError(
        f"a run date must be a real date written as YYYY-MM-DD, not {value!r}"
    )


@dataclass(frozen=True)
class Lake:
    """Reads and writes tables at `<base_dir>/<layer>/<table>`, or one daily snapshot of them.

    With a `run_date`, each table maps to its `run_date=YYYY-MM-DD` partition, and writes overwrite only
    that partition. `on_write` is a progress callback that receives each completed table's layer and path.
    """

    spark: SparkSession
    base_dir: str
    run_date: date | None = None
    on_write: Callable[[str, str], None] | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Lake:
        """Return the lake at `output_dir`, defaulting to a new one in the shared directory."""
        return cls(spark, resolve_output_dir(spark, output_dir))

    @cached_property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark)

    def on(self, run_date: date | str | None) -> Lake:
        """Return this lake scoped to one run date's snapshot; None means today."""
        return replace(self, run_date=parse_run_date(run_date))

    def _folder(self, layer: str, table: str) -> str:
        if not table.strip(".") or "/" in table:
            raise ValueError(f"{table!r} cannot name a table")
        return join_path(self.base_dir, layer, table)

    def path(self, layer: str, table: str) -> str:
        table_dir = self._folder(layer, table)
        return (
            join_path(table_dir, f"run_date={self.run_date}")
            if self.run_date
            else table_dir
        )

    def _stored_schema(self, layer: str, table: str) -> StructType | None:
        marker = self.files.read_json(
            join_path(self.path(layer, table), COMPLETE_MARKER)
        )
        return None if marker is None else StructType.fromJson(marker)

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table has been fully written."""
        return self._stored_schema(layer, table) is not None

    def _schema(self, layer: str, table: str) -> StructType:
        schema = self._stored_schema(layer, table)
        if schema is None:
            raise FileNotFoundError(f"no complete table at {self.path(layer, table)}")
        return schema

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a fully written table, adding the `run_date` column for a snapshot."""
        reader = self.spark.read.schema(self._schema(layer, table))
        df = reader.parquet(literal_path(self.path(layer, table)))
        return df.withColumn("run_date", F.lit(self.run_date)) if self.run_date else df

    @contextmanager
    def _replacing(self, layer: str, table: str, schema: StructType) -> Iterator[str]:
        """Yield the path to overwrite, then write the completion marker if the block succeeds."""
        path = self.path(layer, table)
        if not self.run_date and self.run_dates(layer, table):
            raise FileExistsError(
                f"{path} holds daily snapshots, which an undated table must not replace"
            )
        yield path
        self.files.write_json(join_path(path, COMPLETE_MARKER), schema.jsonValue())
        if self.on_write:
            self.on_write(layer, path)

    def _overwrite_with_no_rows(self, path: str, schema: StructType) -> None:
        self.spark.createDataFrame([], schema).limit(0).write.mode("overwrite").parquet(
            path
        )

    def save(
        self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table, even if `df` is empty."""
        output_df = df.drop("run_date") if self.run_date else df
        with self._replacing(layer, table, output_df.schema) as path:
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(path)

    def adopt(
        self, layer: str, table: str, source_dir: str, schema: StructType
    ) -> None:
        """Overwrite a table by moving in the Parquet files from `source_dir` on the same file system."""
        with self._replacing(layer, table, schema) as path:
            self._overwrite_with_no_rows(path, schema)
            for file in self.files.entries(source_dir):
                self.files.move(file.path, join_path(path, file.name))

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.save(layer, table, df)
        return self.read(layer, table)

    def withdraw(self, layer: str, table: str) -> None:
        """Overwrite an earlier run's full or partial output with an empty table and no completion marker."""
        path = self.path(layer, table)
        if any(file.name.endswith(".parquet") for file in self.files.entries(path)):
            schema = (
                self._stored_schema(layer, table)
                or self.spark.read.parquet(literal_path(path)).schema
            )
            self._overwrite_with_no_rows(path, schema)

    def run_dates(self, layer: str, table: str) -> list[date]:
        """Return the dates that have a complete snapshot of a table, oldest first."""
        names = [entry.name for entry in self.files.entries(self._folder(layer, table))]
        date_strings = [
            name.removeprefix("run_date=")
            for name in names
            if name.startswith("run_date=")
        ]
        return [
            day
            for day in map(parse_run_date, date_strings)
            if self.on(day).has(layer, table)
        ]

    def read_dates(
        self, layer: str, table: str, run_dates: Iterable[date]
    ) -> DataFrame:
        """Read one or more snapshots into one DataFrame, with a merged schema and a `run_date` column."""
        snapshots = [self.on(day) for day in run_dates]
        table_dir = self._folder(layer, table)
        if not snapshots:
            raise FileNotFoundError(f"no snapshot in {table_dir}")
        fields = {
            f.name.lower(): f
            for snapshot in snapshots
            for f in snapshot._schema(layer, table)
        }
        schema = StructType(list(fields.values())).add("run_date", DateType())
        paths = [literal_path(snapshot.path(layer, table)) for snapshot in snapshots]
        return (
            self.spark.read.schema(schema).option("basePath", table_dir).parquet(*paths)
        )
