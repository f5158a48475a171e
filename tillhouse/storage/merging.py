"""Partitioned copy-on-write Parquet tables that apply each batch of changes exactly once.

Every partition has two directories, `part=<n>/copy=0` and `copy=1`. A batch reads the active copy of
each affected partition and overwrites the inactive one. Finally, it writes a small commit file that
lists the active copies of all tables. A failure before the commit leaves the tables unchanged, so no
recovery is needed. Each store directory must have a single writer.

Only rows matching the batch's keys are merged and shuffled. The other rows of an affected partition
are copied unchanged. Append-only logs avoid that copy: each of their two copies is a sequence of
segment directories, and a batch adds one segment to the active sequence. Only a full sequence is
compacted, into the first segment of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.control import create_small_table
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path
from tillhouse.storage.scratch import Scratch

# Approximate number of write tasks per partition; adaptive query execution coalesces or splits them.
WRITERS_PER_PARTITION = 16
MAX_ID_RANGES = 1 << 16
# Number of batches appended to a log partition before it is compacted.
LOG_SEGMENTS = 32


def partition_by_id_range(column: str) -> str:
    """Return a SQL expression that partitions by ranges of `id_width` ids, modulo `MAX_ID_RANGES`.

    The store supplies `id_width`. Ids increase over time, so a day's changes affect only a few
    partitions, whereas hash partitioning would spread them across all partitions.
    """
    return f"coalesce(pmod({column} div {{id_width}}, {MAX_ID_RANGES}), -1)"


@dataclass(frozen=True)
class MergedTable:
    """A table definition: its name, DDL schema and the SQL expression for its partition number.

    Rows with the same `key` values are updated together, independently of all other rows. A table with
    multiple `segments` per copy is an append-only log, modified only through `MergeBatch.append`.
    """

    name: str
    schema: str
    part: str
    key: tuple[str, ...]
    segments: int = 1

    def current(self, latest_copy: int) -> range:
        """Return a partition's active copy numbers, given the most recently written one."""
        return range(latest_copy - latest_copy % self.segments, latest_copy + 1)

    def spare(self, latest_copy: int) -> int:
        """Return the copy number to write next, which is never an active one."""
        return (latest_copy + 1) % (2 * self.segments)


class MergeScope(NamedTuple):
    """The keys that a batch changes, and the partitions that may contain their rows."""

    keys: DataFrame
    parts: set[str]


@dataclass(frozen=True)
class Commit:
    """The state after a batch: the writer's progress and each table's active copy per partition."""

    version: int = 0
    progress: Any = None
    copies: dict[str, dict[str, int]] = field(default_factory=dict)
    id_width: int = 1 << 24


class MergeStore:
    """A directory of tables that are committed atomically along with the writer's `progress`.

    `id_width` sets a new store's id range size; if omitted, the first batch sets it. It never changes later.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_width: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = path
        self.files = HadoopFileSystem(spark)
        self._id_width = id_width

    def path(self, *names: str) -> str:
        return join_path(self.folder, *names)

    def _note_path(self, version: int) -> str:
        """Return the commit file path. Two files alternate so a partial write never loses the last commit."""
        return self.path(f"commit-{version % 2}.json")

    def last_commit(self) -> Commit:
        payloads = [
            self.files.read_json(self._note_path(version)) for version in (0, 1)
        ]
        commits = [Commit(**payload) for payload in payloads if payload]
        return max(commits, key=lambda commit: commit.version, default=Commit())

    def progress(self) -> Any:
        """Return the progress recorded by the last batch, or None before the first commit."""
        return self.last_commit().progress

    def read(self, table: MergedTable) -> DataFrame:
        """Read the table as of the last commit. The result stays valid while one more batch is merged."""
        return self.read_copies(table, self.last_commit().copies.get(table.name, {}))

    def read_copies(self, table: MergedTable, copies: Mapping[str, int]) -> DataFrame:
        """Read the partitions in `copies`, each as of the given copy number."""
        if not copies:
            return create_small_table(self.spark, [], table.schema)
        paths = [
            self.path(table.name, f"part={part}", f"copy={copy}")
            for part, latest_copy in copies.items()
            for copy in table.current(latest_copy)
        ]
        return self.spark.read.schema(table.schema).parquet(*map(literal_path, paths))

    @contextmanager
    def batch(
        self,
        progress: Any,
        compute_id_width: Callable[[], int] = lambda: Commit.id_width,
    ) -> Iterator[MergeBatch]:
        """Yield a batch for staging changes, then commit them with the new `progress` on success."""
        last_commit = self.last_commit()
        if not last_commit.version:
            last_commit = Commit(id_width=self._id_width or compute_id_width())
        with Scratch(self.spark) as scratch:
            batch = MergeBatch(self, last_commit, scratch)
            yield batch
        commit = Commit(
            last_commit.version + 1,
            progress,
            last_commit.copies | batch.new_copies,
            last_commit.id_width,
        )
        self.files.write_json(self._note_path(commit.version), asdict(commit))


class MergeBatch:
    """The staged changes of one batch, at most one per table. They are not visible until committed."""

    def __init__(self, store: MergeStore, last: Commit, scratch: Scratch) -> None:
        self._store = store
        self._last = last
        self.scratch = scratch
        self.new_copies: dict[str, dict[str, int]] = {}

    def _copies(self, table: MergedTable) -> dict[str, int]:
        return self._last.copies.get(table.name, {})

    def _part(self, table: MergedTable) -> str:
        return f"{table.part.format(id_width=self._last.id_width)} AS part"

    def reach(self, table: MergedTable, changes: DataFrame) -> MergeScope:
        """Return the scope of `changes`, valid for any table with the same key and partitioning."""
        if not self._last.copies:
            return MergeScope(changes.select(*table.key), set())
        key_parts = changes.selectExpr(*table.key, self._part(table)).distinct()
        observation = Observation()
        keys = self.scratch.materialize(
            key_parts.observe(observation, F.collect_set("part").alias("parts"))
        )
        return MergeScope(keys.drop("part"), set(map(str, observation.get["parts"])))

    def _stored(self, table: MergedTable, scope: MergeScope, how: str) -> DataFrame:
        copies = {
            part: copy
            for part, copy in self._copies(table).items()
            if part in scope.parts
        }
        df = self._store.read_copies(table, copies)
        return lookup_join(df, scope.keys, *table.key, how=how) if copies else df

    def read(self, table: MergedTable, scope: MergeScope) -> DataFrame:
        """Read the rows for the keys in `scope` as they were before this batch."""
        return self._stored(table, scope, "left_semi")

    def rewrite(
        self, table: MergedTable, scope: MergeScope, df: DataFrame
    ) -> DataFrame:
        """Replace all rows for the keys in `scope` with `df`, and read the new rows back."""
        written = self.replace(
            table, scope.parts, df, self._stored(table, scope, "left_anti")
        )
        return (
            lookup_join(written, scope.keys, *table.key, how="left_semi")
            if scope.parts
            else written
        )

    def replace(
        self,
        table: MergedTable,
        parts: Collection[str],
        df: DataFrame,
        unchanged: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite `parts` and any new partitions with the union of `df` and `unchanged`.

        Returns the written rows, read back from storage. Only `df` is shuffled to the write tasks.
        """
        if table.segments > 1:
            raise ValueError(f"{table.name} is a log, whose rows cannot be replaced")
        written = self._write(table, parts, df, unchanged)
        untouched = {
            part: copy
            for part, copy in self._copies(table).items()
            if part not in parts
        }
        self.new_copies[table.name] = untouched | written
        return self._store.read_copies(table, written)

    def append(self, table: MergedTable, scope: MergeScope, df: DataFrame) -> None:
        """Append `df` to a log, compacting only the partitions in `scope` that are at the segment limit."""
        copies = self._copies(table)
        affected = scope.parts & copies.keys()
        full = {
            part: copies[part]
            for part in affected
            if len(table.current(copies[part])) == table.segments
        }
        rows_to_compact = self._store.read_copies(table, full) if full else None
        self.new_copies[table.name] = copies | self._write(
            table, scope.parts, df, rows_to_compact
        )

    def _write(
        self,
        table: MergedTable,
        parts: Collection[str],
        df: DataFrame,
        unchanged: DataFrame | None,
    ) -> dict[str, int]:
        """Overwrite the next inactive copy of each partition that receives rows; return the copy numbers."""
        targets = {
            part: table.spare(copy) for part, copy in self._copies(table).items()
        }
        observation = Observation()
        target_copy = F.lit(0)
        for copy, part_group in groupby(sorted(targets, key=targets.get), targets.get):
            target_copy = F.when(
                F.expr(f"part IN ({', '.join(part_group)})"), copy
            ).otherwise(target_copy)
        output_df = (
            df.to(StructType.fromDDL(table.schema))
            .selectExpr(
                "*",
                self._part(table),
                f"pmod(hash(*), {WRITERS_PER_PARTITION}) AS writer",
            )
            .hint("rebalance", "part", "writer")
            .drop("writer")
        )
        if parts and unchanged is not None:
            coalesced = unchanged.coalesce(len(parts) * WRITERS_PER_PARTITION)
            output_df = output_df.union(coalesced.selectExpr("*", self._part(table)))
        (
            output_df.observe(observation, F.collect_set("part").alias("parts"))
            .withColumn("copy", target_copy)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._store.path(table.name),
                mode="overwrite",
                partitionBy=["part", "copy"],
            )
        )
        written = {
            str(part): targets.get(str(part), 0) for part in observation.get["parts"]
        }
        if unread := written.keys() & (targets.keys() - parts):
            raise RuntimeError(
                f"{table.name}: rows would replace the unread partitions {sorted(unread)}"
            )
        return written

    def merge(
        self,
        table: MergedTable,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert `updates`, using `combine` to reduce them with the existing rows for the same keys.

        If `updates` is expensive to compute, pass a cheaper DataFrame containing its keys as `keys`.
        Returns the rows for those keys before and after the upsert.
        """
        scope = self.reach(table, updates if keys is None else keys)
        before = self.read(table, scope)
        return before, self.rewrite(
            table, scope, combine(before.union(updates.select(*before.columns)))
        )
