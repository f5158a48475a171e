"""Idempotent merges of full exports into a store, tracked by run date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.silver import id_column
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import union_all
from tillhouse.sources.datasets import Dataset
from tillhouse.storage.merging import MergeBatch, MergeStore

# A partition holds about one run date's IDs, bounded to between a few hundred KB and a few hundred MB.
FEWEST_PARTITION_IDS = 1 << 13
MOST_PARTITION_IDS = 1 << 24


@dataclass(frozen=True)
class MergeJob:
    """A job that maintains an incremental table through nightly or streaming merges.

    `merge` receives a Warehouse over the new rows of `datasets`; `result` reads the table.
    """

    datasets: tuple[Dataset, ...]
    merge: Callable[[MergeBatch, Warehouse], object]
    result: Callable[[MergeStore], DataFrame]

    def _fitting_width(self, incoming: Warehouse) -> int:
        """Estimate a partition's ID range width from the number of IDs per run date and their spacing."""
        dataset = self.datasets[-1]
        df = incoming.bronze(dataset)
        key = id_column(
            df, "order_id" if "order_id" in dataset.columns else "order_item_id"
        )
        num_ids, num_dates, quartiles = df.agg(
            F.approx_count_distinct(key),
            F.approx_count_distinct("run_date"),
            F.percentile_approx(key, [0.25, 0.75], 100),
        ).first()
        id_spacing = (
            max(1, 2 * (quartiles[1] - quartiles[0]) / num_ids) if num_ids else 1
        )
        ids_per_partition = min(
            max(num_ids / max(num_dates, 1), FEWEST_PARTITION_IDS), MOST_PARTITION_IDS
        )
        return min(round(ids_per_partition * id_spacing), 1 << 62)

    def apply(self, store: MergeStore, incoming: Warehouse, progress: object) -> None:
        """Merge a batch of incoming rows into the store and commit `progress` with it."""
        with store.batch(progress, lambda: self._fitting_width(incoming)) as batch:
            self.merge(batch, incoming)


def get_merged_dates(store: MergeStore) -> set[date]:
    """Return the run dates already merged into the store."""
    return set(map(date.fromisoformat, store.progress() or []))


def merge_exports(
    store: MergeStore, job: MergeJob, history: Warehouse, run_dates: Collection[date]
) -> list[date]:
    """Merge the exports for any `run_dates` not yet in the store, and return the newly merged dates."""
    merged_dates = get_merged_dates(store)
    new_dates = sorted(set(run_dates) - merged_dates)
    if new_dates:
        date_filter = "run_date IN ({})".format(
            ", ".join(f"DATE '{run_date}'" for run_date in new_dates)
        )
        incoming = Warehouse(
            lambda dataset: history.bronze(dataset).filter(date_filter), history.formats
        )
        job.apply(store, incoming, sorted(map(str, merged_dates.union(new_dates))))
    return new_dates


def batch_run_dates(
    bronze_tables: Iterable[DataFrame], num_batches: int
) -> list[list[date]]:
    """Split the tables' distinct run dates into at most `num_batches` non-empty batches, oldest first."""
    dates_df = union_all(df.select("run_date") for df in bronze_tables)
    run_dates = sorted(dates_df.agg(F.collect_set("run_date")).first()[0])
    boundaries = sorted(
        {len(run_dates) * i // num_batches for i in range(num_batches + 1)}
    )
    return [run_dates[start:end] for start, end in pairwise(boundaries)]


def load_history(
    store: MergeStore, job: MergeJob, history: Warehouse, num_batches: int = 3
) -> None:
    """Load the full history in batches, simulating nightly runs.

    Halfway through, simulate a restart by reopening the store from its directory and replaying the
    last merged batch, since after a real failure it is unknown whether that batch was committed.
    """
    batches = batch_run_dates(map(history.bronze, job.datasets), num_batches)
    midpoint = len(batches) // 2
    for run_dates in batches[: midpoint + 1]:
        merge_exports(store, job, history, run_dates)
    reopened_store = MergeStore(store.spark, store.folder)
    for run_dates in batches[midpoint:]:
        merge_exports(reopened_store, job, history, run_dates)
