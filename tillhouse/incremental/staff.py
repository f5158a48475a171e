"""Staff dimension, updated incrementally from each export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.incremental.exports import MergeJob
from tillhouse.model import gold
from tillhouse.model.warehouse import Warehouse
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.storage.merging import (
    MergeBatch,
    MergedTable,
    MergeStore,
    partition_by_id_range,
)

CURRENT_STAFF = MergedTable(
    "current_staff",
    "staff_id bigint, staff_name string, store_name string, first_seen_date timestamp_ntz,"
    " last_seen_date timestamp_ntz, assignment_rows bigint, first_row_no bigint",
    partition_by_id_range("staff_id"),
    key=("staff_id",),
)


def merge_staff(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Insert new staff and extend existing activity date ranges, keeping the first-seen name and store."""
    assignments = arrivals.silver_staff_assignment
    batch.merge(
        CURRENT_STAFF,
        gold.aggregate_staff_activity(assignments),
        gold.combine_sightings,
        keys=assignments,
    )


def current_staff(store: MergeStore) -> DataFrame:
    """Return the current staff dimension, with each staff member's assignment row count."""
    return gold.with_clean_staff_name(store.read(CURRENT_STAFF)).select(
        *gold.STAFF_COLUMNS, "assignment_rows"
    )


STAFF_JOB = MergeJob((ASSIGNMENTS,), merge_staff, current_staff)
