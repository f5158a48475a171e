"""Change detection between the order snapshots of consecutive run dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import gold, silver
from tillhouse.operators.control import join_control_table
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import ASSIGNMENTS

COMPARED_COLUMNS = ["order_timestamp", *gold.ORDER_VALUES]


def compare_snapshots(orders: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Return the orders added, removed or changed between consecutive `run_dates`.

    `orders` contains all snapshots, keyed by `run_date`; a date with no rows is an empty snapshot.
    Each order is emitted as the new version for its own date and the old version for the next date,
    so a single aggregation can compare any number of dates.
    """
    expanded_orders = join_control_table(
        orders.select(
            F.col("run_date").alias("snapshot"),
            "order_id",
            F.struct(*COMPARED_COLUMNS).alias("version"),
        ),
        [
            (snapshot, *date_pair)
            for date_pair in pairwise(sorted(run_dates))
            for snapshot in date_pair
        ],
        "snapshot date, previous_run_date date, run_date date",
        "snapshot",
    )
    versions = expanded_orders.groupBy("run_date", "order_id", "previous_run_date").agg(
        F.expr("max(version) FILTER (WHERE snapshot < run_date) AS old"),
        F.expr("max(version) FILTER (WHERE snapshot = run_date) AS new"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return versions.filter(~old.eqNullSafe(new)).select(
        "run_date",
        "order_id",
        "previous_run_date",
        change_kind.alias("change_kind"),
        old["store_name"].alias("old_store"),
        new["store_name"].alias("new_store"),
        old["total_value"].alias("old_value"),
        new["total_value"].alias("new_value"),
    )


def diff_archived_orders(archive: ExportArchive) -> DataFrame:
    """Diff orders across all archived assignment exports, treating each as an independent snapshot."""
    files = archive.ingested_files(ASSIGNMENTS)
    bronze = archive.read_columns(files, ["order_id", "fecha", *gold.ORDER_VALUES])
    orders = gold.filter_timed_orders(
        gold.get_first_order_rows(silver.staff_assignment(bronze), per=["run_date"])
    )
    return compare_snapshots(orders, [file.run_date for file in files.collect()])
