"""Run reports and the post-run checklist, computed directly from the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.model.gold import ORDER_SCHEMA
from tillhouse.model.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.operators.control import create_small_table
from tillhouse.operators.rows import union_all
from tillhouse.plans.daily import INTEGRITY_SUMMARY, RunStatus, run_status
from tillhouse.quality.integrity import RELATIONSHIPS, integrity_summary
from tillhouse.session import run_in_parallel
from tillhouse.sources.datasets import DATASETS
from tillhouse.storage.lake import AUDIT, BRONZE, GOLD, Lake

log = logging.getLogger(__name__)

# The fourteen tables of a complete run, mapped to their layers.
RUN_TABLES = dict.fromkeys(DATASETS, BRONZE) | LAYER_BY_TABLE
AMOUNT_TYPE = "decimal(28,4)"
# The monetary amount column of each table that has one.
AMOUNT_COLUMNS = {
    "silver_order_itemmeta": "line_total",
    "silver_staff_assignment": "total_value",
    "dim_order": "total_value",
    "fact_order_items": "line_total",
    "fact_staff_orders": "total_value",
}


def sum_amount(table: str) -> Column:
    """Return an expression that sums the table's amount column, or a null literal if it has none."""
    return (
        total(AMOUNT_COLUMNS[table]) if table in AMOUNT_COLUMNS else F.lit(None)
    ).cast(AMOUNT_TYPE)


def _summarize_table(day: Lake, table: str) -> DataFrame:
    return day.read(RUN_TABLES[table], table).agg(
        F.lit(RUN_TABLES[table]).alias("layer"),
        F.lit(table).alias("object_name"),
        F.count("*").alias("row_count"),
        sum_amount(table).alias("amount"),
    )


def run_report(day: Lake) -> DataFrame:
    """Return one row per table stored for a date, and one per audited relationship with its orphan count."""
    schema = f"layer string, object_name string, row_count bigint, amount {AMOUNT_TYPE}"
    reports = [create_small_table(day.spark, [], schema)]
    reports += [
        _summarize_table(day, table)
        for table, layer in RUN_TABLES.items()
        if day.has(layer, table)
    ]
    if day.has(AUDIT, INTEGRITY_SUMMARY):
        audit = day.read(AUDIT, INTEGRITY_SUMMARY).withColumn("layer", F.lit(AUDIT))
        reports.append(
            audit.selectExpr(
                "layer", "relationship AS object_name", "orphans AS row_count"
            )
        )
    return union_all(reports)


def backfill_report(lake: Lake, statuses: Mapping[date, RunStatus]) -> DataFrame:
    """Return each date's status, Bronze row count and, if it was published, Gold totals."""
    published = [
        day for day, status in statuses.items() if status is RunStatus.PUBLISHED
    ]
    zero_metrics = (0, Decimal(0), 0, Decimal(0), 0)
    null_metrics = (None,) * 5
    dates = create_small_table(
        lake.spark,
        [
            (
                day,
                statuses[day].value,
                0,
                *(zero_metrics if day in published else null_metrics),
            )
            for day in statuses
        ],
        f"run_date date, status string, bronze_rows bigint, order_count bigint, revenue {AMOUNT_TYPE},"
        f" line_count bigint, line_revenue {AMOUNT_TYPE}, orphan_rows bigint",
    )
    metric_dfs = [dates]

    def add_metrics(
        layer: str, table: str, days: Iterable[date], *metric_exprs: str
    ) -> None:
        if stored_dates := [day for day in days if lake.on(day).has(layer, table)]:
            metric_dfs.append(
                lake.read_dates(layer, table, stored_dates).selectExpr(
                    "run_date", *metric_exprs
                )
            )

    for dataset in DATASETS:
        add_metrics(BRONZE, dataset, statuses, "1 AS bronze_rows")
    add_metrics(
        GOLD, "dim_order", published, "1 AS order_count", "total_value AS revenue"
    )
    add_metrics(
        GOLD,
        "fact_order_items",
        published,
        "1 AS line_count",
        "line_total AS line_revenue",
    )
    add_metrics(AUDIT, INTEGRITY_SUMMARY, published, "orphans AS orphan_rows")
    sums = [
        F.sum(metric).alias(metric)
        for metric in dates.drop("run_date", "status").columns
    ]
    totals = union_all(metric_dfs).groupBy("run_date").agg(*sums)
    return dates.select("run_date", "status").join(totals, "run_date")


def read_published_orders(lake: Lake) -> DataFrame:
    """Read `dim_order`, including `run_date`, for every date whose status is `PUBLISHED`."""
    orders = create_small_table(lake.spark, [], f"run_date date, {ORDER_SCHEMA}")
    stored_dates = lake.run_dates(GOLD, "dim_order")
    days = [
        day for day in stored_dates if run_status(lake.on(day)) is RunStatus.PUBLISHED
    ]
    return (
        orders.unionByName(lake.read_dates(GOLD, "dim_order", days)) if days else orders
    )


class CheckResult(NamedTuple):
    """One row of a date's checklist; `observed` is None if the value could not be measured."""

    layer: str
    object_name: str
    observed: int | None
    passed: bool


def _count_rows(day: Lake, table: str) -> int | None:
    """Return a stored table's row count, or None if it is missing or unreadable."""
    try:
        return day.read(RUN_TABLES[table], table).count()
    except FileNotFoundError:
        return None
    except (Py4JJavaError, PySparkException):
        log.warning("%s cannot be read", day.path(RUN_TABLES[table], table))
        return None


def _count_orphans(day: Lake, readable_tables: set[str]) -> dict[str, int]:
    """Recompute the orphan count of each relationship whose fact and dimension tables are both readable."""
    relationships = [
        rel for rel in RELATIONSHIPS if {rel.fact, rel.dimension} <= readable_tables
    ]
    if not relationships:
        return {}
    warehouse = Warehouse.over_bronze(day)
    for table in {
        table for rel in relationships for table in (rel.fact, rel.dimension)
    }:
        warehouse[table] = day.read(GOLD, table)
    return {
        row.relationship: row.orphans
        for row in integrity_summary(warehouse, relationships).collect()
    }


def _check_day(day: Lake) -> list[CheckResult]:
    counts = dict(
        zip(
            RUN_TABLES,
            run_in_parallel(
                day.spark, lambda table: _count_rows(day, table), RUN_TABLES
            ),
        )
    )
    readable_tables = {
        table for table, row_count in counts.items() if row_count is not None
    }
    orphan_counts = _count_orphans(day, readable_tables)
    checks = [
        CheckResult(
            layer,
            table,
            counts[table],
            table in readable_tables and (layer == BRONZE or counts[table] > 0),
        )
        for table, layer in RUN_TABLES.items()
    ]
    for rel in RELATIONSHIPS:
        checks.append(
            CheckResult(
                AUDIT,
                rel.name,
                orphan_counts.get(rel.name),
                orphan_counts.get(rel.name) == 0,
            )
        )
    failures = sum(not check.passed for check in checks)
    return [*checks, CheckResult("verdict", "all", failures, failures == 0)]


def build_checklist(lake: Lake, run_dates: Iterable[date | str]) -> DataFrame:
    """Return the twenty post-run checks for each date, followed by a row with that date's overall result.

    Bronze tables must exist, Silver and Gold tables must have rows, and no relationship may have
    orphans. A missing or unreadable table fails its check instead of raising an error.
    """
    days = [lake.on(run_date) for run_date in run_dates]
    results = zip(days, run_in_parallel(lake.spark, _check_day, days))
    return create_small_table(
        lake.spark,
        [(day.run_date, *check) for day, checks in results for check in checks],
        "run_date date, layer string, object_name string, observed bigint, passed boolean",
    )
