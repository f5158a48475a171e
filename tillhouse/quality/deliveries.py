"""Completeness, encoding, timeliness and validity checks for nightly export deliveries."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv import decode_record
from tillhouse.functions.numbers import to_money, total
from tillhouse.functions.times import to_time
from tillhouse.model import gold, silver
from tillhouse.operators.rows import union_all
from tillhouse.operators.series import fill_missing_dates
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import DATASETS
from tillhouse.sources.records import filter_accepted, get_field_by_name
from tillhouse.storage.lake import AUDIT, GOLD, Lake

log = logging.getLogger(__name__)

MAX_AGE_DAYS = 365
# An order is normally exported the night after it was placed.
NORMAL_LAG_DAYS = 1
# A row count is anomalous if it differs by over VOLUME_FACTOR times from its weekday's mean over the last USUAL_WEEKS.
VOLUME_FACTOR = 2
USUAL_WEEKS = 4
MIN_USUAL_ROWS = 30


def _count_invalid_dates(
    archive: ExportArchive, files: DataFrame, time_pattern: str | None
) -> DataFrame:
    """Count accepted records with an invalid or out-of-range date, per export that has a business date."""
    date_column = F.coalesce(
        *(
            F.when(F.col("dataset") == name, dataset.date_column)
            for name, dataset in DATASETS.items()
        )
    )
    dated_files = files.withColumn("date_column", date_column).filter(
        "date_column IS NOT NULL"
    )
    return (
        filter_accepted(archive.parsed(dated_files))
        .withColumn("date_text", get_field_by_name(F.col("date_column")))
        .withColumn("age", F.datediff("run_date", to_time("date_text", time_pattern)))
        .groupBy("run_date", "dataset")
        .agg(
            F.count_if(F.isnull("age")).alias("invalid_dates"),
            F.count_if(~F.col("age").between(0, MAX_AGE_DAYS)).alias(
                "dates_out_of_range"
            ),
        )
    )


def check_deliveries(
    archive: ExportArchive, time_pattern: str | None = None
) -> DataFrame:
    """Check that the export for each run date and dataset is present, is correctly encoded and has valid dates.

    The two largest datasets have no date column, so their records are decoded but never split into fields.
    """
    files = archive.ingested_files()
    expected = archive.listing.select(
        "run_date", F.explode(F.lit(list(DATASETS))).alias("dataset")
    )
    undecodable = archive.all_records.filter(
        decode_record("record_bytes", archive.dialect).isNull()
    )
    encoding_errors = undecodable.groupBy("file_id").agg(
        F.count("*").alias("bad_encoding")
    )
    delivered = files.join(encoding_errors, "file_id", "left")
    error_columns = ["bad_encoding", "invalid_dates", "dates_out_of_range"]
    return (
        union_all(
            [expected, delivered, _count_invalid_dates(archive, files, time_pattern)]
        )
        .groupBy("run_date", "dataset")
        .agg(
            (F.count("file_id") > 0).alias("present"),
            *(total(name).alias(name) for name in error_columns),
        )
        .withColumn("passed", F.col("present") & (F.greatest(*error_columns) == 0))
    )


def late_arrivals(assignments: DataFrame) -> DataFrame:
    """Report each export's late-arriving orders and the past dates they restate."""
    lag = F.datediff("run_date", "order_date")
    daily_totals = (
        gold.filter_timed_orders(gold.get_first_order_rows(assignments))
        .groupBy("run_date", "order_date")
        .agg(F.count("*").alias("orders"), total("total_value").alias("revenue"))
    )
    is_late = lag > NORMAL_LAG_DAYS
    return daily_totals.groupBy("run_date").agg(
        total("orders").alias("order_count"),
        total("orders", where=is_late).alias("late_orders"),
        total("revenue", where=is_late).alias("late_revenue"),
        F.count_if(is_late).alias("restated_days"),
        F.min(F.when(is_late, F.col("order_date"))).alias("oldest_restated_date"),
        F.max(lag).alias("max_lag_days"),
    )


def restatements(meta: DataFrame, formats: silver.ValueFormats) -> DataFrame:
    """Report how many previously exported line totals each export changed, and by how much.

    Unparseable totals count as 0, as in the reports. The window runs over one row per line item and export.
    """
    amount = F.coalesce(to_money("meta_value", formats.decimal_mark), F.lit(0))
    line_totals = (
        silver.meta_values(meta, ["_line_total"])
        .groupBy("order_item_id", "run_date")
        .agg(F.max_by(amount, "row_no").alias("amount"))
    )
    item_window = Window.partitionBy("order_item_id").orderBy("run_date")
    change = F.col("change")
    changes = line_totals.select(
        "run_date",
        (F.col("amount") - F.lag("amount").over(item_window)).alias("change"),
        F.lag("run_date").over(item_window).alias("restated_export"),
    )
    return (
        changes.filter(change != 0)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("restated_lines"),
            total(change, where=change > 0).alias("raised_by"),
            total(-change, where=change < 0).alias("lowered_by"),
            F.min("restated_export").alias("oldest_restated_export"),
        )
    )


def validate_order_exports(assignments: DataFrame) -> DataFrame:
    """Validate each export independently. It passes if the first row of every order has a valid timestamp."""
    per_order = assignments.groupBy("run_date", "order_id").agg(
        F.count("*").alias("rows"), F.min_by("fecha", "row_no").alias("fecha")
    )
    has_id = F.col("order_id").isNotNull()
    report = per_order.groupBy("run_date").agg(
        total("rows").alias("input_rows"),
        total("rows", where=~has_id).alias("null_id_rows"),
        F.count_if(has_id).alias("order_count"),
        total(F.col("rows") - 1, where=has_id).alias("repeated_rows"),
        F.count_if(has_id & F.col("fecha").isNull()).alias("untimed_orders"),
    )
    return report.withColumn("passed", F.col("untimed_orders") == 0)


def publish_passing_exports(assignments: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite `dim_order_by_export` with orders from exports that pass validation, partitioned by run date.

    Returns the stored report from `validate_order_exports`.
    """
    report = lake.write(AUDIT, "order_gate", validate_order_exports(assignments))
    failed_dates = sorted(
        row.run_date for row in report.filter("NOT passed").select("run_date").collect()
    )
    if failed_dates:
        log.warning(
            "exports withheld for untimed orders: %s", ", ".join(map(str, failed_dates))
        )
    valid_assignments = assignments.filter(~F.col("run_date").isin(failed_dates))
    orders = gold.get_first_order_rows(valid_assignments, per=["run_date"]).drop(
        "row_no"
    )
    # Range partitioning keeps the file count per date low while splitting very large dates across tasks.
    repartitioned = orders.repartitionByRange(
        get_shuffle_partitions(lake.spark), "run_date", "order_id"
    )
    sorted_orders = repartitioned.sortWithinPartitions("run_date", "order_id")
    lake.save(GOLD, "dim_order_by_export", sorted_orders, partition_by=["run_date"])
    return report


def export_volumes(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the row count per dataset and run date with its weekday baseline, and assign a `verdict`.

    All datasets share one date spine, so an export that stops, starts late or never arrives is marked missing.
    The other verdicts are low, high and normal. Small row counts are noisy, so low and high require a
    baseline of at least `MIN_USUAL_ROWS`. Each window partition holds one row per run date.
    """
    combined = union_all(
        df.select(F.lit(name).alias("dataset"), "run_date")
        for name, df in bronze.items()
    )
    daily_counts = (
        combined.groupBy("run_date").pivot("dataset", list(bronze)).count().fillna(0)
    )
    weekday_window = Window.partitionBy("dataset", F.weekday("run_date")).orderBy(
        "run_date"
    )
    nonzero_count = F.nullif("row_count", F.lit(0))
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(row_count == 0, "missing")
        .when(
            (baseline >= MIN_USUAL_ROWS) & (row_count * VOLUME_FACTOR < baseline), "low"
        )
        .when(
            (baseline >= MIN_USUAL_ROWS) & (row_count > baseline * VOLUME_FACTOR),
            "high",
        )
        .otherwise("normal")
    )
    return (
        fill_missing_dates(daily_counts, "run_date")
        .unpivot("run_date", list(bronze), "dataset", "row_count")
        .select("dataset", "run_date", "row_count")
        .withColumn(
            "usual_rows",
            F.avg(nonzero_count).over(weekday_window.rowsBetween(-USUAL_WEEKS, -1)),
        )
        .withColumn("verdict", verdict)
    )
