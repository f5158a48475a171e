"""End-to-end jobs over the Bronze history or the export archive, each returning a report on its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.plans import conformed, reports
from tillhouse.plans.daily import RunOptions, ingest_day, run_backfill
from tillhouse.plans.rebuild import describe_model, rebuild
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import ORDER_ITEMS
from tillhouse.storage.lake import BRONZE, SILVER, Lake


def _simulate_interrupted_run(day: Lake, options: RunOptions) -> None:
    """Simulate an application crash: ingest a date's Bronze tables and write only part of its first Silver table."""
    ingest_day(day.spark, day.base_dir, day.run_date, options)
    if day.has(BRONZE, ORDER_ITEMS.name):
        order_items = Warehouse.over_bronze(day).silver_order_items.drop("run_date")
        partial_df = order_items.filter(
            F.col("row_no") < order_items.agg(F.avg("row_no")).first()[0]
        )
        partial_df.write.mode("overwrite").parquet(
            day.path(SILVER, "silver_order_items")
        )


def rebuild_from_bronze(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all Silver and Gold tables from the Bronze history, read as one export in arrival order."""
    lake = Lake.for_output(spark, output_dir)
    rebuild(Warehouse.open(spark, data, unknown_columns=True), lake)
    return cast_decimals_to_double(describe_model(lake))


def publish_conformed_star(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Publish a star schema without orphan or duplicate fact rows, and report published and quarantined counts."""
    lake = Lake.for_output(spark, output_dir)
    conformed.publish(Warehouse.open(spark, data, unknown_columns=True), lake)
    return cast_decimals_to_double(conformed.describe_outcomes(lake))


def run_checklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill every archived date and return the post-run checklist for each."""
    archive = ExportArchive.read(spark, data_dir)
    lake = Lake.for_output(spark, output_dir)
    run_dates = archive.run_dates()
    run_backfill(spark, lake.base_dir, run_dates, RunOptions(archive=archive))
    return reports.build_checklist(lake, run_dates)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery and return the published orders, which must match an uninterrupted backfill.

    The archive backfill is interrupted with the earlier dates finished, the middle date partway through
    a table write and the later dates not started. It is then resumed, and the earliest date is rerun.
    """
    archive = ExportArchive.read(spark, data_dir)
    lake = Lake.for_output(spark, output_dir)
    run_dates = archive.run_dates()
    options = RunOptions(archive=archive)
    if run_dates:
        middle = (len(run_dates) - 1) // 2
        run_backfill(spark, lake.base_dir, run_dates[:middle], options)
        _simulate_interrupted_run(lake.on(run_dates[middle]), options)
    run_backfill(spark, lake.base_dir, run_dates, options, resume=True)
    run_backfill(spark, lake.base_dir, run_dates[:1], options)
    return cast_decimals_to_double(reports.read_published_orders(lake))
