"""Data quality audits of the model built from the Bronze history in `data`, and of the export archive.

Queries that take `output_dir` write their output there. With `strict`, a failed check raises
`DataQualityError`; otherwise it is only recorded in the report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import gold
from tillhouse.model.publish import write_model_tables
from tillhouse.model.warehouse import (
    GOLD_TABLES,
    SHARED_SILVER,
    WarehouseSource,
    Warehouse,
)
from tillhouse.operators.rows import cast_decimals_to_double, union_all
from tillhouse.quality import (
    deliveries,
    integrity,
    keys,
    profiles,
    ranges,
    reconciliation,
    rules,
    suspects,
)
from tillhouse.quality.retention import snapshot_coverage
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import ASSIGNMENTS, DATASETS, ITEM_META
from tillhouse.storage.lake import AUDIT, Lake


def integrity_summary(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Count the orphans for each of the six foreign keys in the stored Gold tables.

    Gold tables missing from `data` are written before the check, after their shared Silver dependencies.
    """
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)

    def write_sequentially(batches: Iterable[Iterable[str]]) -> None:
        for table_names in batches:
            write_model_tables(
                warehouse,
                lake,
                [name for name in table_names if name not in warehouse.stored],
            )

    # fact_order_items is the slowest table and needs no shared Silver tables, so start it immediately.
    independent_tables = {"fact_order_items"}
    run_in_parallel(
        spark,
        write_sequentially,
        [[independent_tables], [SHARED_SILVER, set(GOLD_TABLES) - independent_tables]],
    )
    return integrity.integrity_summary(warehouse)


def orphan_fact_rows(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Write fact rows with no matching dimension row to an audit table for tracing."""
    orphans = integrity.orphan_rows(Warehouse.open(spark, data))
    return Lake.for_output(spark, output_dir).write(AUDIT, "orphan_fact_rows", orphans)


def missing_dimension_keys(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the distinct foreign key values that are missing from their dimensions."""
    return integrity.find_missing_keys(Warehouse.open(spark, data))


def orphan_preview(
    spark: SparkSession, data: WarehouseSource, size: int = 20
) -> DataFrame:
    """Return the first `size` orphans per relationship as a deterministic spot check."""
    return integrity.preview_orphans(
        integrity.orphan_rows(Warehouse.open(spark, data)), size
    )


def calendar_coverage_gaps(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Find hours that are missing from a time dimension.

    Assignments are checked against a calendar built from posts only, showing why `dim_time` needs both.
    Orders are checked against `dim_time`, which does not read the source timestamp of their `time_id`.
    """
    warehouse = Warehouse.open(spark, data)
    gaps = {
        "assignments_vs_posts": integrity.find_missing_hours(
            warehouse.fact_staff_orders,
            "assignment_time_id",
            gold.dim_time(warehouse.silver_posts),
        ),
        "orders_vs_dim_time": integrity.find_missing_hours(
            warehouse.dim_order, "time_id", warehouse.dim_time
        ),
    }
    reports = (
        hours.select(F.lit(check).alias("check_name"), "*")
        for check, hours in gaps.items()
    )
    return cast_decimals_to_double(union_all(reports))


def duplicate_key_report(
    spark: SparkSession, data: WarehouseSource, *, strict: bool = False
) -> DataFrame:
    """Report duplicate values of the simple and composite keys that should be unique."""
    warehouse = Warehouse.open(spark, data)
    if strict:
        for table, key in keys.UNIQUE_KEYS.items():
            keys.require_unique(warehouse.keys_of(table), key, table)
    return keys.find_all_duplicate_keys(warehouse)


def range_checks(
    spark: SparkSession,
    data: WarehouseSource,
    expected: Mapping[str, ranges.Bounds] = ranges.EXPECTED_RANGES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check the numeric Gold columns against their expected bounds."""
    warehouse = Warehouse.open(spark, data)
    if strict:
        for table, bounds in expected.items():
            ranges.require_in_range(warehouse[table], bounds, table)
    return union_all(
        ranges.range_report(warehouse[table], bounds, table)
        for table, bounds in expected.items()
    )


def _write_rule_report(
    report: DataFrame, name: str, output_dir: str | None, strict: bool
) -> DataFrame:
    stored_report = Lake.for_output(report.sparkSession, output_dir).write(
        AUDIT, name, report
    )
    if strict:
        rules.require_passed(stored_report)
    return stored_report


def silver_rule_report(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count violations per validation rule for the four Silver tables."""
    report = rules.check_silver_rules(Warehouse.open(spark, data))
    return _write_rule_report(report, "silver_rule_report", output_dir, strict)


def gold_fact_rule_report(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count violations per validation rule for the three fact tables."""
    report = rules.check_fact_rules(Warehouse.open(spark, data))
    return _write_rule_report(report, "gold_fact_rule_report", output_dir, strict)


def gold_dim_rule_report(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count violations per validation rule for the three dimension tables."""
    report = rules.check_dimension_rules(Warehouse.open(spark, data))
    return _write_rule_report(report, "gold_dim_rule_report", output_dir, strict)


def order_id_reconciliation(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the assignment rows whose three order ids do not match, and log the counts as warnings."""
    assignments = Warehouse.open(spark, data).bronze(ASSIGNMENTS)
    if count_exprs := reconciliation.mismatch_counts(assignments):
        reconciliation.log_mismatches(assignments.agg(*count_exprs).first().asDict())
    return reconciliation.find_mismatched_order_ids(assignments)


def export_sync_report(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Reconcile each order's presence and timestamp across the line, assignment and post exports."""
    warehouse = Warehouse.open(spark, data)
    return reconciliation.reconcile_exports(
        warehouse.silver_order_items,
        warehouse.silver_staff_assignment,
        warehouse.silver_posts,
    )


def order_line_reconciliation(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Reconcile each order's item count and total with the sums of its lines."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        reconciliation.reconcile_orders_with_lines(
            warehouse.dim_order, warehouse.priced_lines()
        )
    )


def dim_order_publish_gate(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Run the order dimension's blocking check on every export, and publish those that pass."""
    assignments = Warehouse.open(spark, data).silver_staff_assignment
    return deliveries.publish_passing_exports(
        assignments, Lake.for_output(spark, output_dir)
    )


def late_arrival_report(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Report exports with late-arriving orders and the dates that need a backfill."""
    return cast_decimals_to_double(
        deliveries.late_arrivals(Warehouse.open(spark, data).silver_staff_assignment)
    )


def line_restatement_report(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Report how much each export restated the line revenue from earlier exports."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        deliveries.restatements(warehouse.bronze(ITEM_META), warehouse.formats)
    )


def source_folder_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived delivery has all four exports, with valid encoding and plausible dates."""
    return deliveries.check_deliveries(ExportArchive.read(spark, data_dir))


def meta_key_profile(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Profile each metadata key, including whether Silver keeps it and how often it is overwritten."""
    return profiles.meta_key_profile(Warehouse.open(spark, data).bronze(ITEM_META))


def money_format_audit(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Count the amounts that are unparsable, or inflated because they use a decimal point."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        profiles.classify_money_formats(
            warehouse.bronze(ITEM_META), warehouse.bronze(ASSIGNMENTS)
        )
    )


def approx_bronze_profile(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return null counts and approximate distinct counts for every Bronze column."""
    warehouse = Warehouse.open(spark, data)
    return union_all(
        profiles.column_profile(warehouse.bronze(dataset), name)
        for name, dataset in DATASETS.items()
    )


def export_volume_report(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Report nightly exports that were missing or had an unusually low or high volume."""
    warehouse = Warehouse.open(spark, data)
    return deliveries.export_volumes(
        {name: warehouse.bronze(dataset) for name, dataset in DATASETS.items()}
    )


def bronze_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many Bronze rows per date recur in later exports, and which dates can be archived."""
    warehouse = Warehouse.open(spark, data_dir, unknown_columns=True)
    tables = {name: warehouse.bronze(dataset) for name, dataset in DATASETS.items()}
    return snapshot_coverage(tables, ExportArchive.read(spark, data_dir))


def unit_price_outliers(
    spark: SparkSession, data: WarehouseSource, factor: int = 5
) -> DataFrame:
    """Find sales priced far above their product's median, such as those with a misparsed decimal point."""
    lines = Warehouse.open(spark, data).product_lines("quantity", "line_total")
    return cast_decimals_to_double(suspects.find_price_outliers(lines, factor))


def store_name_variants(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the name variants that split a store's orders in reports, each with its canonical name."""
    return cast_decimals_to_double(
        suspects.find_store_name_variants(Warehouse.open(spark, data).dim_order)
    )


def variant_label_conflicts(
    spark: SparkSession,
    data: WarehouseSource,
    color_key: str = "pa_color",
    size_key: str = "pa_talla",
) -> DataFrame:
    """Find colours and sizes parsed from item names that conflict with the line metadata."""
    warehouse = Warehouse.open(spark, data)
    lines = gold.deduplicate_lines(warehouse.silver_order_items)
    label_keys = {"order_item_color": color_key, "order_item_size": size_key}
    return suspects.find_label_conflicts(lines, warehouse.bronze(ITEM_META), label_keys)
