"""Test the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.shop import day
from tillhouse.analytics import queries as analytics
from tillhouse.model.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse
from tillhouse.operators.control import create_small_table
from tillhouse.plans import conformed
from tillhouse.quality.integrity import integrity_summary
from tillhouse.quality.queries import (
    bronze_retention_report,
    duplicate_key_report,
    export_sync_report,
    missing_dimension_keys,
)
from tillhouse.quality.retention import snapshot_coverage
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import DATASETS
from tillhouse.sources.exports import FILES_SCHEMA, RECORDS_SCHEMA
from tillhouse.storage.lake import BRONZE, Lake
from tillhouse.storage.scratch import Scratch


@pytest.fixture
def warehouse(spark, sample_dir, configure):
    """Open the sample warehouse with auto-broadcast disabled, since growing tables are too large for it at scale."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Warehouse.open(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", [*SILVER_TABLES, *GOLD_TABLES])
def test_table_plans_avoid_python_udfs_windows_and_forced_broadcasts(
    warehouse, plan_of, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|Window|SinglePartition",
        plan_of(warehouse[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "silver_order_items",
        "silver_staff_assignment",
        "silver_posts",
        "fact_staff_orders",
    ],
)
def test_row_level_transformations_do_not_shuffle(warehouse, plan_of, name):
    assert "Exchange" not in plan_of(warehouse[name])


def test_metadata_pivot_uses_one_hash_aggregation_without_sort(warehouse, plan_of):
    plan = plan_of(warehouse.silver_order_itemmeta)
    assert (
        plan.count("Exchange"),
        plan.count("HashAggregate"),
        plan.count("Sort"),
    ) == (1, 2, 0)


def test_line_metadata_join_adds_no_extra_shuffle(warehouse, plan_of):
    assert plan_of(warehouse.lines("quantity")).count("Exchange") == 2


def test_post_type_filter_is_pushed_down(warehouse, plan_of):
    assert "EqualTo(post_type,shop_order)" in plan_of(warehouse.fact_orders_time)


def test_report_scan_prunes_unused_columns(spark, warehouse, plan_of):
    plan = plan_of(analytics.sales_by_time_slot(spark, warehouse))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "row_no",
        "order_id",
        "store_name",
        "total_value",
        "fecha",
    }


def test_audits_count_keys_without_joining_rows(spark, warehouse, plan_of):
    assert "Join" not in plan_of(integrity_summary(warehouse))
    assert plan_of(export_sync_report(spark, warehouse)).count("Exchange") == 1


@pytest.mark.parametrize("audit", [duplicate_key_report, missing_dimension_keys])
def test_key_audits_do_not_scan_item_metadata(spark, warehouse, plan_of, audit):
    assert "meta_key" not in plan_of(audit(spark, warehouse))


def test_published_facts_are_written_once_and_never_copied(
    spark, warehouse, plan_of, tmp_path, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    conformed.publish(warehouse, Lake(spark, tmp_path))
    scans = [
        node
        for df in written_dfs
        for node in plan_of(df).splitlines()
        if "FileScan" in node
    ]
    for fact_column in ("total_with_tax", "orders_handled"):
        (quarantine_scan,) = [scan for scan in scans if fact_column in scan]
        assert re.search(
            r"PartitionFilters: \[[^]]*NOT \(outcome#\d+ = published\)", quarantine_scan
        )


def test_codegen_methods_stay_below_jit_size_limit(spark, configure, capsys, tmp_path):
    """Use a raw, all-string export as the worst case, since even its IDs must be parsed."""
    configure({"spark.sql.adaptive.enabled": "false"})
    lake = Lake(spark, tmp_path)
    for name, dataset in DATASETS.items():
        string_columns = (F.lit("1").alias(column) for column in dataset.columns)
        lake.save(
            BRONZE,
            name,
            spark.range(1).select(F.col("id").alias("row_no"), *string_columns),
        )
    for name in [*SILVER_TABLES, *GOLD_TABLES]:
        Warehouse.over_bronze(lake)[name].explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < 8000, name


def test_retention_hashing_avoids_repeated_name_sorting_and_field_unquoting(
    spark, sample_dir, plan_of
):
    nodes = plan_of(bronze_retention_report(spark, sample_dir)).splitlines()
    hash_nodes = [node for node in nodes if "sha2(" in node]
    assert hash_nodes
    assert not re.search("sort_array|array_position|Json|_fields#", "".join(hash_nodes))


def test_retention_preaggregates_duplicates_before_shuffle_and_sorts_by_hash(
    spark, sample_dir, plan_of
):
    plan = plan_of(bronze_retention_report(spark, sample_dir))
    assert "partial_count" in plan.rpartition("Exchange hashpartitioning")[2]
    assert "Sort [content#" in plan


def test_retention_parses_records_once_and_hashes_parsed_values(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []
    original_materialize = Scratch.materialize

    def explain_and_materialize(scratch, df):
        plans.append(plan_of(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", explain_and_materialize)
    plans.append(plan_of(bronze_retention_report(spark, sample_dir)))
    (parse_plan,) = [plan for plan in plans if "record_bytes" in plan]
    (hash_node,) = [node for node in parse_plan.splitlines() if "sha2(" in node]
    assert not re.search("sort_array|Json|_fields#", hash_node)
    assert "array_position" not in hash_node.partition(" AS content#")[0]


def test_retention_does_not_shuffle_ids_unique_to_one_snapshot(spark, capsys):
    ids = spark.range(20_000)
    first_snapshot = ids.select("id", F.lit(day(1)).alias("run_date"))
    second_snapshot = ids.select(
        (ids.id + 19_990).alias("id"), F.lit(day(2)).alias("run_date")
    )
    archive = ExportArchive(
        create_small_table(spark, [], FILES_SCHEMA),
        create_small_table(spark, [], RECORDS_SCHEMA),
    )
    report = snapshot_coverage(
        {"notes": first_snapshot.union(second_snapshot)}, archive
    )
    assert sorted(report.collect()) == [
        (day(1), "notes", 20_000, 10, day(2), False),
        (day(2), "notes", 20_000, 0, None, False),
    ]
    report.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 2_000
