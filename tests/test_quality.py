"""Test that each data quality check passes on clean data and counts every injected violation."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.shop import (
    assignment,
    bronze,
    day,
    item,
    meta,
    post,
    collect_sorted_rows,
    make_sale_metadata,
    make_warehouse,
)
from tillhouse.errors import DataQualityError
from tillhouse.model import gold
from tillhouse.operators.control import create_small_table
from tillhouse.plans.queries import publish_conformed_star
from tillhouse.quality import integrity, queries, ranges
from tillhouse.quality.copies import diff_tables
from tillhouse.quality.retention import snapshot_coverage
from tillhouse.quality.rules import Rule, UniqueRule, check_rules
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import ITEM_META
from tillhouse.sources.exports import FILES_SCHEMA, RECORDS_SCHEMA
from tillhouse.storage.lake import AUDIT, GOLD, QUARANTINE, Lake

QUALITY_CHECKS = [
    queries.duplicate_key_report,
    queries.range_checks,
    queries.silver_rule_report,
    queries.gold_fact_rule_report,
    queries.gold_dim_rule_report,
]


@pytest.fixture
def clean(spark):
    return make_warehouse(
        spark,
        [item(1, 1)],
        make_sale_metadata(1),
        [assignment(1, staff_name="Ana")],
        [post(1)],
    )


@pytest.fixture
def faulty(spark):
    items = [item(1, 1), item(2, 2), item(2, 2), item(3, None)]
    return make_warehouse(
        spark,
        items,
        make_sale_metadata(1, quantity="0"),
        [assignment(1), assignment(1, staff_id=None)],
        [post(1)],
    )


@pytest.mark.parametrize("gate", QUALITY_CHECKS)
def test_clean_data_passes_all_quality_checks(spark, clean, gate):
    gate(spark, clean, strict=True)


@pytest.mark.parametrize(
    ("gate", "message"),
    [
        (
            queries.duplicate_key_report,
            r"silver_order_items is not unique on \(order_item_id\)",
        ),
        (queries.range_checks, "fact_order_items: quantity leaves 1 to 100"),
        (
            queries.silver_rule_report,
            "assignment_staff .* item_unique .* meta_quantity",
        ),
        (queries.gold_fact_rule_report, "line_quantity .* line_unique"),
        (queries.gold_dim_rule_report, "staff_named"),
    ],
)
def test_strict_quality_check_raises_error_listing_violations(
    spark, faulty, gate, message
):
    with pytest.raises(DataQualityError, match=message):
        gate(spark, faulty, strict=True)


def test_rule_report_is_written_even_when_validation_fails(spark, faulty, tmp_path):
    with pytest.raises(DataQualityError):
        queries.gold_dim_rule_report(spark, faulty, tmp_path, strict=True)
    assert Lake(spark, tmp_path).read(AUDIT, "gold_dim_rule_report").count() == 10


def test_orphan_counts_include_null_and_duplicate_foreign_keys(faulty):
    summary = collect_sorted_rows(
        integrity.integrity_summary(faulty).filter("orphans > 0")
    )
    assert summary == [
        ("fact_order_items → dim_order", 4, 3),
        ("fact_staff_orders → dim_staff", 2, 1),
    ]
    missing_keys = collect_sorted_rows(
        integrity.find_missing_keys(faulty), "missing_key", "orphan_rows"
    )
    assert missing_keys == [(None, 1), (None, 1), (2, 2)]
    assert collect_sorted_rows(
        integrity.preview_orphans(integrity.orphan_rows(faulty), 1), "order_id"
    ) == [(1,), (2,)]


def test_empty_model_reports_six_relationships_without_orphans(spark):
    assert (
        collect_sorted_rows(
            integrity.integrity_summary(make_warehouse(spark)), "fact_rows", "orphans"
        )
        == [(0, 0)] * 6
    )


def test_dim_time_built_only_from_posts_orphans_assignment_in_next_hour(spark):
    ordered_at = "2026-03-02 10:50:00"
    assigned_at = "2026-03-02 11:10:00"
    assignments = [assignment(1, fecha=ordered_at, post_date=assigned_at)]
    warehouse = make_warehouse(
        spark, assignments=assignments, posts=[post(1, ordered_at)]
    )
    assert integrity.orphan_rows(warehouse).isEmpty()
    warehouse["dim_time"] = gold.dim_time(warehouse.silver_posts)
    assert collect_sorted_rows(integrity.orphan_rows(warehouse), "missing_key") == [
        (2026030211,)
    ]


def test_range_bounds_are_inclusive_and_ignore_nulls(spark):
    df = create_small_table(
        spark, [(1, 0), (5, 6), (None, 9)], "inside int, outside int"
    )
    report = ranges.range_report(df, {"inside": (1, 5), "outside": (1, 5)}, "t")
    assert collect_sorted_rows(report) == [
        ("t", "inside", 2, 0, 0, 1, 5, True),
        ("t", "outside", 3, 1, 2, 0, 9, False),
    ]


def test_rules_count_duplicates_after_first_and_pass_only_below_tolerance(spark):
    df = create_small_table(spark, [(None,), (None,), (1,), (2,)], "key int")
    rules = [
        Rule("half", "key IS NULL", tolerated=0.5),
        Rule("quarter", "key < 2", tolerated=0.5),
    ]
    report = check_rules(df, *rules, unique=UniqueRule("unique", ["key"]))
    assert collect_sorted_rows(report) == [
        ("half", 4, 2, False),
        ("quarter", 4, 1, True),
        ("unique", 4, 1, False),
    ]


def test_order_line_reconciliation_allows_one_cent_tolerance(spark):
    warehouse = make_warehouse(
        spark,
        [item(item_id, item_id) for item_id in (1, 2, 3)],
        [
            *make_sale_metadata(1, "10,01"),
            *make_sale_metadata(2, "10,0101"),
            *make_sale_metadata(3),
        ],
        [assignment(1), assignment(2), assignment(3, num_items=None), assignment(4)],
    )
    statuses = collect_sorted_rows(
        queries.order_line_reconciliation(spark, warehouse), "order_id", "status"
    )
    assert statuses == [(1, "match"), (2, "mismatch"), (3, "unknown"), (4, "no_lines")]


def test_diff_tables_compares_full_rows_as_multisets(spark):
    unchanged, missing, duplicated, modified = (
        meta(None, "key", value, row_no=1) for value in (None, "a", "b", "c")
    )
    source = bronze(spark, ITEM_META, [unchanged, missing, duplicated, modified])
    copy = bronze(
        spark,
        ITEM_META,
        [unchanged, duplicated, duplicated, modified | {"meta_value": "c "}],
    )
    differences = collect_sorted_rows(
        diff_tables(source, copy), "meta_value", "source_count", "copy_count"
    )
    assert differences == [("a", 1, 0), ("b", 1, 2), ("c", 1, 0), ("c ", 0, 1)]
    assert diff_tables(source, source).isEmpty()
    with pytest.raises(ValueError, match="columns"):
        diff_tables(source, copy.drop("meta_id"))


def test_checksums_detect_values_swapped_between_rows_or_columns(spark):
    unchanged = [meta(1, "key", "value", row_no=row_no) for row_no in range(1000, 1200)]
    source = [
        meta(1, "a", None, row_no=1),
        meta(1, "k", "x", row_no=200),
        meta(1, "k", "y", row_no=201),
    ]
    copy = [
        meta(1, None, "a", row_no=1),
        meta(1, "k", "y", row_no=200),
        meta(1, "k", "x", row_no=201),
    ]
    differences = diff_tables(
        *(bronze(spark, ITEM_META, rows + unchanged) for rows in (source, copy))
    )
    expected = [(row_no, count) for row_no in (1, 200, 201) for count in (0, 1)]
    assert collect_sorted_rows(differences, "row_no", "source_count") == expected


def test_dot_decimal_amount_is_audited_and_flagged_as_outlier(spark):
    totals = ["19,95"] * 3 + ["19.95"]
    metas = [
        row
        for item_id, total in enumerate(totals)
        for row in make_sale_metadata(item_id, total)
    ]
    warehouse = make_warehouse(spark, [item(item_id, 1) for item_id in range(4)], metas)
    audit = queries.money_format_audit(spark, warehouse).filter(
        "value_form = 'dot_decimal'"
    )
    assert collect_sorted_rows(audit) == [
        ("_line_total", "dot_decimal", 1, 1995, 1975.05)
    ]
    outliers = queries.unit_price_outliers(spark, warehouse)
    columns = "order_item_id", "unit_price", "median_unit_price", "product_sales"
    assert collect_sorted_rows(outliers, *columns) == [(3, 1995, 19.95, 4)]


def test_export_volume_is_compared_with_same_weekday_baseline(spark):
    items = []
    for week, row_count in enumerate([40, 40, 0, 10, 90]):
        items += [item(1, 1, run_date=day(2) + timedelta(weeks=week))] * row_count
    report = queries.export_volume_report(spark, make_warehouse(spark, items))
    mondays = report.filter("weekday(run_date) = 0 AND dataset = 'order_items'")
    verdicts = [
        row[1:]
        for row in collect_sorted_rows(mondays, "run_date", "usual_rows", "verdict")
    ]
    assert verdicts == [
        (None, "normal"),
        (40, "normal"),
        (40, "missing"),
        (40, "low"),
        (30, "high"),
    ]


def test_stopped_late_starting_and_absent_exports_are_reported_missing(spark):
    warehouse = make_warehouse(
        spark,
        items=[item(1, 1, run_date=day(1))],
        assignments=[assignment(1, run_date=day(n)) for n in (1, 2)],
        posts=[post(1, run_date=day(2))],
    )
    missing = queries.export_volume_report(spark, warehouse).filter(
        "verdict = 'missing'"
    )
    assert collect_sorted_rows(missing, "dataset", "run_date") == [
        ("order_itemmeta", day(1)),
        ("order_itemmeta", day(2)),
        ("order_items", day(2)),
        ("post_with_hours", day(1)),
    ]


def test_restatement_requires_changed_total_in_later_export(spark):
    totals = [
        (1, 1, "99"),
        (1, 1, "10"),
        (1, 2, "10"),
        (1, 5, "12"),
        (2, 3, "7"),
        (2, 5, "junk"),
    ]
    metas = [
        meta(item_id, "_line_total", total, run_date=day(n))
        for item_id, n, total in totals
    ]
    report = queries.line_restatement_report(spark, make_warehouse(spark, metas=metas))
    assert collect_sorted_rows(report) == [(day(5), 2, 2, 7, day(2))]


def test_size_parsed_as_color_conflicts_with_metadata(spark):
    items = [item(1, 1, "Cap - Red - M"), item(2, 1, "Cap - M"), item(3, 1, "Cap - M")]
    metas = [
        meta(1, "pa_color", "red"),
        *(meta(item_id, "pa_talla", "m") for item_id in (1, 2, 3)),
    ]
    conflicts = queries.variant_label_conflicts(
        spark, make_warehouse(spark, items, metas)
    )
    assert collect_sorted_rows(conflicts) == [("order_item_size", None, "m", 2, 2)]


def test_publishes_only_first_valid_row_per_grain_key(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        items=[item(1, 1, "First"), item(1, 1, "Again"), item(2, 9, "Stray")],
        metas=make_sale_metadata(1, "8"),
        assignments=[
            assignment(1, post_date="junk"),
            assignment(1, total_value="20"),
            assignment(1, total_value="30"),
            assignment(1, staff_id=None, post_date="junk"),
            assignment(None, staff_id=None),
        ],
        posts=[post(1), post(1), post(1, "2026-01-01")],
    )
    assert collect_sorted_rows(publish_conformed_star(spark, warehouse, tmp_path)) == [
        ("dim_order", "published", 1, 1, 1, 10),
        ("dim_staff", "published", 1, None, None, None),
        ("dim_time", "published", 2, None, 2, None),
        ("fact_order_items", "no_order", 1, 1, None, 0),
        ("fact_order_items", "published", 1, 1, None, 8),
        ("fact_order_items", "repeated", 1, 1, None, 8),
        ("fact_orders_time", "published", 1, 1, 1, None),
        ("fact_orders_time", "repeated", 1, 1, 1, None),
        ("fact_staff_orders", "no_order", 1, 0, 1, 10),
        ("fact_staff_orders", "no_staff", 1, 1, 0, 10),
        ("fact_staff_orders", "no_time", 1, 1, 0, 10),
        ("fact_staff_orders", "published", 1, 1, 1, 20),
        ("fact_staff_orders", "repeated", 1, 1, 1, 30),
    ]
    quarantined = Lake(spark, tmp_path).read(QUARANTINE, "fact_order_items")
    assert collect_sorted_rows(quarantined, "order_item_name", "outcome") == [
        ("Again", "repeated"),
        ("Stray", "no_order"),
    ]


def test_null_keys_are_deduplicated_but_never_match_a_dimension(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [
        (None, 1, "A"),
        (None, 1, "B"),
        (5, None, "C"),
        (5, None, "D"),
        (5, 1, "E"),
        (5, 2, "F"),
    ]
    warehouse = make_warehouse(
        spark,
        items=[item(*line) for line in lines],
        metas=make_sale_metadata(5, "8"),
        assignments=[
            assignment(1),
            assignment(2, post_date="junk"),
            assignment(2, post_date=None),
        ],
        posts=[post(1, "junk"), post(1), post(2), post(None), post(None)],
    )
    outcomes = publish_conformed_star(spark, warehouse, tmp_path).filter(
        "table_name LIKE 'fact%'"
    )
    assert collect_sorted_rows(outcomes, "table_name", "outcome", "row_count") == [
        ("fact_order_items", "no_order", 2),
        ("fact_order_items", "published", 3),
        ("fact_order_items", "repeated", 1),
        ("fact_orders_time", "no_order", 1),
        ("fact_orders_time", "no_time", 1),
        ("fact_orders_time", "published", 2),
        ("fact_staff_orders", "no_time", 2),
        ("fact_staff_orders", "published", 1),
    ]
    published = spark.read.option("mergeSchema", True).parquet(
        str(tmp_path / GOLD / "fact_order_items")
    )
    assert published.columns == gold.LINE_COLUMNS
    assert collect_sorted_rows(published, "order_item_name", "line_total") == [
        ("A", None),
        ("E", 8),
        ("F", 8),
    ]

    assert publish_conformed_star(spark, make_warehouse(spark), tmp_path).isEmpty()
    assert {path.name for path in tmp_path.iterdir()} == {
        "silver",
        "gold",
        "quarantine",
        "audit",
    }


def test_snapshot_is_archivable_when_all_rows_appear_in_later_snapshots(spark):
    values = [(1, "a"), (1, "a"), (1, None), (2, "a"), (2, "b")]
    history = bronze(
        spark, ITEM_META, [meta(7, "k", value, run_date=day(n)) for n, value in values]
    )
    header = ["meta_key", "note", "order_item_id", "meta_value"]
    archive = ExportArchive(
        create_small_table(
            spark, [(0, day(5), "order_itemmeta.csv", header)], FILES_SCHEMA
        ),
        create_small_table(
            spark,
            [(1, 0, b"k,,7,NULL"), (2, 0, b"k,,7,B"), (3, 0, b"k,,7,b,")],
            RECORDS_SCHEMA,
        ),
    )
    assert collect_sorted_rows(
        snapshot_coverage({ITEM_META.name: history}, archive).drop("dataset")
    ) == [
        (day(1), 3, 3, day(5), True),
        (day(2), 2, 0, None, False),
        (day(5), 2, 0, None, False),
    ]


def test_content_match_requires_same_values_in_same_columns(spark):
    # Synthetic rows that would collide if column names and values were simply concatenated.
    pairs = [
        ("x", "y"),
        ("xby", None),
        ("x1:b1:y", None),
        ("xy", None),
        (None, "xy"),
        ("xy", ""),
        ("", "xy"),
    ]
    rows = [
        (day(n), *pair)
        for n, pair in enumerate([*pairs, (None, None), (None, None)], start=1)
    ]
    history = create_small_table(spark, rows, "run_date date, a string, b string")
    archive = ExportArchive(
        create_small_table(spark, [], FILES_SCHEMA),
        create_small_table(spark, [], RECORDS_SCHEMA),
    )
    report = snapshot_coverage({"notes": history}, archive)
    assert collect_sorted_rows(report.filter("covered_rows > 0")) == [
        (day(8), "notes", 1, 1, day(9), True)
    ]


def test_archived_record_covers_row_in_same_dataset_regardless_of_header_layout(spark):
    schema = "run_date date, id bigint, `año` string, Zone string, `a.b` string"
    history = create_small_table(spark, [(day(1), 7, "é", "a,b", "c")], schema)
    header = ["a.b", "Zone", "ID", "año", "Zone", "unsent"]
    files = [
        (0, day(2), "order_items.csv", header),
        (1, day(3), "post_with_hours.csv", header),
    ]
    records = [(file_id, file_id, 'c,"a,b",7,é,second'.encode()) for file_id in (0, 1)]
    archive = ExportArchive(
        create_small_table(spark, files, FILES_SCHEMA),
        create_small_table(spark, records, RECORDS_SCHEMA),
    )
    assert collect_sorted_rows(
        snapshot_coverage({"post_with_hours": history}, archive)
    ) == [
        (day(1), "post_with_hours", 1, 1, day(3), True),
        (day(2), "order_items", 1, 0, None, False),
        (day(3), "post_with_hours", 1, 0, None, False),
    ]


def test_matching_id_alone_does_not_count_as_coverage(spark):
    ids = [None, 0, -1, 7, 2**63 - 1, -(2**63)]
    rows = [
        (day(n), id_, title)
        for n, title in [(1, "old"), (2, "new"), (3, "new")]
        for id_ in ids
    ]
    rows += [(day(4), 8, "new"), (day(4), 9, "new"), (day(4), -70, "new")]
    history = create_small_table(spark, rows, "run_date date, id bigint, title string")
    # Synthetic IDs: only the first two match the string representation of the table's numeric IDs.
    raw_records = [
        b"8,new",
        b"-70,new",
        b"09,new",
        b"9.0,new",
        b"99999999999999999999,new",
    ]
    archive = ExportArchive(
        create_small_table(
            spark, [(0, day(5), "post_with_hours.csv", ["ID", "title"])], FILES_SCHEMA
        ),
        create_small_table(
            spark,
            [(n, 0, record) for n, record in enumerate(raw_records)],
            RECORDS_SCHEMA,
        ),
    )
    assert collect_sorted_rows(
        snapshot_coverage({"post_with_hours": history}, archive).drop("dataset")
    ) == [
        (day(1), 6, 0, None, False),
        (day(2), 6, 6, day(3), True),
        (day(3), 6, 0, None, False),
        (day(4), 3, 2, day(5), False),
        (day(5), 5, 0, None, False),
    ]
