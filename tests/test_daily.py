"""End-to-end tests for the daily pipeline on real CSV files, using the CLI where a command exists."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shop import day, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.incremental.lines import current_lines
from tillhouse.incremental.orders import DAILY_SALES
from tillhouse.plans import daily, queries, reports
from tillhouse.plans.daily import RunOptions, RunStatus
from tillhouse.plans.ingest import describe_bronze
from tillhouse.sources.folders import source_folder
from tillhouse.storage.lake import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    Lake,
    parse_run_date,
)
from tillhouse.storage.merging import MergeStore

# Synthetic test data, including the truncated record.
ASSIGNMENT_HEADER = "order_id,store_name,staff_id,staff_name,num_items,total_value,fecha,post_date,till\n"
EXPORTS = {
    "Nightly_ORDER_ITEMS_0310.csv": "order_item_id,order_item_name,order_id\n"
    '11,"Cap - Red\n - M",1\n13,"cut off\n12.0,Mug,2\n',
    "order_itemmeta.csv": "meta_id,order_item_id,meta_key,meta_value\n"
    '9,11,_line_total,1\n2,11,_line_total,"1.000,5"\n3,11,_product_id,7\n4,12,_qty,NULL\n',
    "orders_with_staff_assignment.csv": ASSIGNMENT_HEADER
    + '1,Web,5,ana,1,"1.000,5",2026-03-01 10:50:00,2026-03-01 11:10:00,T1\n'
    + "2,Mall,5,ana,2,20,2026-03-01 21:00:00,2026-03-01 21:05:00,T2\n"
    + "1,Mall,6,bo,1,99,junk,2026-03-01 11:30:00\n",
    "posts_with_hours.csv": '"ID","post_date","post_type"\n'
    "1,2026-03-01 10:50:00,shop_order\n2,2026-03-01 21:00:00,shop_order\n3,2026-03-01,post\n",
    "coupons.csv": "code\nspring\n",
}
INVALID_TIMESTAMP_EXPORTS = {
    "orders_with_staff_assignment.csv": ASSIGNMENT_HEADER
    + "1,Web,5,ana,1,5,junk,junk\n"
}
EMPTY_ORDER_EXPORTS = {"orders_with_staff_assignment.csv": ASSIGNMENT_HEADER}
EMPTY_METADATA_EXPORTS = {"order_itemmeta.csv": ""}


def write_exports(base_dir: Path, run_date: date, overrides=None) -> None:
    folder = Path(source_folder(base_dir, run_date))
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in (EXPORTS | (overrides or {})).items():
        (folder / name).write_text(text)


def list_layer_files(base_dir: Path, run_date: date, layer: str = "*") -> set[Path]:
    """Return a run date's Parquet files. Spark names each file uniquely, so equal sets mean no rewrite."""
    return set(base_dir.glob(f"{layer}/*/run_date={run_date}/*.parquet"))


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory):
    """Backfill four dates: valid data, invalid order timestamps, empty metadata and no source files."""
    base_dir = tmp_path_factory.mktemp("lake")
    for run_date, overrides in (
        (day(2), {}),
        (day(3), INVALID_TIMESTAMP_EXPORTS),
        (day(4), EMPTY_METADATA_EXPORTS),
    ):
        write_exports(base_dir, run_date, overrides)
    statuses = daily.run_backfill(
        spark, base_dir, daily.date_range("2026-03-02", "2026-03-05")
    )
    return Lake(spark, base_dir), statuses


def test_backfill_processes_each_date_independently(backfilled):
    null_metrics = (None,) * 5
    assert collect_sorted_rows(reports.backfill_report(*backfilled)) == [
        (day(2), "published", 12, 2, Decimal("1020.5"), 2, Decimal("1000.5"), 0),
        (day(3), "failed_check", 10, *null_metrics),
        (day(4), "missing_source", 8, *null_metrics),
        (day(5), "missing_source", 0, *null_metrics),
    ]
    lake, _ = backfilled
    assert [
        reports.run_report(lake.on(day(number))).count() for number in (2, 3, 4, 5)
    ] == [20, 8, 3, 0]


def test_bronze_preserves_raw_text_and_row_order_and_quarantines_malformed_records(
    backfilled,
):
    published_lake = backfilled[0].on(day(2))
    assert collect_sorted_rows(
        published_lake.read(BRONZE, "order_items").drop("run_date")
    ) == [
        (2, "11", "Cap - Red\n - M", "1"),
        (5, "12.0", "Mug", "2"),
    ]
    assert collect_sorted_rows(
        published_lake.read(QUARANTINE, "order_items").drop("run_date")
    ) == [("Nightly_ORDER_ITEMS_0310.csv", 4, "quoting", b'13,"cut off')]
    assert not published_lake.has(BRONZE, "coupons")
    assert collect_sorted_rows(
        published_lake.read(SILVER, "silver_staff_assignment"), "till"
    ) == [(None,), ("T1",), ("T2",)]


def test_checklist_counts_failed_checks_per_date(backfilled):
    lake, statuses = backfilled
    verdicts_df = reports.build_checklist(lake, statuses).filter("layer = 'verdict'")
    assert collect_sorted_rows(verdicts_df, "observed", "passed") == [
        (0, True),
        (12, False),
        (17, False),
        (20, False),
    ]


def test_reports_and_merges_run_on_a_published_date(spark, backfilled, tmp_path):
    common_args = [
        "--base-dir",
        str(backfilled[0].base_dir),
        "--run-date",
        "2026-03-02",
    ]
    assert (
        main(["query", "top_products", *common_args, "--save", str(tmp_path / "top")])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        (7, 1, "Cap", 1000.5, 0, 1)
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "merge",
                    "daily_sales",
                    *common_args,
                    "--store",
                    str(tmp_path / "sales"),
                ]
            )
            == 0
        )
    sales_df = MergeStore(spark, str(tmp_path / "sales")).read(DAILY_SALES)
    assert collect_sorted_rows(sales_df, "store_name", "order_count") == [
        ("Mall", 1),
        ("Web", 1),
    ]


def test_query_prints_top_ranked_rows_first(backfilled, capsys):
    common_args = [
        "--base-dir",
        str(backfilled[0].base_dir),
        "--run-date",
        "2026-03-02",
    ]
    assert main(["query", "store_ranking", *common_args, "--rows", "1"]) == 0
    output = capsys.readouterr().out
    assert "Web" in output and "Mall" not in output


def test_later_export_takes_precedence_regardless_of_row_position(spark, tmp_path):
    base_dir, store_dir, rebuild_dir = (
        str(tmp_path / name) for name in ("lake", "lines", "rebuilt")
    )
    corrected_exports = {
        "order_itemmeta.csv": "order_item_id,meta_key,meta_value\n11,_line_total,8\n"
    }
    for run_date, overrides in ((day(2), {}), (day(3), corrected_exports)):
        write_exports(base_dir, run_date, overrides)
        common_args = ["--base-dir", base_dir, "--run-date", str(run_date)]
        assert (
            main(["ingest", *common_args])
            == main(["merge", "current_lines", *common_args, "--store", store_dir])
            == 0
        )
    assert main(["rebuild", "--base-dir", base_dir, "--output-dir", rebuild_dir]) == 0
    merged_df = current_lines(MergeStore(spark, store_dir))
    for fact_df in (merged_df, Lake(spark, rebuild_dir).read(GOLD, "fact_order_items")):
        line_totals_df = fact_df.select(
            "order_item_id", "product_id", "line_total"
        ).distinct()
        assert collect_sorted_rows(line_totals_df) == [(11, 7, 8), (12, None, None)]
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "top_products",
                "--base-dir",
                base_dir,
                "--all-dates",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "product_id", "revenue"
    ) == [(7, 8)]


@pytest.mark.parametrize(
    ("changes", "exit_code"),
    [
        (EMPTY_ORDER_EXPORTS, 0),
        (INVALID_TIMESTAMP_EXPORTS, 1),
        (EMPTY_ORDER_EXPORTS | EMPTY_METADATA_EXPORTS, 1),
    ],
)
def test_precheck_validates_source_folder_without_ingesting(
    spark, tmp_path, changes, exit_code
):
    write_exports(tmp_path, day(2), changes)
    assert (
        main(["precheck", "--base-dir", str(tmp_path), "--run-date", "2026-03-02"])
        == exit_code
    )
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_rerun_fully_overwrites_only_its_own_date_partition(spark, tmp_path):
    for run_date in (day(2), day(3)):
        write_exports(tmp_path, run_date)
    assert (
        main(["backfill", "2026-03-02", "2026-03-03", "--base-dir", str(tmp_path)]) == 0
    )
    other_date_files = list_layer_files(tmp_path, day(2))
    rerun_lake = Lake(spark, tmp_path).on(day(3))

    write_exports(tmp_path, day(3), INVALID_TIMESTAMP_EXPORTS)
    assert daily.run_day(spark, tmp_path, day(3)) is RunStatus.FAILED_CHECK
    assert not rerun_lake.has(GOLD, "dim_order")
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/gold/dim_order"), "run_date"
        )
        == [(day(2),)] * 2
    )

    write_exports(tmp_path, day(3), EMPTY_ORDER_EXPORTS)
    assert daily.run_day(spark, tmp_path, day(3)) is RunStatus.PUBLISHED
    assert rerun_lake.read(GOLD, "dim_order").isEmpty()
    assert list_layer_files(tmp_path, day(2)) == other_date_files


@pytest.mark.parametrize("stopped_in", [BRONZE, SILVER, GOLD])
def test_interrupted_run_resumes_from_last_completed_stage(spark, tmp_path, stopped_in):
    def interrupt_on_write(layer, _):
        if layer == stopped_in:
            raise InterruptedError

    write_exports(tmp_path, day(2))
    with pytest.raises(InterruptedError):
        daily.run_day(spark, tmp_path, day(2), RunOptions(on_write=interrupt_on_write))
    assert reports.read_published_orders(Lake(spark, tmp_path)).isEmpty()
    assert (
        main(
            [
                "query",
                "store_ranking",
                "--base-dir",
                str(tmp_path),
                "--run-date",
                "2026-03-02",
            ]
        )
        == 1
    )
    bronze_files = list_layer_files(tmp_path, day(2), BRONZE)

    assert daily.run_day(spark, tmp_path, day(2), resume=True) is RunStatus.PUBLISHED
    assert (list_layer_files(tmp_path, day(2), BRONZE) == bronze_files) == (
        stopped_in != BRONZE
    )
    orders_df = reports.read_published_orders(Lake(spark, tmp_path))
    assert collect_sorted_rows(orders_df, "order_id", "store_name") == [
        (1, "Web"),
        (2, "Mall"),
    ]

    published_files = list_layer_files(tmp_path, day(2))
    assert daily.run_day(spark, tmp_path, day(2), resume=True) is RunStatus.PUBLISHED
    assert list_layer_files(tmp_path, day(2)) == published_files


def test_unreadable_table_fails_checklist(spark, tmp_path, monkeypatch):
    write_exports(tmp_path, day(2))
    monkeypatch.setenv("BASE_DIR", str(tmp_path))
    monkeypatch.setenv("RUN_DATE", "2026-03-02")
    assert (main(["run"]), main(["checklist"])) == (0, 0)
    for path in tmp_path.glob("gold/dim_staff/*/*.parquet"):
        path.write_bytes(b"deliberately not Parquet")
    failed_checks_df = reports.build_checklist(Lake(spark, tmp_path), [day(2)]).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_checks_df, "object_name", "observed") == [
        ("all", 2),
        ("dim_staff", None),
        ("fact_staff_orders → dim_staff", None),
    ]


def test_ingesting_named_files_overwrites_only_their_tables(spark, tmp_path, caplog):
    write_exports(
        tmp_path, day(2), {"0100_order_items.csv": "order_item_id,note\n1,\n2,x\n3\n"}
    )
    ingested = daily.ingest_day(spark, tmp_path, day(2))
    assert "skipped coupons.csv (unknown)" in caplog.text
    assert "skipped 0100_order_items.csv (superseded)" in caplog.text
    till_profile_df = describe_bronze(Lake(spark, tmp_path), ingested).filter(
        "column_name = 'till'"
    )
    profile_columns = [
        "column_no",
        "row_count",
        "null_count",
        "first_value",
        "last_value",
    ]
    assert collect_sorted_rows(till_profile_df, *profile_columns) == [
        (9, 3, 1, "T1", None)
    ]
    other_table_files = {
        path
        for path in list_layer_files(tmp_path, day(2))
        if "order_items" not in path.parts
    }

    names = ["Nightly_ORDER_ITEMS_0310", "0100_order_items", "order_items", "coupons"]
    assert collect_sorted_rows(daily.ingest_files(spark, tmp_path, day(2), names)) == [
        ("0100_order_items", "order_items", "ingested", 3),
        ("Nightly_ORDER_ITEMS_0310", "order_items", "overwritten", None),
        ("coupons", "coupons", "ingested", 1),
        ("order_items", "order_items", "missing", None),
    ]
    assert other_table_files <= list_layer_files(tmp_path, day(2))


def test_dates_with_the_same_schema_are_profiled_in_one_scan(spark, tmp_path, capsys):
    # Synthetic exports covering nulls and duplicates, a header only, a rejected record only, and reordered columns.
    csv_contents = [
        "id,a.b\n,x\n1,\n1,\n",
        "id,a.b\n2,y\n",
        "id,a.b\n",
        "id,a.b\n1,2,3\n",
        "a.b,id\nz,3\n",
    ]
    ingested = []
    for number, text in enumerate(csv_contents, start=1):
        folder = Path(source_folder(tmp_path, day(number)))
        folder.mkdir(parents=True)
        (folder / "order_items.csv").write_text(text)
        ingested += daily.ingest_day(spark, tmp_path, day(number))
    profile_df = describe_bronze(Lake(spark, tmp_path), ingested)
    assert collect_sorted_rows(profile_df.drop("dataset", "file_name")) == [
        (day(1), 1, "id", 3, 1, None, "1"),
        (day(1), 2, "a.b", 3, 2, "x", None),
        (day(2), 1, "id", 1, 0, "2", "2"),
        (day(2), 2, "a.b", 1, 0, "y", "y"),
        *[
            (day(n), *column, 0, 0, None, None)
            for n in (3, 4)
            for column in [(1, "id"), (2, "a.b")]
        ],
        (day(5), 1, "a.b", 1, 0, "z", "z"),
        (day(5), 2, "id", 1, 0, "3", "3"),
    ]
    profile_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2
    assert "SortAggregate" not in plan


def test_rerun_without_source_files_unpublishes_date_unless_skipped(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    common_args = ["--base-dir", str(tmp_path), "--run-date", "2026-03-02"]
    write_exports(tmp_path, day(2))
    assert daily.run_day(spark, tmp_path, day(2)) is RunStatus.PUBLISHED
    published_files = list_layer_files(tmp_path, day(2))
    (tmp_path / "source").rename(tmp_path / "purged")

    assert main(["run", *common_args, "--skip-undelivered"]) == 0
    assert (list_layer_files(tmp_path, day(2)), daily.run_status(lake.on(day(2)))) == (
        published_files,
        RunStatus.PUBLISHED,
    )

    statuses = daily.run_backfill(spark, tmp_path, [day(2)])
    assert collect_sorted_rows(reports.backfill_report(lake, statuses)) == [
        (day(2), "missing_source", 0, *[None] * 5)
    ]
    assert daily.run_status(lake.on(day(2))) is RunStatus.MISSING_SOURCE
    assert reports.read_published_orders(lake).isEmpty()
    assert collect_sorted_rows(
        reports.build_checklist(lake, [day(2)]).filter("layer = 'verdict'"), "observed"
    ) == [(20,)]


@pytest.mark.parametrize(
    "name", ["_retry_order_items.csv", "order_items_2026-03-02T03:00.csv"]
)
def test_ingest_handles_special_characters_in_file_names(spark, tmp_path, caplog, name):
    write_exports(
        tmp_path,
        day(2),
        {name: "order_item_id\n77\n", "notes at 03:00.txt": "x", ".hidden": "x"},
    )
    daily.ingest_day(spark, tmp_path, day(2))
    assert collect_sorted_rows(
        Lake(spark, tmp_path).on(day(2)).read(BRONZE, "order_items"), "order_item_id"
    ) == [("77",)]
    assert (
        "skipped .hidden (not_csv)" in caplog.text
        and "0310.csv (superseded)" in caplog.text
    )


def test_misnamed_file_loads_into_target_table_and_quarantines_bad_records(
    spark, tmp_path
):
    path = tmp_path / "attachment.TXT"
    lake = Lake(spark, tmp_path / "lake")
    path.write_bytes(b"accepted,accepted\n1,NULL\n\xff:\n\n2\n")
    lake.on(day(1)).save(BRONZE, "order_items", spark.range(3))
    common_args = ["--base-dir", str(lake.base_dir), "--run-date", "2026-03-02"]
    assert main(["load", str(path), "order_items", *common_args]) == 0
    fields_df = daily.ingest_file(spark, lake.base_dir, day(2), path, "order_items")
    assert collect_sorted_rows(fields_df) == [
        (day(2), "order_items", record_no, column_no, "accepted", value, 2)
        for record_no, column_no, value in [
            (1, 1, "1"),
            (1, 2, None),
            (2, 1, "2"),
            (2, 2, None),
        ]
    ]
    quarantined_rows = collect_sorted_rows(
        lake.on(day(2)).read(QUARANTINE, "order_items"),
        "row_no",
        "reason",
        "record_bytes",
    )
    assert quarantined_rows == [(3, "encoding", b"\xff:"), (4, "blank", b"")]
    assert lake.on(day(1)).read(BRONZE, "order_items").count() == 3


def test_recovery_drill_resumes_from_partial_write_and_unprocessed_dates(
    spark, messy_dir, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path)
    statuses_before_resume = []
    daily_lakes = [lake.on(date(2025, 12, number)) for number in (1, 2, 4)]

    def run_backfill_spy(*args, resume=False):
        if resume:
            statuses_before_resume.extend(map(daily.run_status, daily_lakes))
            partial_count = spark.read.parquet(
                daily_lakes[1].path(SILVER, "silver_order_items")
            ).count()
            assert (
                0 < partial_count < daily_lakes[1].read(BRONZE, "order_items").count()
            )
            assert not daily_lakes[1].has(SILVER, "silver_order_items")
        return daily.run_backfill(*args, resume=resume)

    monkeypatch.setattr(queries, "run_backfill", run_backfill_spy)
    queries.resume_stopped_run(spark, messy_dir, tmp_path)
    assert statuses_before_resume == [RunStatus.PUBLISHED, RunStatus.INGESTED, None]
    assert (
        daily_lakes[1].read(SILVER, "silver_order_items").count()
        == daily_lakes[1].read(BRONZE, "order_items").count()
    )


@pytest.mark.parametrize(
    "text", ["2026-3-2", "20260302", "2026-02-30", "2026-03-02 ", "../..", ""]
)
def test_backfill_rejects_malformed_dates_before_processing(spark, tmp_path, text):
    write_exports(tmp_path, day(2))
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        daily.run_backfill(spark, tmp_path, ["2026-03-02", text])
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_run_date_defaults_to_today():
    assert date.today() <= parse_run_date(None) <= date.today()


@pytest.mark.parametrize(
    "arguments",
    [
        ["backfill", "2026-03-05", "2026-03-02"],
        ["query", "top_products", "--strict"],
        ["query", "bronze_records"],
        ["stream", "order_matches", "one_feed", "--store", "unused"],
    ],
)
def test_invalid_cli_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
