"""Tests for incremental merges: corrections, batch size independence and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.shop import assignment, day, item, meta, collect_sorted_rows, make_warehouse
from tillhouse.incremental import orders, queries
from tillhouse.incremental.exports import merge_exports, get_merged_dates
from tillhouse.incremental.lines import LINES_JOB
from tillhouse.incremental.orders import CURRENT_ORDERS, DAILY_SALES_JOB, ORDERS_JOB
from tillhouse.model.warehouse import Warehouse
from tillhouse.specs import build_specification_sql
from tillhouse.storage.merging import MergeBatch, MergedTable, MergeStore

LARGE_ORDER_ID = 50_000_000
CORRECTED_ASSIGNMENTS = [
    assignment(1, fecha="2026-01-10", run_date=day(1)),
    assignment(LARGE_ORDER_ID, run_date=day(1)),
    assignment(1, store_name=None, total_value="7", run_date=day(2)),
    assignment(1, total_value="999", run_date=day(2)),
]
CORRECTED_SALES = [(day(2), None, 1, 1, 7), (day(2), "Web", 1, 1, 10)]


@pytest.fixture
def store(spark, tmp_path):
    return MergeStore(spark, str(tmp_path), id_width=1 << 24)


@pytest.mark.parametrize(
    ("name", "batches"), [("daily_sales_refresh", 1), ("dim_order_upsert", 5)]
)
def test_result_does_not_depend_on_batch_count(spark, messy_dir, name, batches):
    result = getattr(queries, name)(spark, messy_dir, batches=batches)
    assert_same_rows(result, run_sql(build_specification_sql(name), messy_dir))


def test_order_correction_retracts_previous_contribution(spark, store):
    warehouse = make_warehouse(spark, assignments=CORRECTED_ASSIGNMENTS)
    merge_exports(store, DAILY_SALES_JOB, warehouse, [day(1)])
    unaffected_files = set(Path(store.folder).glob("current_orders/part=2/*/*.parquet"))
    assert merge_exports(store, DAILY_SALES_JOB, warehouse, [day(1), day(2)]) == [
        day(2)
    ]
    assert collect_sorted_rows(DAILY_SALES_JOB.result(store)) == CORRECTED_SALES
    assert unaffected_files and unaffected_files == set(
        Path(store.folder).glob("current_orders/part=2/*/*.parquet")
    )


def test_incremental_merge_processes_only_batch_keys_and_rewrites_few_rows(
    spark, tmp_path, monkeypatch
):
    """Merge 30 daily exports of 10,000 orders with consecutive IDs, then upsert 300 orders, 100 of them updates."""
    source_df = spark.range(300_300).selectExpr(
        "id AS row_no",
        "date_add(DATE '2026-03-01', int(id div 10000)) AS run_date",
        "IF(id < 300000, id, id - 100) AS order_id",
        "'2026-03-01' AS fecha",
    )
    store = MergeStore(spark, str(tmp_path))
    warehouse = Warehouse(lambda _: source_df)
    candidate_counts = []
    merge_exports(
        store, ORDERS_JOB, warehouse, [day(number) for number in range(1, 31)]
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    original_latest_offer = orders._latest_offer

    def latest_offer_spy(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_latest_offer(candidates_df)

    monkeypatch.setattr(orders, "_latest_offer", latest_offer_spy)
    merge_exports(MergeStore(spark, store.folder), ORDERS_JOB, warehouse, [day(31)])
    rewritten_count = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    ).count()
    assert candidate_counts == [300 + 100] and rewritten_count < 0.08 * 300_000
    assert collect_sorted_rows(
        ORDERS_JOB.result(store).groupBy("export_count").count()
    ) == [(1, 300_100), (2, 100)]


def test_stale_rows_do_not_reappear_in_emptied_month_partition(spark, store):
    updates = [
        (1, "01", "10"),
        (1, "01", "20"),
        (1, "02", "30"),
        (2, "01", "5"),
        (2, "01", "6"),
    ]
    rows = [
        assignment(
            order_id, fecha=f"2026-{month}-10", total_value=value, run_date=day(number)
        )
        for number, (order_id, month, value) in enumerate(updates, start=1)
    ]
    warehouse = make_warehouse(spark, assignments=rows)
    revenues = []
    for row in rows:
        merge_exports(store, DAILY_SALES_JOB, warehouse, [row["run_date"]])
        revenues.append(
            [
                (sales[0].month, sales[-1])
                for sales in collect_sorted_rows(DAILY_SALES_JOB.result(store))
            ]
        )
    assert revenues == [
        [(1, 10)],
        [(1, 20)],
        [(2, 30)],
        [(1, 5), (2, 30)],
        [(1, 6), (2, 30)],
    ]


def test_batch_cannot_overwrite_unread_partition(spark, store):
    table = MergedTable("numbers", "id bigint", "id div 10", key=("id",))
    with store.batch("first") as batch:
        batch.replace(table, [], spark.range(20))
    with pytest.raises(RuntimeError, match="unread"), store.batch("second") as batch:
        batch.replace(table, ["0"], spark.range(11))
    assert (store.progress(), store.read(table).count()) == ("first", 20)


def test_log_table_appends_until_compaction_and_recovers_from_interruptions(
    spark, store
):
    log_table = MergedTable("log", "id bigint", "id div 100", key=("id",), segments=2)

    def list_files():
        return set(Path(store.folder).rglob("*.parquet"))

    def append_range(start, end, interrupt=False):
        existing_files = list_files()
        df = spark.range(start, end)
        with store.batch(start) as batch:
            batch.append(log_table, batch.reach(log_table, df), df)
            if interrupt:
                raise InterruptedError
        return spark.read.parquet(*map(str, list_files() - existing_files)).count()

    written_counts = [append_range(90, 105)]
    for number in range(4):
        with pytest.raises(InterruptedError):
            append_range(50, 60, interrupt=True)
        assert collect_sorted_rows(store.read(log_table)) == [
            (row_id,) for row_id in [*range(number), *range(90, 105)]
        ]
        written_counts.append(append_range(number, number + 1))
    assert (written_counts, store.read(log_table).count()) == (
        [15, 1, 10 + 2, 1, 10 + 4],
        19,
    )
    with pytest.raises(ValueError, match="is a log"), store.batch("replacing") as batch:
        batch.replace(log_table, ["0"], spark.range(3))


def test_record_without_valid_timestamp_does_not_update_order(spark, store):
    rows = [assignment(1, run_date=day(1)), assignment(1, fecha="", run_date=day(2))]
    warehouse = make_warehouse(spark, assignments=rows)
    for number in (1, 2, 3):
        merge_exports(store, ORDERS_JOB, warehouse, [day(number)])
    assert collect_sorted_rows(
        ORDERS_JOB.result(store), "last_run_date", "export_count"
    ) == [(day(1), 1)]
    assert get_merged_dates(store) == {day(1), day(2), day(3)}


@pytest.mark.parametrize(
    "moment", ["current_orders", "daily_sales", "within the note", "after the note"]
)
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, store, monkeypatch, moment
):
    warehouse = make_warehouse(spark, assignments=CORRECTED_ASSIGNMENTS)
    merge_exports(store, DAILY_SALES_JOB, warehouse, [day(1)])
    initial_sales = collect_sorted_rows(DAILY_SALES_JOB.result(store))
    original_write_json = store.files.write_json
    original_replace = MergeBatch.replace

    def interrupt_on_commit(path, content):
        if moment == "within the note":
            fs, hadoop_path = store.files.locate(path)
            fs.create(hadoop_path, True).close()
        else:
            original_write_json(path, content)
        raise InterruptedError

    def interrupt_after_table_write(batch, table, *args):
        result = original_replace(batch, table, *args)
        if table.name == moment:
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.files, "write_json", interrupt_on_commit)
        patch.setattr(MergeBatch, "replace", interrupt_after_table_write)
        merge_exports(store, DAILY_SALES_JOB, warehouse, [day(2)])
    committed_sales = collect_sorted_rows(DAILY_SALES_JOB.result(store))
    assert committed_sales == (
        CORRECTED_SALES if moment == "after the note" else initial_sales
    )

    restarted_store = MergeStore(spark, store.folder)
    merge_exports(restarted_store, DAILY_SALES_JOB, warehouse, [day(2)])
    assert (
        collect_sorted_rows(DAILY_SALES_JOB.result(restarted_store)) == CORRECTED_SALES
    )
    assert collect_sorted_rows(
        restarted_store.read(CURRENT_ORDERS), "order_id", "export_count"
    ) == [(1, 2), (LARGE_ORDER_ID, 1)]


def test_metadata_joins_late_arriving_line_and_batch_updates_only_its_keys(
    spark, store
):
    metadata_rows = [
        meta(1, "_qty", "2", run_date=day(1)),
        meta(1, "_line_total", "10", run_date=day(1)),
        meta(1, "_qty", "4", run_date=day(3)),
        meta(1, "_line_total", "1", run_date=day(3), row_no=0),
    ]
    warehouse = make_warehouse(
        spark,
        [item(1, 1, run_date=day(2)), item(1, 1, "Cap - Red - L", run_date=day(3))],
        metadata_rows,
    )
    snapshots = []
    for number in (1, 2, 3):
        merge_exports(store, LINES_JOB, warehouse, [day(number)])
        snapshots.append(
            collect_sorted_rows(
                LINES_JOB.result(store), "order_item_size", "unit_price"
            )
        )
    assert snapshots == [[], [("M", 5)], [("L", 2.5)]]
