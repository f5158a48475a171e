"""Tests for streaming table state after each micro-batch, restarting the query before every batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.shop import assignment, bronze, day, item, meta, post, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.sources.datasets import ASSIGNMENTS, ITEM_META, ORDER_ITEMS, POSTS
from tillhouse.storage.merging import MergeStore
from tillhouse.streaming import matching, metadata, orphans, queries, sales, sessions
from tillhouse.streaming.feeds import start_merge_stream, read_feed


class StreamHarness:
    """Manage the input feeds and merge store for a streaming job under test."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.store = MergeStore(spark, str(folder / "store"))
        for dataset in job.datasets:
            (folder / dataset.name).mkdir()

    def run(self):
        feeds = [
            read_feed(
                self.spark, str(self.folder / dataset.name), dataset.history_schema
            )
            for dataset in self.job.datasets
        ]
        start_merge_stream(self.store, self.job, feeds).awaitTermination()
        return self.job.result(self.store)

    def after(self, dataset, *rows):
        bronze(self.spark, dataset, rows).write.mode("append").parquet(
            str(self.folder / dataset.name)
        )
        return self.run()


def make_timestamp(time_of_day):
    return f"2026-03-29 {time_of_day}"


def test_hourly_sales_keeps_first_row_per_order_and_accepts_late_data(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sales.HOURLY_SALES_JOB)
    first_batch = [
        assignment(1),
        assignment(1, total_value="99"),
        assignment(2, fecha="junk"),
    ]
    assert collect_sorted_rows(harness.after(ASSIGNMENTS, *first_batch)) == [
        (2026030212, "Web", 1, 1, 10)
    ]
    second_batch = [
        assignment(1, row_no=7),
        assignment(2, row_no=8),
        assignment(3, fecha="1999-01-01", row_no=9),
    ]
    hourly_counts = collect_sorted_rows(
        harness.after(ASSIGNMENTS, *second_batch), "time_id", "order_count"
    )
    assert hourly_counts == [(1999010100, 1), (2026030212, 1)]


def test_micro_batch_retry_is_idempotent(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, metadata.METADATA_JOB)
    original_write_json = harness.store.files.write_json

    def fail_before_spark_commit(path, payload):
        original_write_json(path, payload)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(harness.store.files, "write_json", fail_before_spark_commit)
        harness.after(ITEM_META, meta(1, "_qty", "2", row_no=5))
    result = harness.after(ITEM_META, meta(1, "_qty", "9", row_no=4))
    assert collect_sorted_rows(result, "quantity", "update_count") == [(2, 2)]


def test_order_is_unmatched_until_assigned_within_join_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, matching.MATCHES_JOB)
    columns = ["order_id", "staff_id", "delay_seconds"]
    assert harness.after(
        ASSIGNMENTS, assignment(2, post_date=make_timestamp("01:30:00"))
    ).isEmpty()
    matches = harness.after(
        POSTS, *(post(order_id, make_timestamp("01:30:00")) for order_id in (1, 1, 2))
    )
    assert collect_sorted_rows(matches, *columns) == [(1, None, None), (2, 1, 0)]
    times = {1: "01:29:59", 2: "02:30:00", 3: "02:30:01"}
    assignments = [
        assignment(1, staff_id=staff, post_date=make_timestamp(time))
        for staff, time in times.items()
    ]
    assert collect_sorted_rows(harness.after(ASSIGNMENTS, *assignments), *columns) == [
        (1, 2, 3600),
        (2, 1, 0),
    ]


def test_late_assignment_merges_two_sessions(spark, tmp_path):
    def collect_session_hours(df):
        return collect_sorted_rows(
            df.select(
                F.hour("session_start"), F.hour("session_end"), "assignment_count"
            )
        )

    harness = StreamHarness(spark, tmp_path, sessions.SESSIONS_JOB)
    first, middle, last = (
        assignment(hour, post_date=make_timestamp(f"0{hour}:00:00"))
        for hour in (1, 2, 3)
    )
    assert collect_session_hours(harness.after(ASSIGNMENTS, first, last, last)) == [
        (1, 1, 1),
        (3, 3, 1),
    ]
    assert collect_session_hours(harness.after(ASSIGNMENTS, middle, first)) == [
        (1, 3, 3)
    ]


def test_sessions_merge_across_months_without_rewriting_other_partitions(
    spark, tmp_path
):
    def ingest_and_get_counts(*times):
        df = harness.after(
            ASSIGNMENTS, *(assignment(1, post_date=f"2026-{time}:00") for time in times)
        )
        return [
            count
            for _, count in collect_sorted_rows(df, "session_start", "assignment_count")
        ]

    def list_january_files():
        return set(tmp_path.glob("store/staff_sessions/part=202601/*/*.parquet"))

    harness = StreamHarness(spark, tmp_path, sessions.SESSIONS_JOB)
    assert ingest_and_get_counts("01-10 12:00", "03-31 23:00", "04-01 03:00") == [
        1,
        1,
        1,
    ]
    january_files = list_january_files()
    assert ingest_and_get_counts("04-01 00:30") == [1, 2, 1]
    assert ingest_and_get_counts("04-01 02:15") == [1, 4]
    assert january_files and list_january_files() == january_files


def test_orphan_case_is_resolved_when_order_arrives_or_dropped_if_feed_lagged(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, orphans.ORPHAN_CASES_JOB)
    open_cases = harness.after(ORDER_ITEMS, item(1, 1), item(2, 2), item(3, None))
    assert collect_sorted_rows(open_cases, "order_id", "wait_days") == [
        (None, None),
        (1, None),
        (2, None),
    ]
    orders = [
        assignment(1, run_date=day(8)),
        assignment(2, run_date=day(3)),
        assignment(None),
    ]
    assert collect_sorted_rows(
        harness.after(ASSIGNMENTS, *orders), "order_id", "wait_days"
    ) == [(None, None), (1, 5)]


def test_stream_command_processes_feed_and_is_idempotent(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    store = MergeStore(spark, str(tmp_path / "store"))
    bronze(spark, ITEM_META, [meta(1, "_qty", "2")]).write.parquet(feed_dir)
    for _ in range(2):
        assert main(["stream", "line_metadata", feed_dir, "--store", store.folder]) == 0
    assert collect_sorted_rows(
        metadata.current_metadata(store), "quantity", "update_count"
    ) == [(2, 1)]


def test_stream_stays_active_with_trigger_interval(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, metadata.METADATA_JOB)
    feed_dir = str(tmp_path / ITEM_META.name)
    feed = read_feed(spark, feed_dir, ITEM_META.history_schema)
    query = start_merge_stream(harness.store, harness.job, [feed], interval="1 second")
    try:
        bronze(spark, ITEM_META, [meta(1, "_qty", "2")]).write.mode("append").parquet(
            feed_dir
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(harness.run(), "quantity", "update_count") == [(2, 1)]


def test_replay_uses_requested_number_of_micro_batches(spark, messy_dir, tmp_path):
    queries.stream_source_ingest(spark, messy_dir, tmp_path, batches=4)
    assert len(list(Path(tmp_path, "checkpoint", "commits").glob("[0-9]"))) == 4
    assert Path(
        tmp_path,
        "records/zone=quarantine",
        "dataset=order_items",
        "run_date=2025-12-01",
    ).is_dir()
