"""Tests for the data lake and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.shop import day, collect_sorted_rows
from tillhouse.session import run_in_parallel
from tillhouse.storage.lake import SILVER, Lake
from tillhouse.storage.scratch import Scratch, get_shared_dir


def test_read_dates_merges_snapshot_schemas(spark, tmp_path):
    lake = Lake(spark, tmp_path / "with space [and] brackets")
    lake.on(day(1)).write(SILVER, "t", spark.sql("SELECT 1 AS id, 'x' AS early"))
    lake.on(day(2)).write(SILVER, "t", spark.sql("SELECT 'y' AS late, 2 AS id"))
    lake.on(day(3)).write(SILVER, "t", spark.sql("SELECT 3 AS id"))
    lake.on(day(3)).withdraw(SILVER, "t")
    merged = lake.read_dates(SILVER, "t", lake.run_dates(SILVER, "t"))
    assert collect_sorted_rows(merged, "run_date", "id", "early", "late") == [
        (day(1), 1, "x", None),
        (day(2), 2, None, "y"),
    ]


def test_undated_write_cannot_overwrite_daily_snapshots(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    snapshot = lake.on(day(1)).write(SILVER, "t", spark.range(3))
    with pytest.raises(FileExistsError, match="daily snapshots"):
        lake.write(SILVER, "t", spark.range(5))
    assert snapshot.count() == 3


def test_read_raises_after_failed_write(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    lake.write(SILVER, "t", spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        lake.write(
            SILVER,
            "t",
            spark.range(3).selectExpr("IF(id < 2, id, raise_error('halfway')) AS id"),
        )
    with pytest.raises(FileNotFoundError):
        lake.read(SILVER, "t")


@pytest.mark.parametrize("name", ["", ".", "..", "../source"])
def test_rejects_empty_or_path_traversal_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name a table"):
        Lake(spark, tmp_path).path(SILVER, name)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = Scratch(spark).materialize(spark.range(2))
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert Path(scratch.folder).parent == checkpoint_dir
    assert not Path(scratch.folder).exists()
    assert other_df.count() == 2


def test_release_deletes_only_the_released_table(spark):
    with Scratch(spark) as scratch:
        first = scratch.materialize(spark.range(2))
        second = scratch.materialize(spark.range(3))
        scratch.release(first)
        assert (len(list(Path(scratch.folder).iterdir())), second.count()) == (1, 3)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_runs_remaining_actions_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2], workers=1
        )
    assert results == [6, 3]
