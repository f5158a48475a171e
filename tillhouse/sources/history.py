"""Read the Bronze history: all past exports of a dataset as one raw table in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.datasets import Dataset
from tillhouse.storage.files import join_path
from tillhouse.storage.lake import BRONZE, Lake

# Must exceed the line count of any single file.
ROW_NUMBERS_PER_DATE = 10**12


def read_history(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    *,
    unknown_columns: bool = False,
) -> DataFrame:
    """Read a dataset's history from `<data_dir>/<dataset>.parquet`.

    The declared schema avoids schema inference. Set `unknown_columns` to infer it from the files instead.
    """
    reader = (
        spark.read if unknown_columns else spark.read.schema(dataset.history_schema)
    )
    return reader.parquet(join_path(data_dir, f"{dataset.name}.parquet"))


def read_snapshots(
    lake: Lake, dataset: Dataset, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the Bronze snapshots written by the daily runs, optionally limited to `run_dates`.

    Row numbers restart in each file, so `row_no` is offset by run date to sort later exports last.
    """
    dates = lake.run_dates(BRONZE, dataset.name) if run_dates is None else run_dates
    offset = F.unix_date("run_date").cast("long") * ROW_NUMBERS_PER_DATE
    return lake.read_dates(BRONZE, dataset.name, dates).withColumn(
        "row_no", offset + F.col("row_no")
    )
