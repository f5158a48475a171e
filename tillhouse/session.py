"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only improve performance; they do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with `SETTINGS` overridden by `settings`."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) will split skewed join partitions."""
    required_settings = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    return all(spark.conf.get(name).lower() == "true" for name in required_settings)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run `action` on the items concurrently, so that one job's stragglers do not leave the cluster idle.

    A failure does not cancel other items. The first error in input order is raised after all finish.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
