"""Registries of queries, incremental merge jobs and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.incremental import lines, orders, staff
from tillhouse.incremental import queries as incremental
from tillhouse.learning import queries as learning
from tillhouse.model import queries as model
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources
from tillhouse.streaming import matching, metadata, orphans, sales, sessions
from tillhouse.streaming import queries as streaming

# A query is a public function of a package's `queries` module. It takes a SparkSession and its input data.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        sources,
        model,
        quality,
        analytics,
        incremental,
        streaming,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

MERGE_JOBS = {
    "current_orders": orders.ORDERS_JOB,
    "daily_sales": orders.DAILY_SALES_JOB,
    "current_lines": lines.LINES_JOB,
    "current_staff": staff.STAFF_JOB,
}
STREAM_JOBS = {
    "hourly_sales": sales.HOURLY_SALES_JOB,
    "line_metadata": metadata.METADATA_JOB,
    "order_matches": matching.MATCHES_JOB,
    "staff_sessions": sessions.SESSIONS_JOB,
    "orphan_cases": orphans.ORPHAN_CASES_JOB,
}
