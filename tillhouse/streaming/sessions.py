"""Streaming sessionization of staff assignments by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import seconds_between, time_slot_index
from tillhouse.incremental.exports import MergeJob
from tillhouse.model.warehouse import Warehouse
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.storage.merging import (
    LOG_SEGMENTS,
    MergeBatch,
    MergedTable,
    partition_by_id_range,
)

# An inactivity gap of at least this length ends a session.
SESSION_GAP_SECONDS = 7200

EVENT_COLUMNS = ["staff_id", "order_id", "assignment_timestamp"]
SEEN_ASSIGNMENTS = MergedTable(
    "seen_assignments",
    "staff_id bigint, order_id bigint, assignment_timestamp timestamp_ntz",
    partition_by_id_range("order_id"),
    key=tuple(EVENT_COLUMNS),
    segments=LOG_SEGMENTS,
)
# Partitioned by month to avoid rewriting history. The few sessions that span months share one partition.
SESSIONS = MergedTable(
    "staff_sessions",
    "staff_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, assignment_count bigint",
    "IF(last_day(session_start) = last_day(session_end), year(session_end) * 100 + month(session_end), -1)",
    key=("staff_id",),
)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial session per staff member and time bucket.

    Buckets are one session gap wide, so a partial session never spans two sessions. Even a heavily
    skewed account has a bounded number of partial sessions per day, and only those are sorted.
    """
    time_col = "assignment_timestamp"
    return (
        events.groupBy(
            "staff_id", time_slot_index(time_col, SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("assignment_count"),
        )
        .drop("slot")
    )


def join_stretches(spans: DataFrame) -> DataFrame:
    """Merge each staff member's partial and stored sessions that overlap or are under a session gap apart."""
    staff_window = Window.partitionBy("staff_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        staff_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break",
            seconds_between(previous_end, "session_start") >= SESSION_GAP_SECONDS,
        )
        .withColumn("session_no", F.count_if("after_break").over(staff_window))
        .groupBy("staff_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("assignment_count").alias("assignment_count"),
        )
        .drop("session_no")
    )


def _build_session_lookup_keys(events: DataFrame) -> DataFrame:
    """Build lookup keys for the session partitions that `events` may affect.

    These are the months one session gap before and after each event, plus the cross-month partition.
    """
    event_time = F.col("assignment_timestamp")
    gap = F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    lookup_df = events.withColumn(
        "time", F.explode(F.array(event_time - gap, event_time + gap, F.lit(None)))
    )
    return lookup_df.selectExpr(
        "staff_id", "time AS session_start", "time AS session_end"
    )


def merge_sessions(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Deduplicate assignments and update the sessions; a late event may extend a session or merge two."""
    events = arrivals.silver_staff_assignment.select(*EVENT_COLUMNS).dropna()
    scope = batch.reach(SEEN_ASSIGNMENTS, events)
    new_events = batch.scratch.materialize(
        events.subtract(batch.read(SEEN_ASSIGNMENTS, scope))
    )
    batch.append(SEEN_ASSIGNMENTS, scope, new_events)
    batch.merge(
        SESSIONS,
        build_partial_sessions(new_events),
        join_stretches,
        keys=_build_session_lookup_keys(new_events),
    )


SESSIONS_JOB = MergeJob(
    (ASSIGNMENTS,), merge_sessions, lambda store: store.read(SESSIONS)
)
