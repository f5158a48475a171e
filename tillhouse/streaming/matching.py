"""Streaming join of orders to their assignments, to flag orders that are not assigned in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import seconds_between, time_slot_index
from tillhouse.incremental.exports import MergeJob
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import union_all
from tillhouse.sources.datasets import ASSIGNMENTS, POSTS
from tillhouse.storage.merging import (
    LOG_SEGMENTS,
    MergeBatch,
    MergedTable,
    partition_by_id_range,
)

MATCH_WINDOW_SECONDS = 3600

# Deduplicated events from both feeds. A null `staff_id` marks an order placement.
ORDER_EVENTS = MergedTable(
    "order_events",
    "order_id bigint, time timestamp_ntz, staff_id bigint",
    partition_by_id_range("order_id"),
    key=("order_id",),
    segments=LOG_SEGMENTS,
)
MATCHES = MergedTable(
    "order_matches",
    "order_id bigint, order_timestamp timestamp_ntz, staff_id bigint,"
    " assignment_timestamp timestamp_ntz, delay_seconds bigint",
    ORDER_EVENTS.part,
    ORDER_EVENTS.key,
)


def match_events(events: DataFrame) -> DataFrame:
    """Left join each order to its assignments within the match window; unmatched orders get nulls.

    The join key is the order id plus a time bucket, so for a heavily skewed order id only events
    that are close in time are compared.
    """
    time_bucket = time_slot_index("time", MATCH_WINDOW_SECONDS)
    orders = events.filter("staff_id IS NULL").select("order_id", "time", time_bucket)
    assignments = events.filter("staff_id IS NOT NULL").select(
        "order_id", "staff_id", "time", F.explode(F.array(time_bucket, time_bucket - 1))
    )
    delay = seconds_between("order_timestamp", "assignment_timestamp")
    condition = F.expr("order_id = taken_id AND slot = taken_slot") & delay.between(
        0, MATCH_WINDOW_SECONDS
    )
    return (
        orders.toDF("order_id", "order_timestamp", "slot")
        .join(
            assignments.toDF(
                "taken_id", "staff_id", "assignment_timestamp", "taken_slot"
            ),
            condition,
            "left",
        )
        .select("order_id", "order_timestamp", "staff_id", "assignment_timestamp")
        .withColumn("delay_seconds", delay)
    )


def merge_matches(batch: MergeBatch, arrivals: Warehouse) -> None:
    """Append new events and recompute the matches for their orders. Either side may arrive first."""
    orders = arrivals.silver_posts.selectExpr("order_id", "order_timestamp AS time")
    assignments = arrivals.silver_staff_assignment.selectExpr(
        "order_id", "assignment_timestamp AS time", "staff_id"
    )
    incoming_events = union_all([orders.dropna(), assignments.dropna()])
    scope = batch.reach(ORDER_EVENTS, incoming_events)
    existing_events = batch.read(ORDER_EVENTS, scope)
    new_events = batch.scratch.materialize(incoming_events.subtract(existing_events))
    batch.append(ORDER_EVENTS, scope, new_events)
    batch.rewrite(MATCHES, scope, match_events(existing_events.union(new_events)))


MATCHES_JOB = MergeJob(
    (POSTS, ASSIGNMENTS), merge_matches, lambda store: store.read(MATCHES)
)
