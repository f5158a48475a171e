"""Test helpers for building small Bronze tables and collecting results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.control import create_small_table
from tillhouse.sources.datasets import (
    ASSIGNMENTS,
    ITEM_META,
    ORDER_ITEMS,
    POSTS,
    Dataset,
)

NOON_TIMESTAMP = "2026-03-02 12:00:00"


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def item(order_item_id, order_id, name="Cap - Red - M", **overrides):
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "order_item_name": name,
        **overrides,
    }


def meta(order_item_id, key, value, **overrides):
    return {
        "order_item_id": order_item_id,
        "meta_key": key,
        "meta_value": value,
        **overrides,
    }


def make_sale_metadata(order_item_id, total="10", quantity="1", product="7"):
    values = {"_product_id": product, "_qty": quantity, "_line_total": total}
    return [meta(order_item_id, key, value) for key, value in values.items()]


def assignment(order_id, **overrides):
    ids = dict.fromkeys(["order_id", "order_id_x", "order_id_y"], order_id)
    defaults = {
        "store_name": "Web",
        "staff_id": 1,
        "num_items": "1",
        "total_value": "10",
    }
    return {
        **ids,
        **defaults,
        "fecha": NOON_TIMESTAMP,
        "post_date": NOON_TIMESTAMP,
        **overrides,
    }


def post(order_id, post_date=NOON_TIMESTAMP, **overrides):
    return {
        "id": order_id,
        "post_date": post_date,
        "post_type": "shop_order",
        **overrides,
    }


def bronze(spark: SparkSession, dataset: Dataset, rows) -> DataFrame:
    """Build a Bronze DataFrame, numbering rows in input order unless they specify `row_no`."""
    schema = dataset.history_schema
    records = [
        {"row_no": row_no, "run_date": day(3), **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    return create_small_table(
        spark,
        [[row.get(name) for name in schema.names] for row in records],
        schema.toDDL(),
    )


def make_warehouse(
    spark: SparkSession, items=(), metas=(), assignments=(), posts=()
) -> Warehouse:
    rows_by_dataset = {
        ORDER_ITEMS: items,
        ITEM_META: metas,
        ASSIGNMENTS: assignments,
        POSTS: posts,
    }
    return Warehouse(lambda dataset: bronze(spark, dataset, rows_by_dataset[dataset]))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def evaluate_expression(spark: SparkSession, expression: Column, texts) -> list:
    """Evaluate `expression` on a `text` column built from `texts`, returning results in input order."""
    df = create_small_table(
        spark, enumerate(texts), "place int, text string"
    ).repartition(2)
    return [value for _, value in sorted(df.select("place", expression).collect())]
