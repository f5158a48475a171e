"""Test Silver and Gold transformations on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.shop import (
    assignment,
    bronze,
    item,
    meta,
    post,
    collect_sorted_rows,
    make_sale_metadata,
    make_warehouse,
)
from tillhouse.errors import DataQualityError
from tillhouse.model import extensions, gold, queries, silver
from tillhouse.model.publish import require_valid_orders
from tillhouse.operators.control import create_small_table
from tillhouse.operators.versions import require_disjoint_versions
from tillhouse.sources.datasets import ASSIGNMENTS, ORDER_ITEMS
from tillhouse.specs import build_specification_sql
from tillhouse.storage.lake import AUDIT, QUARANTINE, Lake


def test_metadata_pivot_uses_last_non_null_value_even_if_unparseable(spark):
    metas = [
        *(
            meta(1, "_qty", value, meta_id=-index)
            for index, value in enumerate(["1", "2", None])
        ),
        *(meta(2, " _qty\n", value) for value in ["2", "abc"]),
        meta(2, "_line_total", "1.234,5"),
        meta(3, "_qty", None),
        meta(4, "_QTY", "1"),
        meta(None, "_qty", "1"),
    ]
    pivoted = make_warehouse(spark, metas=metas).silver_order_itemmeta
    assert pivoted.columns == ["order_item_id", *silver.ATTRIBUTES]
    assert collect_sorted_rows(
        pivoted, "order_item_id", "quantity", "line_total", "line_tax"
    ) == [
        (1, 2, None, None),
        (2, None, Decimal("1234.5"), None),
    ]


def test_silver_posts_filters_on_exact_post_type_regardless_of_status(spark):
    non_orders = [
        post(2, post_type=post_type)
        for post_type in ("Shop_Order", " shop_order", "post", None)
    ]
    posts = make_warehouse(
        spark, posts=[post(1, post_status=" cancelled "), *non_orders]
    ).silver_posts
    assert collect_sorted_rows(posts, "order_id", "post_status") == [(1, "cancelled")]


def test_unknown_columns_propagate_to_silver_and_fact_order_items(spark, tmp_path):
    items = bronze(spark, ORDER_ITEMS, [item(1, 1)]).withColumn(
        "gift.note", F.lit(" as is ")
    )
    items.write.parquet(str(tmp_path / "order_items.parquet"))
    silver_items = queries.silver_order_items(spark, str(tmp_path), tmp_path / "out")
    assert silver_items.first()["gift.note"] == " as is "
    assert "order_item_type" not in silver_items.columns
    fact = gold.fact_order_items(
        silver_items, make_warehouse(spark).silver_order_itemmeta
    )
    assert fact.columns == [*gold.LINE_COLUMNS, "gift.note"]


def test_staff_assignment_handles_string_ids_missing_columns_and_custom_formats(spark):
    schema = "row_no bigint, order_id string, total_value string, fecha string"
    export = create_small_table(spark, [(1, "12.0", "19.95", "02/03/2026")], schema)
    cleaned = silver.staff_assignment(export, silver.ValueFormats(".", "dd/MM/yyyy"))
    assert collect_sorted_rows(
        cleaned, "order_id", "staff_id", "total_value", "fecha"
    ) == [(12, None, Decimal("19.95"), datetime(2026, 3, 2))]
    assert silver.order_id_mismatches(export) == {}


def test_mismatched_order_ids_are_logged_and_left_unchanged(spark, caplog):
    rows = [
        assignment(1, order_id_y=2),
        assignment(None, order_id_y=3),
        assignment(None),
    ]
    silver_assignments = queries.silver_staff_assignment(
        spark, make_warehouse(spark, assignments=rows)
    )
    assert collect_sorted_rows(silver_assignments, "order_id") == [
        (None,),
        (None,),
        (1,),
    ]
    assert caplog.messages == ["order_id_y differs from order_id in 2 assignment rows"]


ORDER_ROWS = [
    assignment(9, store_name=None),
    assignment(9, fecha="junk"),
    assignment(2, fecha="junk"),
    assignment(2),
    assignment(None),
    assignment(4),
]


def test_dim_order_deduplicates_sorts_and_quarantines_null_time_ids(spark, tmp_path):
    orders = queries.dim_order(
        spark, make_warehouse(spark, assignments=ORDER_ROWS), tmp_path
    )
    assert collect_sorted_rows(orders, "order_id", "store_name", "time_id") == [
        (4, "Web", 2026030212),
        (9, None, 2026030212),
    ]
    assert pq.read_table(tmp_path / "gold" / "dim_order")["order_id"].to_pylist() == [
        4,
        9,
    ]
    assert collect_sorted_rows(
        Lake(spark, tmp_path).read(QUARANTINE, "untimed_orders"), "order_id", "row_no"
    ) == [(2, 3)]


def test_strict_dim_order_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(DataQualityError, match="1 orders have no time_id"):
        queries.dim_order(
            spark, make_warehouse(spark, assignments=ORDER_ROWS), tmp_path, strict=True
        )
    assert list(tmp_path.iterdir()) == []
    valid_warehouse = make_warehouse(spark, assignments=ORDER_ROWS[:2])
    assert queries.dim_order(spark, valid_warehouse, tmp_path, strict=True).count() == 1


def test_duplicate_order_id_fails_validation(spark):
    orders = make_warehouse(spark, assignments=[assignment(1)]).dim_order
    with pytest.raises(DataQualityError, match="order_id are repeated"):
        require_valid_orders(orders.union(orders))


def test_dim_time_uses_first_seen_timestamp_per_hour_preferring_posts(spark):
    warehouse = make_warehouse(
        spark,
        posts=[
            post(1, "2026-03-07 10:40:00", row_no=8),
            post(2, "2026-03-07 10:05:00", row_no=9),
        ],
        assignments=[
            assignment(1, post_date=f"2026-03-07 {hour}:01:00") for hour in (10, 13)
        ],
    )
    assert collect_sorted_rows(
        warehouse.dim_time, "ts", "order_hour_bucket", "order_weekday", "is_weekend"
    ) == [
        (datetime(2026, 3, 7, 10, 40), "morning", 5, True),
        (datetime(2026, 3, 7, 13, 1), "afternoon", 5, True),
    ]


def test_dim_staff_uses_name_and_store_from_first_row(spark):
    rows = [
        assignment(1, staff_name=" ana  o'neil", store_name=None, post_date="junk"),
        assignment(2, staff_name="Other", post_date="2026-03-05"),
        assignment(3, post_date="2026-03-01"),
    ]
    assert collect_sorted_rows(make_warehouse(spark, assignments=rows).dim_staff) == [
        (
            1,
            "ana o'neil",
            None,
            "Ana O'Neil",
            datetime(2026, 3, 1),
            datetime(2026, 3, 5),
        )
    ]


def test_fact_order_items_computes_metrics_and_keeps_lines_without_metadata(spark):
    cases = {
        1: ("10", "4", "2"),
        2: ("10", "0", None),
        3: ("10", "-2", None),
        4: (None, "2", "2"),
        9: ("1", "1", "1"),
    }
    keys = ("_line_total", "_qty", "_line_tax")
    metas = [
        meta(item_id, key, value)
        for item_id, values in cases.items()
        for key, value in zip(keys, values)
    ]
    items = [item(item_id, 1) for item_id in (None, 1, 1, 2, 3, 4, 5)]
    fact = make_warehouse(spark, items, metas).fact_order_items
    assert collect_sorted_rows(
        fact, "order_item_id", "unit_price", "total_with_tax"
    ) == [
        (None, None, None),
        (1, 2.5, 12),
        (1, 2.5, 12),
        (2, None, 10),
        (3, -5, 10),
        (4, None, 2),
        (5, None, None),
    ]


def test_missing_order_times_are_filled_from_posts_or_audited(spark, tmp_path, caplog):
    warehouse = make_warehouse(
        spark,
        assignments=[
            assignment(1),
            assignment(2, fecha=None),
            assignment(3, fecha=None),
            assignment(3),
        ],
        posts=[
            post(1, "2026-01-01"),
            post(2, "junk"),
            post(2, "2026-01-05"),
            post(2, "2026-01-02"),
            post(8),
        ],
    )
    filled = queries.dim_order_filled_times(spark, warehouse, tmp_path)
    expected = [
        (1, 2026030212, "assignment"),
        (2, 2026010500, "post"),
        (3, None, "none"),
    ]
    assert collect_sorted_rows(filled, "order_id", "time_id", "time_source") == expected
    assert collect_sorted_rows(
        Lake(spark, tmp_path).read(AUDIT, "untimed_orders"), "order_id"
    ) == [(3,)]
    assert "1 orders still have no time" in caplog.text


def test_lineage_traces_each_row_to_its_export_and_run(spark, messy_dir):
    timestamps = {
        "ingested_at": datetime(2026, 3, 29, 2, 10),
        "processed_at": datetime(2026, 3, 29, 2, 30),
    }
    fact = queries.fact_items_with_lineage(spark, messy_dir, **timestamps)
    timestamp_columns = ["ingestion_timestamp", "processing_timestamp"]
    assert collect_sorted_rows(fact.select(*timestamp_columns).distinct()) == [
        tuple(timestamps.values())
    ]
    assert_same_rows(
        fact.drop(*timestamp_columns),
        run_sql(build_specification_sql("line_origins"), messy_dir),
    )
    with pytest.raises(ValueError, match="before they are ingested"):
        queries.fact_items_with_lineage(spark, messy_dir, ingested_at=datetime.max)


def test_inactive_months_do_not_close_staff_store_version(spark):
    monthly_stores = [
        ("01", "A"),
        ("03", "B"),
        ("03", "A"),
        ("04", "B"),
        ("05", " "),
        ("07", "A"),
    ]
    rows = [
        assignment(1, post_date=f"2026-{month}-15", store_name=store)
        for month, store in monthly_stores
    ]
    versions = extensions.staff_store_versions(
        silver.staff_assignment(bronze(spark, ASSIGNMENTS, rows))
    )
    assert collect_sorted_rows(versions) == [
        (1, 1, "A", date(2026, 1, 1), date(2026, 4, 1), False, 2),
        (1, 2, "B", date(2026, 4, 1), date(2026, 7, 1), False, 1),
        (1, 3, "A", date(2026, 7, 1), None, True, 1),
    ]
    with pytest.raises(DataQualityError, match="overlap"):
        require_disjoint_versions(
            versions.withColumn("valid_to", F.date_add("valid_to", 1)), "staff_id"
        )


def test_price_history_always_excludes_mistyped_prices_and_rounds_list_price(spark):
    sales = [
        (1, "1", "19,95"),
        (1, "2", "39,9"),
        (1, "1", "19.95"),
        (2, "-1", "5"),
        (2, "1", "19.95"),
    ]
    sales.append((3, "3", "62,99"))
    items, metas = [], []
    for item_id, (month, quantity, subtotal) in enumerate(sales):
        items.append(item(item_id, month))
        metas += [
            *make_sale_metadata(item_id, quantity=quantity),
            meta(item_id, "_line_subtotal", subtotal),
        ]
    orders = [assignment(month, fecha=f"2026-0{month}-15") for month in (1, 2, 3)]
    versions = queries.product_price_history(
        spark, make_warehouse(spark, items, metas, orders)
    )
    expected = [(date(2026, 1, 1), 19.95, 2), (date(2026, 3, 1), 21, 2)]
    assert (
        collect_sorted_rows(versions, "valid_from", "list_price", "mistyped_sales")
        == expected
    )


def test_name_history_adds_version_on_rename_but_ignores_case_changes(spark):
    names = {1: "Cap - Red", 2: "CAP - RED", 3: "Sun Cap - Red"}
    warehouse = make_warehouse(
        spark,
        [item(month, month, name) for month, name in names.items()],
        [meta(month, "_product_id", "7") for month in names],
        [assignment(month, fecha=f"2026-0{month}-15") for month in names],
    )
    assert collect_sorted_rows(queries.product_name_history(spark, warehouse)) == [
        (7, 1, "Cap", date(2026, 1, 1), date(2026, 3, 1), False, 2),
        (7, 2, "Sun Cap", date(2026, 3, 1), None, True, 1),
    ]
