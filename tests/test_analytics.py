"""Test the analytics reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.shop import (
    assignment,
    day,
    item,
    meta,
    post,
    collect_sorted_rows,
    make_sale_metadata,
    make_warehouse,
)
from tillhouse.analytics import queries


def make_warehouse_with_orders(spark, *orders):
    """Build a warehouse with one order per (date, value) pair."""
    rows = [
        assignment(order_id, fecha=str(order_date), total_value=value)
        for order_id, (order_date, value) in enumerate(orders)
    ]
    return make_warehouse(spark, assignments=rows)


def make_warehouse_with_sales(spark, *sales):
    """Build a warehouse with one line item per (order ID, product ID, total) tuple."""
    items = [
        item(line_id, order_id, f"Name {line_id}")
        for line_id, (order_id, _, _) in enumerate(sales)
    ]
    metas = []
    for line_id, (_, product_id, total) in enumerate(sales):
        metas += make_sale_metadata(line_id, total, product=str(product_id))
    return make_warehouse(spark, items, metas)


def make_warehouse_with_dated_sales(spark, *sales, subtotals=()):
    """Build a warehouse with one single-line order per (date, product ID, quantity, total) tuple."""
    metas = [
        meta(line_id, "_line_subtotal", subtotal)
        for line_id, subtotal in enumerate(subtotals)
    ]
    for line_id, (_, product_id, quantity, total) in enumerate(sales):
        metas += make_sale_metadata(line_id, total, str(quantity), str(product_id))
    orders = [
        assignment(line_id, fecha=order_date)
        for line_id, (order_date, *_) in enumerate(sales)
    ]
    return make_warehouse(
        spark, [item(line_id, line_id) for line_id in range(len(sales))], metas, orders
    )


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_daily_series_zero_fills_dates_without_orders(spark):
    warehouse = make_warehouse_with_orders(
        spark, (day(2), "30"), (day(4), "60"), (day(4), None)
    )
    assert collect_sorted_rows(queries.daily_sales_trend(spark, warehouse)) == [
        (day(2), 1, 30, None, None, 30, 30),
        (day(3), 0, 0, -30, -1, 15, 30),
        (day(4), 2, 60, 60, None, 30, 90),
    ]
    forecast_df = queries.revenue_forecast(spark, warehouse, days=2)
    assert collect_sorted_rows(forecast_df) == [
        (day(5), 1, 60, 60),
        (day(6), 2, 75, 135),
    ]


def test_average_order_value_ignores_missing_values(spark):
    warehouse = make_warehouse_with_orders(
        spark, (day(2), "30"), (day(4), "60"), (day(4), "junk")
    )
    overall_df = queries.average_order_value(spark, warehouse).filter("grain = 'all'")
    assert collect_sorted_rows(overall_df) == [("all", None, 3, 2, 90, 45)]


def test_year_over_year_compares_only_same_month_of_prior_year(spark):
    orders = [
        ("2024-04-30", "5"),
        ("2025-03-01", "40"),
        ("2026-03-31", "50"),
        ("2026-04-01", "9"),
    ]
    monthly_df = queries.sales_year_over_year(
        spark, make_warehouse_with_orders(spark, *orders)
    )
    assert collect_sorted_rows(monthly_df.filter("year(month_start) = 2026")) == [
        ("Web", date(2026, 3, 1), 1, 50, 40, 0.25),
        ("Web", date(2026, 4, 1), 1, 9, None, None),
    ]


def test_order_status_comes_from_latest_post_even_if_null(spark):
    statuses = [(1, "processing"), (1, "refunded"), (2, "completed"), (2, None)]
    posts = [post(order_id, post_status=status) for order_id, status in statuses]
    warehouse = make_warehouse(
        spark,
        assignments=[assignment(order_id) for order_id in (1, 2, 3, 4)],
        posts=posts,
    )
    report_df = queries.sales_by_order_status(spark, warehouse)
    assert collect_sorted_rows(report_df, "post_status", "order_share") == [
        (None, 0.75),
        ("refunded", 0.25),
    ]


def test_top_products_break_ties_by_id_and_use_earliest_name(spark):
    warehouse = make_warehouse_with_sales(
        spark, (1, 9, "5"), (1, 9, "5"), (None, 8, "10"), (2, 7, "1")
    )
    top_products_df = queries.top_products(spark, warehouse, size=2)
    assert collect_sorted_rows(top_products_df) == [
        (8, 1, "Name 2", 10, 1, 0),
        (9, 2, "Name 0", 10, 2, 1),
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(spark):
    warehouse = make_warehouse_with_sales(
        spark, (1, 1, "0,8"), (1, 2, "0,15"), (1, 3, "0,05"), (1, 4, "-1")
    )
    classes_df = queries.product_abc_classes(spark, warehouse)
    assert collect_sorted_rows(classes_df, "product_id", "abc_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_basket_pairs_deduplicate_products_within_basket(spark):
    baskets = {1: [7, 7, 8], 2: [7, 8, 9], 3: [7], 4: [9], None: [7, 8]}
    sales = [
        (order_id, product_id, "1")
        for order_id, basket in baskets.items()
        for product_id in basket
    ]
    (pair,) = collect_sorted_rows(
        queries.basket_pairs(spark, make_warehouse_with_sales(spark, *sales))
    )
    assert pair == pytest.approx((7, 8, 2, 3, 2, 1 / 2, 2 / 3, 1, 4 / 3))


def test_reassignments_exclude_orders_returned_to_original_assignee(spark):
    events = [(1, 5, 10), (1, 6, 12), (1, None, 13), (2, 5, 10), (2, 6, 11), (2, 5, 12)]
    rows = [
        assignment(order_id, staff_id=staff_id, post_date=f"2026-03-02 {hour}:00:00")
        for order_id, staff_id, hour in events
    ]
    warehouse = make_warehouse(spark, assignments=rows)
    assert collect_sorted_rows(queries.order_reassignments(spark, warehouse)) == [
        (5, 6, 1, 7200)
    ]
    assert collect_sorted_rows(
        queries.staff_ranking(spark, warehouse), "staff_id", "orders_handled"
    ) == [(5, 2), (6, 2)]


def test_seasonality_counts_empty_months_and_subtracts_returns(spark):
    sales = [
        ("2026-01-05", 7, 8, "1"),
        ("2026-01-09", 7, -2, "1"),
        ("2026-02-01", 9, -1, "1"),
    ]
    sales += [(f"2026-0{month}-28", 8, 2, "1") for month in (1, 2)]
    assert collect_sorted_rows(
        queries.product_seasonality(
            spark, make_warehouse_with_dated_sales(spark, *sales)
        )
    ) == [
        (7, 1, 6, 2, 1, 1),
        (7, 2, 0, 0, 1, 1),
        (8, 1, 2, 1, 0, 2),
        (8, 2, 2, 1, 0, 2),
    ]


def test_velocity_is_measured_as_of_latest_order_including_returns(spark):
    sales = [
        ("2026-03-01", 7, 60, "1"),
        ("2026-03-02", 7, 2, "1"),
        ("2026-03-31", 7, -5, "1"),
    ]
    velocity_df = queries.product_velocity(
        spark, make_warehouse_with_dated_sales(spark, *sales)
    )
    assert collect_sorted_rows(velocity_df) == [(7, 62, day(1), day(2), 2, 2, 29)]


def test_product_trends_span_all_months_in_dataset(spark):
    sales = [
        ("2026-01-31", 7, 1, "10"),
        ("2026-03-01", 7, 1, "40"),
        ("2026-02-10", 8, 1, "5"),
    ]
    warehouse = make_warehouse_with_dated_sales(
        spark, *sales, ("2026-01-31", 9, 1, "6")
    )
    assert collect_sorted_rows(
        queries.product_growth_trends(spark, warehouse)
    ) == approx_rows(
        [(7, 50, 2, 15, "growing"), (8, 5, 1, 0, "flat"), (9, 6, 1, -3, "declining")]
    )


def test_store_trends_use_weeks_starting_on_monday(spark):
    orders = [("Web", 1, "10"), ("Web", 2, "20"), ("Web", 9, "60"), (None, 1, "-6")]
    rows = [
        assignment(
            order_id, store_name=store, fecha=str(day(order_day)), total_value=value
        )
        for order_id, (store, order_day, value) in enumerate(orders)
    ]
    trends_df = queries.store_growth_trends(
        spark, make_warehouse(spark, assignments=rows)
    )
    assert collect_sorted_rows(trends_df) == approx_rows(
        [(None, -2, 3, None, "growing"), ("Web", 30, 25, 25 / 30, "growing")]
    )


def test_order_value_forecast_skips_empty_weeks_but_preserves_time_gaps(spark):
    orders = [(day(2), "5"), (day(8), "15"), (day(16), "30"), (day(30), None)]
    assert collect_sorted_rows(
        queries.order_value_forecast(spark, make_warehouse_with_orders(spark, *orders))
    ) == [
        (day(23), 1, 40, 10, 2),
        (day(30), 2, 50, 10, 2),
        (date(2026, 4, 6), 3, 60, 10, 2),
        (date(2026, 4, 13), 4, 70, 10, 2),
    ]


def test_peak_hours_break_ties_by_earliest_hour_and_deduplicate_orders_per_staff(spark):
    events = [
        (1, 5, 18),
        (2, 6, 18),
        (3, 6, 10),
        (4, 5, 11),
        (5, 5, 12),
        (1, 5, 12),
        (6, None, 12),
    ]
    rows = [
        assignment(
            order_id,
            staff_id=staff_id,
            staff_name="ana",
            post_date=f"2026-03-02 {hour}:00:00",
        )
        for order_id, staff_id, hour in events
    ]
    peak_hours_df = queries.staff_peak_hours(
        spark, make_warehouse(spark, assignments=rows)
    )
    assert collect_sorted_rows(peak_hours_df) == [
        (5, "Ana", 2, 20, 2 / 3, 1),
        (6, "Ana", 2, 20, 1, 2),
    ]


def test_assignment_delay_uses_first_assignment_at_or_after_order_time(spark):
    events = [
        (1, "11:00:00"),
        (1, "12:00:30"),
        (1, "12:00:10"),
        (2, "12:00:00"),
        (3, "12:01:20"),
    ]
    rows = [
        assignment(order_id, post_date=f"2026-03-02 {time_str}")
        for order_id, time_str in events
    ]
    warehouse = make_warehouse(spark, assignments=[*rows, assignment(4, staff_id=None)])
    assert collect_sorted_rows(queries.assignment_delay_by_store(spark, warehouse)) == [
        ("Web", day(1), 4, 3, 30, 10, 80)
    ]


def test_net_sales_equal_gross_minus_discounts_and_returns_plus_adjustments(spark):
    amounts = [(2, "80"), (1, "50"), (-1, "-30"), (0, "4")]
    sales = [("2026-03-02", 7, quantity, total) for quantity, total in amounts]
    warehouse = make_warehouse_with_dated_sales(
        spark, *sales, subtotals=["100", None, "-40"]
    )
    monthly_df = queries.gross_to_net_by_month(spark, warehouse)
    assert collect_sorted_rows(monthly_df) == [("Web", day(1), 150, 20, 30, 4, 104, 0)]


def test_basket_rules_require_at_least_five_baskets_and_20_percent_confidence(spark):
    baskets = [[7, 10]] * 5 + [[7, 9]] * 4 + [[7]] * 16 + [[8, 11]] * 5 + [[8]] * 21
    sales = [
        (order_id, product_id, "1")
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    assert collect_sorted_rows(
        queries.basket_rules(spark, make_warehouse_with_sales(spark, *sales))
    ) == approx_rows(
        [
            ("10", 7, 5, 5 / 51, 1, 51 / 25),
            ("11", 8, 5, 5 / 51, 1, 51 / 26),
            ("7", 10, 5, 5 / 51, 1 / 5, 51 / 25),
        ]
    )


def test_affinity_groups_are_transitive_and_require_three_baskets_and_5_percent_overlap(
    spark,
):
    baskets = [[1, 2]] * 3 + [[2, 3]] * 3 + [[3, 4]] * 2
    baskets += [[5, 6]] * 3 + [[5]] * 57 + [[7, 8]] * 3 + [[7]] * 58
    sales = [
        (order_id, product_id, "1")
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    assert collect_sorted_rows(
        queries.product_affinity_groups(spark, make_warehouse_with_sales(spark, *sales))
    ) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
        (4, 4, 1, 0),
        (5, 5, 2, 1),
        (6, 5, 2, 1),
        (7, 7, 1, 0),
        (8, 8, 1, 0),
    ]


def test_status_flow_uses_first_and_last_status_and_ignores_negative_durations(spark):
    events = [(1, "new", 10), (1, "held", 20), (1, " done", 12)]
    events += [(2, "new", 15), (2, "done", 14), (3, "new", 10)]
    posts = [
        post(order_id, post_status=status, post_modified=f"2026-03-02 {hour}:00:00")
        for order_id, status, hour in events
    ]
    assert collect_sorted_rows(
        queries.order_status_flow(spark, make_warehouse(spark, posts=posts))
    ) == [
        ("new", "done", 2, 2 / 3, 1, 7200, 7200, 7200),
        ("new", "new", 1, 1 / 3, 0, None, None, None),
    ]
