"""Test that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import run_sql
from tests.shop import make_warehouse
from tillhouse.analytics import queries, sketches
from tillhouse.quality.queries import approx_bronze_profile
from tillhouse.specs import build_specification_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_tolerance_per_month_year_and_overall(spark, data_dir):
    exact = run_sql(
        f"""
        SELECT product_id, grain, date_trunc(nullif(grain, 'all'), order_date)::DATE,
            count(*), count(DISTINCT order_id)
        FROM (
            SELECT *, unnest(['month', 'year', 'all']) AS grain FROM ({build_specification_sql("dated_product_lines")})
        )
        GROUP BY ALL
        """,
        data_dir,
    )
    expected = {row[:3]: row[3:] for row in zip(*exact.to_pydict().values())}
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_product_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    for key, (line_count, order_count) in expected.items():
        assert estimates[key] == (
            line_count,
            pytest.approx(order_count, rel=0.05, abs=2),
        )


def test_reach_sketch_has_bounded_size_and_merges_without_double_counting(spark):
    lines = spark.range(600_000).selectExpr(
        "1L AS product_id",
        "id % 200000 AS order_id",
        "make_date(2026, id div 200000 + 1, 1) AS order_date",
    )
    monthly_sketches = sketches.build_reach_sketches(lines)
    assert max(len(row.orders) for row in monthly_sketches.collect()) < 9000
    for row in sketches.estimate_reach_by_period(monthly_sketches).collect():
        assert row.order_estimate == pytest.approx(200_000, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    all_orders = run_sql(build_specification_sql("dim_order"), data_dir).to_pylist()
    orders = [row for row in all_orders if row["total_value"] is not None]
    groups = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(groups) == len({row["store_name"] for row in orders}) + 1
    for group in groups:
        group_orders = [
            row
            for row in orders
            if group.grain == "all" or row["store_name"] == group.store_name
        ]
        values = np.array([row["total_value"] for row in group_orders])
        assert group.order_count == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert group[name] in values
            assert (
                (values < group[name]).mean() - 0.005
                <= probability
                <= (values <= group[name]).mean() + 0.005
            )


def test_heavy_hitter_variants_match_exact_counts_within_tolerance(spark, data_dir):
    keys_sql = ", ".join(sketches.VARIANT_KEYS)
    lines_sql = build_specification_sql("product_lines")
    exact = run_sql(
        f"SELECT {keys_sql}, count(*) FROM ({lines_sql}) GROUP BY ALL", data_dir
    )
    expected = {row[:3]: row[3] for row in zip(*exact.to_pydict().values())}
    total_lines = sum(expected.values())
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_heavy_variants(spark, data_dir).collect()
    }
    assert {
        variant for variant, count in expected.items() if count >= 0.002 * total_lines
    } <= estimates.keys()
    for variant, metrics in estimates.items():
        assert expected[variant] >= 0.001 * total_lines
        assert metrics == (
            pytest.approx(expected[variant], abs=0.001 * total_lines),
            total_lines,
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2"
        " WHEN id % 1500 = 5 THEN -3 ELSE id END"
    )
    lines = spark.range(300_000).selectExpr(
        f"{product_id_expr} AS product_id",
        "string(NULL) AS order_item_color",
        "'' AS order_item_size",
    )
    assert sorted(sketches.find_heavy_hitter_variants(lines, 0.0015).collect()) == [
        (-2, None, "", pytest.approx(600, abs=300), 300_000),
        (-1, None, "", pytest.approx(100_000, abs=300), 300_000),
    ]


def test_bronze_profile_covers_every_exported_column(spark, data_dir):
    profile = approx_bronze_profile(spark, data_dir).collect()
    assert len(profile) == 41
    for row in profile:
        column = pq.read_table(
            f"{data_dir}/{row.table_name}.parquet", columns=[row.column_name]
        )[0]
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        distinct_count = pc.count_distinct(column).as_py()
        assert row.distinct_estimate == pytest.approx(
            distinct_count, rel=0.06, abs=min(distinct_count, 2)
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_product_reach,
        queries.approx_order_value_quantiles,
        queries.approx_heavy_variants,
    ],
)
def test_empty_input_returns_no_estimates(spark, query):
    assert query(spark, make_warehouse(spark)).collect() == []
