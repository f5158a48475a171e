"""Tests that compare the models with simple, independently computed baselines on held-out dates."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.shop import assignment, item, meta, collect_sorted_rows, make_warehouse
from tillhouse.analytics.baskets import Baskets
from tillhouse.learning import product_demand, queries, recommendations, season_clusters
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.control import create_small_table
from tillhouse.operators.series import DateSpan
from tillhouse.specs import build_specification_sql
from tillhouse.storage.lake import AUDIT, MODELS, Lake

FORECAST_MODELS = [
    queries.store_sales_model,
    queries.time_slot_demand_model,
    queries.product_demand_model,
    queries.store_restock_plan,
]
ALL_MODELS = [
    *FORECAST_MODELS,
    queries.product_season_clusters,
    queries.basket_recommendations,
]


@pytest.fixture(scope="module")
def orders(sample_dir):
    return run_sql(build_specification_sql("dim_order"), sample_dir).to_pandas()


@pytest.fixture(scope="module")
def lines(sample_dir):
    return run_sql(
        build_specification_sql("dated_product_lines"), sample_dir
    ).to_pandas()


def last_training_day(orders, holdout_days):
    return orders.order_date.max() - timedelta(holdout_days)


def squared_error(predicted, actual):
    return float(((predicted - actual) ** 2).sum())


def test_store_forecasts_beat_seasonal_naive_baseline(
    spark, sample_dir, orders, tmp_path
):
    result = queries.store_sales_model(spark, sample_dir, tmp_path).toPandas()
    cutoff = last_training_day(orders, 28)
    assert len(result) == 28 * orders[orders.order_date <= cutoff].store_name.nunique()
    daily_totals = orders.groupby(["store_name", "order_date"]).total_value.agg(
        ["size", "sum"]
    )

    def get_daily_totals(days):
        return (
            daily_totals.reindex(list(zip(result.store_name, days)), fill_value=0)
            .to_numpy()
            .T
        )

    counts, revenue = get_daily_totals(result.order_date)
    baseline_counts, baseline_revenue = get_daily_totals(
        cutoff - timedelta((cutoff - day).days % 7) for day in result.order_date
    )
    assert list(result.actual_orders) == list(counts)
    assert list(result.actual_revenue) == pytest.approx(revenue)
    model_error = squared_error(result.predicted_orders, counts)
    baseline_error = squared_error(baseline_counts, counts)
    assert model_error <= 0.9 * min(baseline_error, squared_error(0, counts))
    assert (
        abs(result.predicted_revenue - revenue).sum()
        <= abs(baseline_revenue - revenue).sum()
    )
    report = (
        Lake(spark, tmp_path)
        .read(AUDIT, "store_sales_model")
        .where("figure = 'orders'")
        .first()
    )
    assert (report.model_squared_error, report.baseline_squared_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_hourly_forecasts_beat_mean_baseline(spark, sample_dir, orders):
    result = queries.time_slot_demand_model(spark, sample_dir).toPandas()
    cutoff = last_training_day(orders, 28)
    actual = orders[orders.order_date > cutoff].time_id.value_counts()
    assert result.time_id.nunique() == len(result) == 672
    assert list(result.actual_orders) == list(
        actual.reindex(result.time_id, fill_value=0)
    )
    mean_hourly_orders = (
        (len(orders) - actual.sum())
        / 24
        / ((cutoff - orders.order_date.min()).days + 1)
    )
    model_error = squared_error(result.predicted_orders, result.actual_orders)
    assert model_error <= 0.9 * squared_error(mean_hourly_orders, result.actual_orders)


def test_product_forecasts_beat_mean_baseline(spark, sample_dir, orders, lines):
    result = (
        queries.product_demand_model(spark, sample_dir)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    cutoff = last_training_day(orders, 28)
    sales = lines[lines.quantity > 0]
    training_units = (
        sales[sales.order_date <= cutoff].groupby("product_id").quantity.sum()
    )
    actual = sales[sales.order_date > cutoff].groupby("product_id").quantity.sum()
    assert result.training_units.to_dict() == training_units.to_dict()
    assert list(result.actual_units) == list(actual.reindex(result.index, fill_value=0))
    baseline_units = (
        training_units.mean() * 28 / ((cutoff - orders.order_date.min()).days + 1)
    )
    model_error = squared_error(result.predicted_units, result.actual_units)
    assert model_error <= 0.7 * squared_error(baseline_units, result.actual_units)


def test_product_forecast_tracks_recurring_bulk_orders_and_is_robust_to_outliers(spark):
    span = DateSpan(date(2026, 1, 1), date(2026, 4, 10))
    days = [span.first + timedelta(offset) for offset in range(span.days)]
    rows = [
        *((1, day, 50) for day in days),
        *((2, day, 1) for day in days),
        (2, days[-1], 5000),
    ]
    sales_df = create_small_table(
        spark, rows, "product_id bigint, order_date date, quantity bigint"
    )
    forecast_df = product_demand.predict(product_demand.fit(sales_df, span, 28), 28)
    assert dict(collect_sorted_rows(forecast_df, "product_id", "predicted_units")) == {
        1: pytest.approx(28 * 50, rel=0.01),
        2: pytest.approx(28, rel=0.15),
    }


def test_restock_plan_reallocates_recent_units_and_improves_fill_rate(
    spark, sample_dir, orders, lines
):
    plan = queries.store_restock_plan(spark, sample_dir).toPandas()
    cutoff = last_training_day(orders, 28)
    sales = lines[(lines.quantity > 0) & lines.store_name.notna()]
    key_columns = ["store_name", "product_id", "variation_id"]
    training_sales = sales[sales.order_date <= cutoff]
    store_skus = training_sales[key_columns].drop_duplicates()
    recent_units = training_sales[
        training_sales.order_date > cutoff - timedelta(28)
    ].quantity.sum()
    assert len(plan) == len(store_skus) and plan.planned_units.min() >= 0
    assert plan.planned_units.sum() == plan.recent_units.sum() == recent_units
    assert (
        plan.actual_units.sum()
        == sales[sales.order_date > cutoff].merge(store_skus).quantity.sum()
    )
    fulfilled = (
        plan[["planned_units", "recent_units"]]
        .clip(upper=plan.actual_units, axis=0)
        .sum()
    )
    assert fulfilled.planned_units >= 1.1 * fulfilled.recent_units


def test_season_clusters_are_compact_and_converged(spark, sample_dir, lines, tmp_path):
    result = (
        queries.product_season_clusters(spark, sample_dir, tmp_path)
        .toPandas()
        .sort_values("product_id")
    )
    sales = lines[lines.quantity > 0].assign(
        month=lambda df: [day.month for day in df.order_date]
    )
    monthly_units = sales.pivot_table(
        "quantity", "product_id", "month", "sum", fill_value=0
    )
    monthly_units = monthly_units[monthly_units.sum(axis=1) >= 12]
    assert list(zip(result.product_id, result.peak_month)) == list(
        monthly_units.idxmax(axis=1).items()
    )
    profiles = monthly_units.div(monthly_units.sum(axis=1), axis=0).to_numpy()
    labels = result.cluster_id.to_numpy()
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(result.centre_distance) == pytest.approx(
        distances[range(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (result.centre_distance**2).sum() <= 0.9 * squared_error(
        profiles.mean(axis=0), profiles
    )
    model_rows = collect_sorted_rows(
        Lake(spark, tmp_path).read(MODELS, "product_season_clusters")
    )
    assert np.array([profile for *_, profile in model_rows]) == pytest.approx(centroids)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, distinct):
    peak_months = [0] * 200 + list(range(distinct))
    rows = [
        (product_id, [float(month == peak) for month in range(12)])
        for product_id, peak in enumerate(peak_months)
    ]
    profiles_df = create_small_table(
        spark, rows, "product_id int, profile array<double>"
    )
    clustered_df = season_clusters.assign_clusters(profiles_df, 4)
    assert collect_sorted_rows(clustered_df.select("cluster_id").distinct()) == [
        (cluster_id,) for cluster_id in range(distinct)
    ]


def test_recommendations_beat_popularity_baseline(
    spark, sample_dir, orders, lines, tmp_path
):
    recommendations_df = queries.basket_recommendations(spark, sample_dir, tmp_path)
    result = recommendations_df.toPandas().sort_values("suggestion_rank")
    is_training = lines.order_date <= last_training_day(orders, 90)
    order_counts = Counter(
        lines[is_training].drop_duplicates(["order_id", "product_id"]).product_id
    )
    suggested_ids = result.groupby("product_id").suggested_id.agg(list)
    assert set(suggested_ids.index) == set(order_counts) >= set(result.suggested_id)
    assert all(
        len(set(ids) - {product_id}) == len(ids) == 5
        for product_id, ids in suggested_ids.items()
    )
    assert result.groupby("product_id").score.is_monotonic_decreasing.all()

    baskets = (
        lines[~is_training]
        .sort_values("order_item_id")
        .groupby("order_id")
        .product_id.unique()
    )
    holdout_pairs = [
        basket[:2]
        for basket in baskets
        if len(basket) > 1 and basket[0] in order_counts
    ]
    best_sellers = sorted(
        order_counts, key=lambda product_id: (-order_counts[product_id], product_id)
    )[:6]
    model_hits = sum(second in suggested_ids[first] for first, second in holdout_pairs)
    baseline_hits = sum(
        second in [p for p in best_sellers if p != first][:5]
        for first, second in holdout_pairs
    )
    assert model_hits >= 1.1 * baseline_hits
    report_df = Lake(spark, tmp_path).read(AUDIT, "basket_recommendations")
    assert collect_sorted_rows(report_df) == [
        (
            len(holdout_pairs),
            model_hits / len(holdout_pairs),
            baseline_hits / len(holdout_pairs),
        )
    ]


def test_recommendations_scale_to_large_identical_baskets_without_size_cap(spark):
    lines_df = spark.range(100_000).selectExpr(
        "id AS order_item_id", "id div 50000 AS order_id", "id % 50000 AS product_id"
    )
    assert (
        recommendations.recommend_products(lines_df, Baskets(lines_df), 5).count()
        == 5 * 50_000
    )


@pytest.mark.parametrize("query", [*FORECAST_MODELS, queries.basket_recommendations])
def test_predictions_ignore_held_out_orders_and_partitioning(
    spark, sample_dir, configure, query
):
    def collect_predictions(warehouse):
        result = query(spark, warehouse)
        return collect_sorted_rows(
            result, *(name for name in result.columns if not name.startswith("actual"))
        )

    full_warehouse = Warehouse.open(spark, sample_dir)
    filtered_warehouse = Warehouse.open(spark, sample_dir)
    age_days = F.datediff(F.lit(full_warehouse.order_span.last), "order_date")
    filtered_warehouse["dim_order"] = full_warehouse.dim_order.where(
        ~age_days.between(1, 27)
    ).repartition(5)
    assert filtered_warehouse.dim_order.count() < full_warehouse.dim_order.count()
    expected = collect_predictions(full_warehouse)
    assert expected and all(0 <= row[-1] < float("inf") for row in expected)
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_predictions(filtered_warehouse) == expected


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir, configure):
    expected = collect_sorted_rows(queries.product_season_clusters(spark, sample_dir))
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(queries.product_season_clusters(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("query", ALL_MODELS)
def test_models_return_no_predictions_without_training_data(spark, query):
    metadata_rows = [meta(1, "_product_id", "7"), meta(1, "_qty", "1")]
    warehouse = make_warehouse(
        spark, [item(1, 1)], metadata_rows, [assignment(1, fecha=str(date(2026, 3, 2)))]
    )
    assert query(spark, warehouse).collect() == []
