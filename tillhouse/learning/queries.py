"""Queries that fit each model on the history in `data`, save it, and evaluate it on a holdout period.

Under `output_dir`, the model is written to `models/<query>`, and holdout metrics for the model and a
simple baseline are written to `audit/<query>`. Predictions use the saved model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.baskets import Baskets
from tillhouse.learning import (
    product_demand,
    recommendations,
    restocking,
    season_clusters,
    store_sales,
    time_slots,
)
from tillhouse.learning.holdout import Holdout, build_error_report
from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.operators.series import DateSpan
from tillhouse.storage.lake import AUDIT, MODELS, Lake
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)


def _write_and_log_metrics(lake: Lake, name: str, metrics: DataFrame) -> None:
    for row in lake.write(AUDIT, name, metrics).collect():
        log.info("%s on held-out dates: %s", name, row.asDict())


def store_sales_model(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    days: int = 28,
) -> DataFrame:
    """Return predicted and actual daily orders and revenue per store for the last `days` days."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    orders = materialize(
        warehouse.dim_order.select("store_name", "order_date", "total_value")
    )
    holdout = Holdout(DateSpan.of(orders), days)
    model = store_sales.fit(holdout.training_rows(orders), holdout.training, days)
    evaluation = store_sales.evaluate(
        lake.write(MODELS, "store_sales_model", model), orders, holdout
    )
    _write_and_log_metrics(
        lake, "store_sales_model", build_error_report(evaluation, "orders", "revenue")
    )
    metric_columns = [
        "actual_orders",
        "actual_revenue",
        "predicted_orders",
        "predicted_revenue",
    ]
    return cast_decimals_to_double(
        evaluation.select("store_name", "order_date", *metric_columns)
    )


def time_slot_demand_model(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    days: int = 28,
) -> DataFrame:
    """Return predicted and actual chain-wide hourly orders for the last `days` days."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    hourly_counts = materialize(time_slots.count_orders_by_hour(warehouse.dim_order))
    holdout = Holdout(DateSpan.of(hourly_counts), days)
    model = time_slots.fit(holdout.training_rows(hourly_counts), holdout.training, days)
    evaluation = time_slots.evaluate(
        lake.write(MODELS, "time_slot_demand_model", model), hourly_counts, holdout
    )
    _write_and_log_metrics(
        lake, "time_slot_demand_model", build_error_report(evaluation, "orders")
    )
    return evaluation.select("time_id", "actual_orders", "predicted_orders")


def product_demand_model(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    days: int = 28,
) -> DataFrame:
    """Return predicted and actual units per product over the last `days` days."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    sold_lines = warehouse.dated_product_lines("quantity").filter("quantity > 0")
    sales = materialize(sold_lines.select("product_id", "order_date", "quantity"))
    holdout = Holdout(warehouse.order_span, days)
    model = product_demand.fit(holdout.training_rows(sales), holdout.training, days)
    evaluation = product_demand.evaluate(
        lake.write(MODELS, "product_demand_model", model), sales, holdout
    )
    _write_and_log_metrics(
        lake, "product_demand_model", build_error_report(evaluation, "units")
    )
    return evaluation.select(
        "product_id", "training_units", "actual_units", "predicted_units"
    )


def store_restock_plan(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    days: int = 28,
) -> DataFrame:
    """Allocate fixed stock across stores and variations, and compare with sales in the last `days` days."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    lines = warehouse.dated_product_lines("variation_id", "quantity")
    sold_lines = lines.filter("quantity > 0 AND store_name IS NOT NULL")
    sales = materialize(
        sold_lines.select(*restocking.STORE_SKU_KEYS, "order_date", "quantity")
    )
    holdout = Holdout(warehouse.order_span, days)
    plan = restocking.build_restock_plan(
        holdout.training_rows(sales), holdout.training, days
    )
    saved_plan = lake.write(MODELS, "store_restock_plan", plan)
    lake.save(
        MODELS,
        "store_restock_totals",
        restocking.sum_planned_units_by_store(saved_plan),
    )
    evaluation = restocking.evaluate(saved_plan, holdout.held_out_rows(sales))
    _write_and_log_metrics(
        lake, "store_restock_plan", restocking.build_service_level_report(evaluation)
    )
    return evaluation


def product_season_clusters(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    clusters: int = 4,
) -> DataFrame:
    """Cluster products by monthly sales profile for seasonal assortment planning."""
    profiles = season_clusters.build_seasonal_profiles(
        Warehouse.open(spark, data).dated_product_lines("quantity")
    )
    clustered = season_clusters.assign_clusters(profiles, clusters)
    centroids = Lake.for_output(spark, output_dir).write(
        MODELS, "product_season_clusters", season_clusters.compute_centroids(clustered)
    )
    with_distances = season_clusters.with_centroid_distance(clustered, centroids)
    return with_distances.select(
        "product_id", "units", "peak_month", "cluster_id", "centre_distance"
    )


def basket_recommendations(
    spark: SparkSession,
    data: WarehouseSource,
    output_dir: str | None = None,
    days: int = 90,
    size: int = 5,
) -> DataFrame:
    """Return `size` recommendations per product, holding out the last `days` days from training."""
    warehouse = Warehouse.open(spark, data)
    lake = Lake.for_output(spark, output_dir)
    lines = materialize(
        warehouse.dated_product_lines().select(
            "order_id", "order_item_id", "product_id", "order_date"
        )
    )
    holdout = Holdout(warehouse.order_span, days)
    training = holdout.training_rows(lines)
    baskets = Baskets(training)
    model = lake.write(
        MODELS,
        "basket_recommendations",
        recommendations.recommend_products(training, baskets, size),
    )
    test_pairs = recommendations.get_first_product_pairs(holdout.held_out_rows(lines))
    hit_rates = recommendations.build_hit_rate_report(
        test_pairs, model, recommendations.recommend_best_sellers(baskets, size)
    )
    _write_and_log_metrics(lake, "basket_recommendations", hit_rates)
    return model
