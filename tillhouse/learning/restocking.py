"""Allocate fixed stock across store-SKUs, each one a product variation in a single store.

The nth unit allocated to a store-SKU sells only if demand is at least n. Greedily allocating by that
probability maximizes expected fulfilled demand and needs just one global ranking of marginal units.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.learning import product_demand
from tillhouse.learning.holdout import decayed_daily_rate
from tillhouse.operators.joins import lookup_join, with_totals
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.series import DateSpan
from tillhouse.storage.scratch import materialize

STORE_SKU_KEYS = ["store_name", "product_id", "variation_id"]
STORE_HALF_LIFE_DAYS = 60
# Line count at which a store-SKU's history and the prior from its store and variation have equal weight.
PRIOR_LINES = 20.0
# Number of equal-sized candidate lots per store-SKU. Lots are single units unless demand is high.
LOTS = 16


def _compute_demand_weights(
    sales: DataFrame, training: DateSpan, days: int
) -> DataFrame:
    """Return each store-SKU's `recent_units` and a `weight` proportional to its expected demand."""
    is_recent = F.col("order_date") > training.last - timedelta(days)
    counts = sales.groupBy(*STORE_SKU_KEYS).agg(
        F.count("*").alias("lines"),
        total("quantity", where=is_recent).alias("recent_units"),
    )
    store_skus = with_totals(
        counts,
        "lines",
        {
            "of_store": STORE_SKU_KEYS[:1],
            "of_product": ["product_id"],
            "of_variation": STORE_SKU_KEYS[1:],
            "of_all": [],
        },
    )
    rate = decayed_daily_rate(F.lit(1), training, STORE_HALF_LIFE_DAYS).alias(
        "store_rate"
    )
    store_skus = lookup_join(
        store_skus, sales.groupBy("store_name").agg(rate), "store_name"
    )
    store_skus = lookup_join(
        store_skus, product_demand.fit(sales, training, days), "product_id"
    )
    expected_lines = F.col("of_variation") * (F.col("of_store") / F.col("of_all"))
    store_affinity = (F.col("lines") + PRIOR_LINES) / (expected_lines + PRIOR_LINES)
    weight = (
        F.expr("daily_units * season * of_variation / of_product * store_rate")
        * store_affinity
    )
    return materialize(
        store_skus.select(
            *STORE_SKU_KEYS,
            "recent_units",
            weight.cast("decimal(38,15)").alias("weight"),
        )
    )


def _demand_z_score(units: Column, mean: Column) -> Column:
    """Approximate P(demand >= `units`) for Poisson demand as a z-score (Wilson and Hilferty, 1931)."""
    return 3 * F.sqrt(units) * (F.cbrt(mean / units) - 1 + 1 / (9 * units))


def build_restock_plan(sales: DataFrame, training: DateSpan, days: int) -> DataFrame:
    """Allocate `planned_units` per store-SKU, summing exactly to the units sold in the last `days` days."""
    store_skus = _compute_demand_weights(sales, training, days)
    stock, total_weight = store_skus.agg(total("recent_units"), total("weight")).first()
    mean_demand = F.col("weight").cast("double") * (stock / float(total_weight or 1))
    lot_index, lot_size = F.col("lot"), F.col("size")
    lots = store_skus.withColumn("size", F.ceil((1.5 * mean_demand + 1) / LOTS))
    lots = lots.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))))
    lots = lots.withColumn(
        "odds", _demand_z_score(lot_index * lot_size + (lot_size + 1) / 2, mean_demand)
    )
    ranked = running_totals(
        lots, [F.desc("odds"), *STORE_SKU_KEYS, "lot"], size=lot_size
    )
    allocated_units = F.least(
        lot_size, F.greatest(stock - (F.col("running_size") - lot_size), F.lit(0))
    )
    return ranked.groupBy(*STORE_SKU_KEYS, "recent_units").agg(
        F.sum(allocated_units).alias("planned_units")
    )


def sum_planned_units_by_store(plan: DataFrame) -> DataFrame:
    """Return the total units allocated to each store."""
    return plan.groupBy("store_name").agg(F.sum("planned_units").alias("planned_units"))


def evaluate(plan: DataFrame, held_out_sales: DataFrame) -> DataFrame:
    """Join the plan to each store-SKU's actual sales in the holdout period."""
    actual = held_out_sales.groupBy(*STORE_SKU_KEYS).agg(
        F.sum("quantity").alias("actual_units")
    )
    evaluation = lookup_join(plan, actual, *STORE_SKU_KEYS).fillna(0, "actual_units")
    return evaluation.select(
        *STORE_SKU_KEYS, "recent_units", "actual_units", "planned_units"
    )


def build_service_level_report(evaluation: DataFrame) -> DataFrame:
    """Return the units of demand fulfilled by the plan and by a baseline that repeats recent sales."""
    return evaluation.agg(
        total("actual_units").alias("actual_units"),
        total(F.least("planned_units", "actual_units")).alias("model_served"),
        total(F.least("recent_units", "actual_units")).alias("baseline_served"),
    )
