"""Approximate aggregations that use bounded-size sketches where exact results would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import month_start, explode_periods

# A HyperLogLog sketch with 2^13 registers takes at most 8 kB and has a relative error of about 1.2%.
REACH_SKETCH_BITS = 13
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
VARIANT_KEYS = ["product_id", "order_item_color", "order_item_size"]
# A frequent-items sketch of this size has a count error below 0.03% of all lines.
MAX_TRACKED_VARIANTS = 10_000
# Two-stage aggregation: per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64


def build_reach_sketches(dated_product_lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of order IDs per product and month."""
    return dated_product_lines.groupBy("product_id", month_start()).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("order_id", REACH_SKETCH_BITS).alias("orders"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct order count per month, per year and overall by merging sketches."""
    periods = sketches.select(
        "*", explode_periods("month_start", "month", "year", "all")
    )
    return periods.groupBy("product_id", "grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of order value per store and overall; each estimate is an observed value."""
    order_values = orders.select(
        "store_name", F.col("total_value").cast("double").alias("value")
    )
    store_rollup = (
        order_values.filter("value IS NOT NULL")
        .rollup("store_name")
        .agg(
            F.when(F.grouping("store_name") == 1, "all")
            .otherwise("store")
            .alias("grain"),
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    quantile_cols = [
        F.get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return store_rollup.select("grain", "store_name", "order_count", *quantile_cols)


def find_heavy_hitter_variants(product_lines: DataFrame, min_share: float) -> DataFrame:
    """Find the (product, colour, size) variants whose estimated share of lines is at least `min_share`."""
    if min_share * MAX_TRACKED_VARIANTS < 10:
        raise ValueError(
            f"a share below {10 / MAX_TRACKED_VARIANTS} is lost in the sketch's error"
        )
    variants = product_lines.select(
        F.to_json(F.struct(*VARIANT_KEYS)).alias("variant"),
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = variants.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(variant, {MAX_TRACKED_VARIANTS}) AS sketch"),
        F.count("*").alias("lines"),
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VARIANTS}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_VARIANTS}))", "total_lines"
    )
    return (
        estimates.filter(F.col("count") >= F.col("total_lines") * min_share)
        .withColumn(
            "variant", F.from_json("item", product_lines.select(*VARIANT_KEYS).schema)
        )
        .select("variant.*", F.col("count").alias("line_estimate"), "total_lines")
    )
