"""Item-to-item recommendations based on basket co-occurrence, with a best-seller fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import Baskets
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import explode_variants
from tillhouse.storage.scratch import materialize

# Basket count at which a product's co-occurrences and the popularity prior have equal weight.
PRIOR_BASKETS = 20.0
# Subtracted from each pair's co-occurrence count to discount chance pairings.
CHANCE_COOCCURRENCES = 1


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("product_id").orderBy(F.desc("score"), "suggested_id")
    ranked = candidates.select(
        "product_id",
        F.row_number().over(by_score).alias("suggestion_rank"),
        "suggested_id",
        "score",
    )
    return ranked.filter(F.col("suggestion_rank") <= k)


def _build_fallback_candidates(baskets: Baskets, k: int) -> DataFrame:
    """Pair each product with the top `k + 1` best sellers, leaving enough after dropping self-pairs."""
    product_counts = baskets.members.groupBy("item").count()
    best_sellers = product_counts.orderBy(F.desc("count"), "item").limit(k + 1)
    candidate = F.expr("struct(item AS suggested_id, count AS suggested_baskets)")
    candidates = F.inline(best_sellers.agg(F.collect_list(candidate)).scalar())
    return (
        product_counts.toDF("product_id", "baskets")
        .select("*", candidates)
        .filter("suggested_id != product_id")
    )


def recommend_best_sellers(baskets: Baskets, k: int) -> DataFrame:
    """Return the popularity baseline: for each product, the top `k` other products by basket count."""
    return _select_top_k(
        _build_fallback_candidates(baskets, k).withColumnRenamed(
            "suggested_baskets", "score"
        ),
        k,
    )


def get_first_product_pairs(product_lines: DataFrame) -> DataFrame:
    """Return the first two distinct products of each `order_id` as `product_id` and `suggested_id`."""
    first_products = product_lines.groupBy("order_id").agg(
        F.min_by("product_id", "order_item_id").alias("first")
    )
    other_lines = lookup_join(product_lines, first_products, "order_id").filter(
        "product_id != first"
    )
    pairs = other_lines.groupBy("order_id", "first").agg(
        F.min_by("product_id", "order_item_id")
    )
    return pairs.toDF("order_id", "product_id", "suggested_id")


def _count_cooccurrences(product_lines: DataFrame, baskets: Baskets) -> DataFrame:
    """Count `shared` baskets per product pair, where at least one product is among the basket's first two.

    Each item is paired only with those two anchor products, so the cost is linear in the number of lines.
    """
    anchors = get_first_product_pairs(product_lines).toDF("basket", "first", "second")
    members = lookup_join(baskets.members, anchors, "basket", how="inner").filter(
        "item != first"
    )
    pairs = members.withColumn("anchor", F.explode(F.array("first", "second"))).filter(
        "item != anchor"
    )
    directions = explode_variants(
        {"product_id": F.col(source), "suggested_id": F.col(target)}
        for source, target in (("item", "anchor"), ("anchor", "item"))
    )
    return (
        pairs.select(directions)
        .groupBy("product_id", "suggested_id")
        .agg(F.count("*").alias("shared"))
    )


def recommend_products(product_lines: DataFrame, baskets: Baskets, k: int) -> DataFrame:
    """Return the top `k` recommendations per product from order lines and their `baskets`.

    `score` is the fraction of the product's baskets in which the pair co-occurs, smoothed towards the
    candidate's share of all baskets. Products that are new or only bought alone fall back to best sellers.
    """
    product_counts = materialize(baskets.members.groupBy("item").count())
    pair_counts = _count_cooccurrences(product_lines, baskets)
    pair_counts = lookup_join(
        pair_counts, product_counts.toDF("product_id", "baskets"), "product_id"
    )
    pair_counts = lookup_join(
        pair_counts,
        product_counts.toDF("suggested_id", "suggested_baskets"),
        "suggested_id",
    )
    candidates = pair_counts.unionByName(
        _build_fallback_candidates(baskets, k).withColumn("shared", F.lit(0))
    )
    discounted_count = F.greatest(F.col("shared") - CHANCE_COOCCURRENCES, F.lit(0))
    popularity = F.col("suggested_baskets") / max(baskets.count, 1)
    score = (discounted_count + popularity * PRIOR_BASKETS) / (
        F.col("baskets") + PRIOR_BASKETS
    )
    return _select_top_k(
        candidates.groupBy("product_id", "suggested_id").agg(
            F.max(score).alias("score")
        ),
        k,
    )


def build_hit_rate_report(
    test_pairs: DataFrame, model: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return model and baseline hit rates: how often a pair's second product is recommended for its first.

    Pairs whose first product has no model recommendations are excluded.
    """
    pair_keys = ["product_id", "suggested_id"]
    evaluation = (
        test_pairs.groupBy(*pair_keys).count().join(model, "product_id", "left_semi")
    )
    for name, recommendations in (("model", model), ("baseline", baseline)):
        evaluation = evaluation.join(
            recommendations.select(*pair_keys, F.lit(True).alias(name)),
            pair_keys,
            "left",
        )
    return evaluation.agg(
        total("count").alias("cases"),
        safe_divide(total("count", where=F.col("model")), total("count")).alias(
            "model_hit_rate"
        ),
        safe_divide(total("count", where=F.col("baseline")), total("count")).alias(
            "baseline_hit_rate"
        ),
    )
