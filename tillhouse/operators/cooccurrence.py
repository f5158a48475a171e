"""Exact item co-occurrence counts for baskets of any size.

Baskets are never capped or sampled, and no large basket is collected into one task. Combinations that
provably cannot reach the minimum support are pruned, and the rest are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import Scratch, materialize

ITEMS_PER_TILE = 128
# Maximum number of baskets per item to probe instead of expanding. Results are exact for any value.
MAX_PROBES = 4


def basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct, non-null (`basket`, `item`) pairs."""
    return materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )


def _generate_tiled_pairs(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Generate each pair `item_a` < `item_b` once per group; a null `size` marks a small group.

    Each group is hashed into buckets of about `ITEMS_PER_TILE` items, and each pair of buckets forms
    one tile. This bounds the array sizes and work per tile regardless of group size.
    """
    num_buckets = F.coalesce(F.ceil(F.col("size") / ITEMS_PER_TILE), F.lit(1))
    replicated = members.withColumn(
        "own", F.pmod(F.xxhash64("item"), num_buckets)
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    tile_keys = [*group_keys, "across", "down"]
    tiles = (
        replicated.withColumns(
            {"across": F.least("own", "partner"), "down": F.greatest("own", "partner")}
        )
        # Each tile explodes into far more rows than it reads, so these partitions must not be coalesced.
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(item) FILTER (WHERE own = across) AS ones"),
            F.expr("collect_list(item) FILTER (WHERE own = down) AS others"),
        )
    )
    return (
        tiles.withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter("across < down OR one < other")
        .selectExpr(
            *group_keys, "least(one, other) AS item_a", "greatest(one, other) AS item_b"
        )
    )


def _item_statistics(members: DataFrame, min_count: int) -> DataFrame:
    """Return items in at least `min_count` `baskets`, each with a sorted array of its `skipped` baskets."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    largest_baskets = (
        members.filter("size IS NOT NULL")
        .withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") <= min(min_count - 1, MAX_PROBES))
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(F.struct("size", "basket"))).alias("skipped"))
    )
    counts = members.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_count).join(
        largest_baskets, "item", "left"
    )


def _add_skipped_baskets(
    candidates: DataFrame, members: DataFrame, num_probes: int
) -> DataFrame:
    """Complete each pair's count by probing the baskets that were skipped during pair generation.

    These are all in the `skipped` array of whichever item has the smallest skipped basket.
    """
    use_skipped_a = "skipped_b IS NULL OR skipped_a[0] <= skipped_b[0]"
    large_basket_items = members.filter("size IS NOT NULL").selectExpr(
        "basket", "item", "1 AS present"
    )
    for probe_index in range(num_probes):
        probe_keys = {
            "basket": F.expr(
                f"get(IF({use_skipped_a}, skipped_a, skipped_b), {probe_index}).basket"
            ),
            "item": F.expr(f"IF({use_skipped_a}, item_b, item_a)"),
        }
        candidates = (
            lookup_join(
                candidates.withColumns(probe_keys), large_basket_items, "basket", "item"
            )
            .withColumn("pair_baskets", F.expr("pair_baskets + coalesce(present, 0)"))
            .drop("present")
        )
    return candidates


def _generate_pairs_within_ratio(members: DataFrame, max_ratio: int) -> DataFrame:
    """Generate each basket's item pairs whose `baskets` counts are within a factor of `max_ratio`."""
    pairs = _generate_tiled_pairs(
        members.withColumn("item", F.struct("item", "baskets")), ["basket"]
    )
    count_cols = "item_a.baskets", "item_b.baskets"
    within_ratio = pairs.filter(
        F.greatest(*count_cols) <= F.least(*count_cols) * max_ratio
    )
    return within_ratio.selectExpr("item_a.item AS item_a", "item_b.item AS item_b")


def frequent_pairs(
    members: DataFrame, min_count: int, max_ratio: int | None = None
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_count` (2 or more) of the baskets in `members`.

    Returns `item_a` < `item_b`, `pair_baskets`, `baskets_a` and `baskets_b`. If `max_ratio` is set,
    pairs whose items' basket counts differ by more than that factor are pruned before counting.

    Uses prefix filtering (Chaudhuri et al., 2006): the smallest basket containing a frequent pair
    cannot be among either item's `min_count - 1` largest baskets. Each item is therefore excluded
    from its largest multi-tile baskets, which would generate nearly all combinations, and those
    baskets are probed only for candidates found elsewhere.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(
        members, materialize(sizes.filter(F.col("size") > ITEMS_PER_TILE)), "basket"
    )
    item_stats = materialize(_item_statistics(with_sizes, min_count))
    pruned = lookup_join(with_sizes, item_stats, "item", how="inner").filter(
        "size IS NULL OR NOT array_contains(skipped.basket, basket)"
    )
    pairs = (
        _generate_pairs_within_ratio(pruned, max_ratio)
        if max_ratio
        else _generate_tiled_pairs(pruned, ["basket"])
    )
    candidates = pairs.groupBy("item_a", "item_b").agg(
        F.count("*").alias("pair_baskets")
    )
    for side in "ab":
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        candidates = lookup_join(candidates, side_stats, f"item_{side}")
    return (
        _add_skipped_baskets(candidates, with_sizes, min(min_count - 1, MAX_PROBES))
        .filter(F.col("pair_baskets") >= min_count)
        .select("item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b")
    )


def _extend_itemsets(
    occurrences: DataFrame, itemsets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Extend the frequent `itemsets` by one item and materialize the candidates' occurrences."""
    group_keys = ["basket", "prefix"]
    pruned = scratch.materialize(
        occurrences.join(itemsets, ["prefix", "item"], "left_semi")
    )
    sizes = (
        pruned.groupBy(*group_keys).agg(F.count("*").alias("size")).filter("size > 1")
    )
    pairs = _generate_tiled_pairs(
        lookup_join(pruned, sizes, *group_keys, how="inner"), group_keys
    )
    next_prefix = F.array_append("prefix", F.col("item_a")).alias("prefix")
    candidates = scratch.materialize(
        pairs.select("basket", next_prefix, F.col("item_b").alias("item"))
    )
    scratch.release(pruned)
    return candidates


def frequent_itemsets(members: DataFrame, min_count: int) -> DataFrame:
    """Find all itemsets, including singletons, in at least `min_count` `baskets`, as sorted `items` arrays.

    Uses Apriori (Agrawal and Srikant, 1994), adding one item per pass: within a basket, two frequent
    itemsets that differ only in their last item form a candidate. Each pass is a join and an
    aggregation that can spill to disk. By contrast, Spark's FP-growth keeps one tree per task in
    memory and overflows the stack on a basket with a few hundred frequent items.
    """
    empty_prefix = F.array_repeat("item", 0)
    occurrences = members.select("basket", empty_prefix.alias("prefix"), "item")
    levels = []
    with Scratch(members.sparkSession) as scratch:
        while True:
            counts = occurrences.groupBy("prefix", "item").agg(
                F.count("*").alias("baskets")
            )
            itemsets = materialize(counts.filter(F.col("baskets") >= min_count))
            levels.append(
                itemsets.select(
                    F.array_append("prefix", F.col("item")).alias("items"), "baskets"
                )
            )
            if itemsets.groupBy("prefix").count().filter("count > 1").isEmpty():
                return union_all(levels)
            previous_occurrences, occurrences = occurrences, _extend_itemsets(
                occurrences, itemsets, scratch
            )
            if len(levels) > 1:
                scratch.release(previous_occurrences)
