"""Test the distributed operators against brute-force reference results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.shop import collect_sorted_rows
from tillhouse.operators import control, joins, sieve
from tillhouse.operators.components import connected_components
from tillhouse.operators.control import create_small_table
from tillhouse.operators.cooccurrence import (
    basket_items,
    frequent_pairs,
    frequent_itemsets,
)
from tillhouse.operators.joins import lookup_join, skew_lookup_join, with_totals
from tillhouse.operators.ranking import describe_integers, with_global_rank
from tillhouse.operators.rows import first_per_key
from tillhouse.operators.series import DateSpan, fit_linear_trends


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    dirty_rows = [(None, 1), (None, 2), (0, None), *rows[:5]]
    return basket_items(
        create_small_table(spark, rows + dirty_rows, "basket bigint, item bigint"),
        "basket",
        "item",
    )


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1, 5, "late"), (1, 2, None), (None, 9, "b"), (None, 3, "a")]
    deduplicated = first_per_key(
        create_small_table(spark, rows, "key int, row_no int, value string"), ["key"]
    )
    assert collect_sorted_rows(deduplicated) == [(None, 3, "a"), (1, 2, None)]


def test_lookup_join_on_unmaterialized_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    ids = spark.range(0, 90_000, numPartitions=8)
    facts = ids.selectExpr("IF(id % 3 = 0, 0, id) AS key", "hash(id) AS noise")
    dimension = (
        spark.range(90_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("weight"))
    )
    aggregated = (
        lookup_join(facts, dimension, "key")
        .groupBy("weight")
        .agg(F.count("*"), F.max("noise"))
    )
    assert [row[:2] for row in aggregated.collect()] == [(1, 90_000)]
    assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("how", "switch"), [("inner", "enabled"), ("left", "skewJoin.enabled")]
)
def test_lookup_join_salts_hot_keys_when_aqe_skew_join_is_disabled(
    spark, configure, how, switch
):
    ids = spark.range(0, 9000, numPartitions=32)
    facts = ids.selectExpr("IF(id % 3 = 0, NULL, id) AS key", "id % 3 AS part", "id")
    lookup = facts.filter("id < 6000").groupBy("key", "part").count()
    expected = collect_sorted_rows(lookup_join(facts, lookup, "key", "part", how=how))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            f"spark.sql.adaptive.{switch}": "false",
        }
    )
    joined = lookup_join(facts, lookup, "key", "part", how=how)
    assert collect_sorted_rows(joined) == expected
    assert (
        max(
            row_count
            for _, row_count in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )
    assert lookup_join(facts.filter("id < 0"), lookup, "key", "part", how=how).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_lookup_join_distributes_hot_keys_without_aqe(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    facts = spark.range(0, 9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id"
    )
    lookup = facts.filter("id < 6000").groupBy("key").count()
    joined = skew_lookup_join(facts, lookup, "key", uses="count", how=how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        lookup_join(facts, lookup, "key", how=how)
    )
    assert (
        max(
            row_count
            for _, row_count in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (10, False)])
def test_control_table_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(control, "BROADCAST_LIMIT_BYTES", limit)
    joined = control.join_control_table(
        spark.range(9), [(1, "a"), (2, None)], "id bigint, name string", "id"
    )
    assert collect_sorted_rows(joined) == [(1, "a"), (2, None)]
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize(("count", "is_broadcast"), [(2, True), (9, False)])
def test_broadcast_if_small_respects_size_limit(
    spark, configure, monkeypatch, count, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(control, "BROADCAST_LIMIT_BYTES", 10)
    joined = spark.range(20).join(control.broadcast_if_small(spark.range(count)), "id")
    assert len(joined.collect()) == count
    assert (
        "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_totals_treat_null_as_a_group(spark):
    df = create_small_table(
        spark, [(None, 1), (None, 2), ("a", 4)], "key string, value int"
    )
    totals = with_totals(df, "value", {"of_key": ["key"], "of_all": []})
    assert collect_sorted_rows(totals) == [
        (None, 1, 3, 7),
        (None, 2, 3, 7),
        ("a", 4, 4, 7),
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_ranks_and_running_totals_continue_across_partitions(
    spark, many_partitions, size
):
    rows = [(key, random.Random(key).randrange(-5, 20)) for key in range(size)]
    df = create_small_table(spark, rows, "key int, value bigint")
    ranked = with_global_rank(df, [F.desc("value"), "key"], "rank", running="value")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in sorted_rows))
    expected = [
        (rank, key, totals[rank - 1], totals[-1])
        for rank, (key, _) in enumerate(sorted_rows, start=1)
    ]
    assert (
        collect_sorted_rows(ranked, "rank", "key", "running_total", "grand_total")
        == expected
    )


def test_quantiles_are_exact_across_blocks(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randrange(-(10**6), 10**6) for _ in range(301)],
        "even": [4, 1, 3, 2],
        "hot": [7] * 90 + [10**12] * 10,
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    df = create_small_table(spark, rows, "key string, value bigint")
    stats = describe_integers(df, ["key"], "value", probabilities)
    expected = []
    for key, values in groups.items():
        quantiles = [
            sorted(values)[math.ceil(probability * len(values)) - 1]
            for probability in probabilities.values()
        ]
        expected.append(
            (key, len(values) + 1, len(values), sum(values) / len(values), *quantiles)
        )
    assert collect_sorted_rows(stats) == [*expected, ("void", 1, 0, None, None, None)]


def test_linear_trend_treats_missing_days_as_zero(spark):
    start = date(2026, 1, 1)
    series = [0, 5, 0, 0, -2, 9, 0, 0]
    rows = [
        (start + timedelta(offset), value)
        for offset, value in enumerate(series)
        if value
    ]
    df = create_small_table(
        spark, [*rows, (start, None)], "order_date date, value bigint"
    )
    trend = fit_linear_trends(
        df, [], "value", DateSpan(start, start + timedelta(7)), "day"
    ).first()
    assert trend.slope == pytest.approx(np.polyfit(range(8), series, 1)[0])
    assert (trend.series_total, trend.active_periods, trend.mean) == (12, 4, 1.5)
    assert (
        fit_linear_trends(
            df, [], "value", DateSpan(start, start + timedelta(7)), "month"
        )
        .first()
        .slope
        is None
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(100, 400), 120)
    star = [(999, leaf) for leaf in range(500, 560)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    roots = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    components = [chain, [999, *range(500, 560)], [1, 2, 3]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(roots) == sorted(expected)


@pytest.mark.parametrize("min_count", [2, 3, 7])
def test_frequent_pairs_match_brute_force_for_multi_tile_baskets(spark, min_count):
    rng = random.Random(min_count)
    baskets = [rng.sample(range(12), rng.randrange(1, 5)) for _ in range(120)]
    baskets += [rng.sample(range(420), size) for size in (300, 300, 280, 150, 140, 20)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_count
    )
    actual = frequent_pairs(make_basket_items(spark, baskets), min_count)
    assert (
        collect_sorted_rows(
            actual, "item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b"
        )
        == expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets = create_small_table(
        spark, [(1, 5), (1, 6), (2, 6), (2, 300_000)], "basket bigint, item bigint"
    )
    items = basket_items(large_basket.union(small_baskets), "basket", "item")
    assert collect_sorted_rows(
        frequent_pairs(items, 2), "item_a", "item_b", "pair_baskets"
    ) == [(5, 6, 2)]
    assert collect_sorted_rows(frequent_itemsets(items, 2)) == [
        ([5], 2),
        ([5, 6], 2),
        ([6], 3),
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(9), rng.randrange(1, 6)) for _ in range(80)] + [
        [1, 2, 3, 4, 10]
    ] * 4
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 6)
        for itemset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )
    assert (
        collect_sorted_rows(frequent_itemsets(make_basket_items(spark, baskets), 4))
        == expected
    )


@pytest.mark.parametrize("slots", [2, sieve.SLOTS])
def test_shared_key_bitmap_has_no_false_negatives_at_any_load_factor(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    rng = random.Random(5)
    keys = [
        None,
        *range(-100, 100),
        *(rng.randrange(-(2**63), 2**63) for _ in range(100)),
    ]
    rows = [
        (rng.randrange(2), rng.choice(keys), rng.choice([None, 1, 2]))
        for _ in range(600)
    ]
    df = create_small_table(spark, rows, "scope int, key bigint, day int").repartition(
        3
    )
    scope, key, group = map(F.col, df.columns)
    bitmap = sieve.build_shared_key_bitmap(df, scope, key, group)
    joined, is_candidate = sieve.probe_bitmap(df, scope, key, bitmap)
    actual = joined.select(scope, key, group, is_candidate).collect()
    group_counts = Counter(row[:2] for row in set(rows))
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert all(row[3] for row in actual if group_counts[row[:2]] > 1)
    assert not all(row[3] for row in actual)
    assert bitmap.count() <= slots
