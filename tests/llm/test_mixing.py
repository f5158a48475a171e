"""Tests for source mixing against a reference that redistributes the budget iteratively."""

from __future__ import annotations

from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows, prose
from tillhouse.llm.mixing import MixConfig, mix_documents, plan_mix

RECIPE = MixConfig((3, 1, 2), budget=1.5)


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 300 + ["Zed", "é", "😀", "～", ""] * 40 + ["tiny"]
    base_rows = [(n, prose(n, 5 + n % 40), source) for n, source in enumerate(sources)]
    return [
        *base_rows,
        (8000, "", "wordless"),
        *((*row, None) for row in make_edge_case_rows(3000)),
    ]


@pytest.fixture(scope="module")
def planned(spark, rows):
    return plan_mix(make_documents_df(spark, rows), RECIPE).collect()


def reference_source_targets(sizes, weights, budget):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        allocations = {
            s: (budget - sum(capped_targets.values()))
            * w
            / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def test_each_source_meets_target_using_full_epochs_first(rows, planned):
    assert to_multiset((r.doc_id, r.size) for r in planned) == to_multiset(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in planned:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([3, 1, 2])))
    targets = reference_source_targets(sizes, weights, 1.5 * sum(sizes.values()))
    assert 0 < sum(targets[source] < 2 * sizes[source] for source in sizes) < len(sizes)
    for source, source_rows in rows_by_source.items():
        ((source_size, target),) = {
            (row.source_size, row.target) for row in source_rows
        }
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(r.size for r in source_rows) / 2
        )
        full_epochs = targets[source] // max(sizes[source], 1)
        assert {row.copies for row in source_rows if row.size} <= {
            full_epochs,
            min(full_epochs + 1, 2),
        }


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(
    spark, rows, planned, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    docs_df = make_documents_df(spark, rows[::-1], partitions=7)
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id, row.size) for row in planned for _ in range(row.copies)]
    assert to_multiset(
        (row.doc_id, len(row.text.split())) for row in mixed_df.collect()
    ) == to_multiset(expected)


def test_samples_documents_by_weight(spark):
    docs_df = make_documents_df(
        spark, [(n, "two words", "a" if n < 6000 else "unlisted") for n in range(6100)]
    )
    weight = F.get(
        F.array(F.lit(1), F.lit(4), F.lit(None)), (F.col("doc_id") % 3).cast("int")
    )
    config = MixConfig({"a": 1.0}, budget=0.05, quality=lambda words: weight)
    sampled_rows = plan_mix(docs_df, config).filter("copies > 0").collect()
    n_low_weight, n_high_weight, n_null_weight = (
        sum(row.doc_id % 3 == group for row in sampled_rows) for group in range(3)
    )
    assert len(sampled_rows) == 305 and {row.source for row in sampled_rows} == {"a"}
    assert 2.8 < n_high_weight / n_low_weight < 5.2 and not n_null_weight


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        make_documents_df(spark, [(1, "a b", "x"), (2, "c", None)]),
        MixConfig((1,), budget=9),
    )
    assert to_multiset(plan_df.select("doc_id", "target", "taken")) == to_multiset(
        [(1, 4.0, 4), (2, 2.0, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents_df(spark, []), RECIPE).isEmpty()
