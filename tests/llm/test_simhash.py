"""Tests for SimHash clustering against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    to_multiset,
    expected_component_ids,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tillhouse.llm import linking
from tillhouse.llm.simhash import (
    PivotSearch,
    drop_near_duplicates,
    find_near_duplicate_texts,
    compute_pivot_distances,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    """Return (doc_id, text) rows, a third of which are near duplicates of a single text."""
    rng = random.Random(3)
    texts = [prose(seed) for seed in range(120)]
    for seed in [0] * 120 + list(range(1, 30)) * 3:
        words = prose(500 + seed, 400).split()
        words[rng.randrange(400)] = rng.choice(["ab", "CD", "Éf"])
        texts.append(" ".join(words))
    texts += ["Two Words", "two\x0bwords", "two words", "É", "é", *texts[:10]]
    return [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *make_edge_case_rows(5000),
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_fingerprints_within_max_distance_share_a_cell_and_pass_pivot_filter(
    max_distance,
):
    rng = np.random.default_rng(max_distance)
    base_fingerprints = rng.integers(0, 2**64, 20_000, np.uint64)
    bit_masks = np.uint64(1) << rng.integers(
        0, 64, (max_distance, len(base_fingerprints)), np.uint64
    )
    pivot_distances = [
        compute_pivot_distances(fingerprints)
        for fingerprints in (
            base_fingerprints,
            base_fingerprints ^ np.bitwise_xor.reduce(bit_masks),
        )
    ]
    cells = list(map(PivotSearch(max_distance).cells, pivot_distances))
    assert (cells[0] == cells[1]).any(0).all()
    assert np.abs(pivot_distances[0] - pivot_distances[1]).max() <= max_distance
    assert (cells[0] == np.roll(cells[0], 1, axis=1)).any(0).mean() < 0.005


@pytest.mark.parametrize("max_distance", [2, 4])
def test_clusters_match_brute_force_with_cells_split(
    spark, monkeypatch, rows, max_distance
):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 4)
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    adjacency = [
        [(a ^ b).bit_count() <= max_distance for b in fingerprints]
        for a in fingerprints
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = zip(
        ids,
        signed_fingerprints,
        expected_component_ids(ids, adjacency),
        (sum(edges) - 1 for edges in adjacency),
    )
    assert to_multiset(
        find_near_duplicate_texts(
            make_documents_df(spark, rows), 3, PivotSearch(max_distance)
        )
    ) == to_multiset(expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (5, prose(901).upper().replace("É", "é").replace("Ñ", "ñ")),
        ],
    )
    docs_df = docs_df.withColumn("a.map", F.create_map(F.lit(1), "text"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([9001, 5, None, 9004, 9005, 9005, -7, 9006])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(make_documents_df(spark, [])).isEmpty()
