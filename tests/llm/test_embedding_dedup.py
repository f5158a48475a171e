"""Tests for embedding deduplication with lattice hashing against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    expected_component_ids,
    with_conflicting_columns,
)
from tillhouse.llm import linking
from tillhouse.llm.e8 import ROOTS, LatticeHash, nearest_lattice_points
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.operators.control import create_small_table
from tillhouse.storage.scratch import Scratch


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity."""
    direction = rng.standard_normal(vectors.shape)
    direction = l2_normalize(
        direction - (direction * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction


def deduplicate(spark, rows):
    embeddings_df = create_small_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3, "vec_id")
    return find_near_duplicate_vectors(with_conflicting_columns(embeddings_df))


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(ROOTS) == 240 and (np.square(ROOTS).sum(1) == 2).all()
    assert (nearest.sum(1) % 2 == 0).all() and (nearest % 1 == nearest[:, :1] % 1).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("dimension", [5, 64, 384])
def test_pairs_at_similarity_threshold_share_a_cell(dimension):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((2000, dimension)))
    cells = [
        LatticeHash().cells(vectors, np.sqrt(0.1))
        for vectors in (base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.95))
    ]
    assert (cells[0][:, :, None] == cells[1][:, None, :]).any((1, 2)).mean() > 0.99


def test_cell_ids_are_ordered_by_hash_table_and_independent_of_batch():
    unit_vectors = l2_normalize(np.random.default_rng(3).standard_normal((200, 64)))
    hasher = LatticeHash()
    batch_cells = hasher.cells(unit_vectors, 0.3)
    assert np.array_equal(
        batch_cells,
        np.vstack([hasher.cells(vector[None], 0.3) for vector in unit_vectors]),
    )
    cells_by_table = batch_cells.reshape(len(unit_vectors), hasher.tables, -1)
    assert (cells_by_table.max((0, 2))[:-1] < cells_by_table.min((0, 2))[1:]).all()


def test_deduplicate_cells_keeps_lowest_cell_id_per_node_set(spark):
    nodes_by_cell = {7: [1, 2], 3: [1, 2], 9: [2, 1], 8: [1, 2, 3], 5: [0, 3]}
    rows = [(node, cell) for cell, nodes in nodes_by_cell.items() for node in nodes]
    with Scratch(spark) as scratch:
        deduplicated_df = linking.deduplicate_cells(
            create_small_table(spark, rows, "node bigint, cell bigint"), scratch
        )
        assert to_multiset(deduplicated_df) == to_multiset(
            (node, cell) for node, cell in rows if cell in (3, 5, 8)
        )


def test_neighbor_counts_and_clusters_match_brute_force_with_skewed_cells_split(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "NODES_PER_SLICE", 40)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((300, 64)))
    chain = [base_vectors[0]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    dense_cluster, loose_cluster = (
        make_vectors_at_cosine(rng, np.tile(base_vectors[1], (size, 1)), cosine)
        for size, cosine in ((250, 0.994), (90, 0.974))
    )
    above_threshold = make_vectors_at_cosine(rng, base_vectors[2:30], 0.9501)
    below_threshold = make_vectors_at_cosine(rng, base_vectors[30:60], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            dense_cluster,
            loose_cluster,
            above_threshold,
            below_threshold,
            7 * base_vectors[60:65],
            dense_cluster[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = expected_component_ids(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    assert to_multiset(deduplicate(spark, zip(ids, vectors.tolist()))) == to_multiset(
        expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = list(enumerate(2 * invalid_vectors, 100))
    rows += [(2, [3.0, 4.0, 0.0]), (None, [-1.0, 0.0])]
    rows += [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (None, [3e200, 4.1e200])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 2, None]]
    expected += [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]
    assert to_multiset(deduplicate(spark, rows)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(spark, []).isEmpty()


def test_skips_comparisons_within_a_clique(spark):
    clique_df = spark.range(5000).select(
        F.col("id").alias("node"), F.lit(0).alias("clique")
    )
    entries_df = clique_df.withColumn("cell", F.explode(F.lit([1, 2])))
    entries_df = entries_df.union(
        create_small_table(spark, [(-1, None, 2)], "node bigint, clique int, cell int")
    )
    with Scratch(spark) as scratch:
        counts_df = (
            linking.slice_cells(entries_df, scratch).groupBy("cell", "partners").count()
        )
        assert to_multiset(counts_df) == to_multiset([(2, 1, 5000), (2, 11, 1)])
