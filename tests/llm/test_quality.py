"""Tests for the factorization machine against its formula, and for the classifier on held-out documents."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows, prose
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.quality import (
    TrainingConfig,
    _sample_training_data,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tillhouse.operators.control import create_small_table

LABELS_SCHEMA = "doc_id bigint, label int"


def make_sample_text(seed):
    """Generate synthetic text. Every fourth seed gives low-quality text, corrupted in one of three ways."""
    words = prose(seed, 30 + seed % 90).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 20)),
    ]
    return " ".join(words) if seed % 4 else corrupted_texts[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((n, make_sample_text(n)) for n in range(300)), *make_edge_case_rows()]
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (9004, 1), (77777, 0)]
    return train_quality_model(
        make_documents_df(spark, rows),
        create_small_table(spark, labels, LABELS_SCHEMA),
        ["n_chars > 300"],
    )


def to_sparse_rows(matrix):
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.4, (3, 9)))
    features = rng.normal(size=(20, 9)) * (rng.random((20, 9)) < 0.4)
    logits = fm.bias + features @ fm.weights
    for i, j in combinations(range(9), 2):
        logits += fm.factors[:, i] @ fm.factors[:, j] * features[:, i] * features[:, j]
    assert fm.probabilities(to_sparse_rows(features)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_feature_interactions_fit_non_linearly_separable_data():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    fm = FactorizationMachine.untrained(4, rank=2)
    fm.fit(repeat((features, np.array([1, 0, 0, 1]))), steps=600, rate=0.5, decay=0)
    assert fm.probabilities(features) == pytest.approx([1, 0, 0, 1], abs=0.05)


def test_drops_only_low_quality_held_out_documents_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark, [(n, make_sample_text(n)) for n in range(300, 500)]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(300, 500) if n % 4
    }


def test_edge_case_rows_are_scored_independently(spark, model):
    input_dfs = [
        make_documents_df(spark, make_edge_case_rows(), partitions)
        for partitions in (1, 5)
    ]
    scores = [
        to_multiset(score_quality(df, model).select("text", "score"))
        for df in input_dfs
    ]
    assert scores[0] == scores[1] and scores[0].total() == len(make_edge_case_rows())
    assert len(scores[0]) == len({text for _, text in make_edge_case_rows()})
    assert all(0 <= score <= 1 for _, score in scores[0])
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [(n % 50, f"{n % 50:10}") for n in range(100)])
    labels_df = create_small_table(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert (
        _sample_training_data(
            docs_df, labels_df, (), TrainingConfig(max_rows=20)
        ).num_rows
        == 20
    )
    assert (
        _sample_training_data(
            docs_df, labels_df, (), TrainingConfig(max_bytes=75)
        ).num_rows
        == 7
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs_df, create_small_table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
