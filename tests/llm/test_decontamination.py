"""Tests for suffix array decontamination against a brute-force sliding window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    alphanumeric_words,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.operators.control import create_small_table


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_table(spark, items, "item_id bigint, text string")
    )


def reference_overlap(text, items, window):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, alphanumeric_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [
        *np.random.default_rng(alphabet).integers(0, alphabet, 500).tolist(),
        alphabet,
    ]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(501), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("highest", [5, 70_000])
@pytest.mark.parametrize("shortest", [1, 3, 4, 6])
def test_matches_cover_all_shared_ngrams_for_any_prefix_length(highest, shortest):
    rng = np.random.default_rng(shortest)
    alphabet = [0, 1, highest - 2, highest - 1]
    symbols = np.concatenate([rng.choice(alphabet, 400), np.arange(highest + 1)])
    query = np.append(rng.choice([*alphabet, -1], 300, p=[0.24] * 4 + [0.04]), -1)
    suffix_array = SuffixArray(symbols)
    matched_positions = set()
    for length, _, low, high in suffix_array.matches(
        query, np.full(len(query), shortest)
    ):
        matched_positions.update(
            start + offset
            for start in suffix_array.order[low:high]
            for offset in range(length)
        )
    query_ngrams = {
        tuple(query[start : start + shortest]) for start in range(len(query))
    }
    starts = [
        start
        for start in range(len(symbols))
        if tuple(symbols[start : start + shortest]) in query_ngrams
    ]
    assert starts and matched_positions == {
        start + offset for start in starts for offset in range(shortest)
    }


@pytest.mark.parametrize("window", [1, 4, 10])
def test_contamination_matches_brute_force_on_repetitive_texts(spark, window):
    rng = random.Random(window)

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "é"], [5, 3, 4, 1], k=rng.randint(min_words, max_words)
            )
        )

    items = [(n % 30, generate_text(5, 25)) for n in range(40)]
    items += [(None, "é é a"), (40, None), (41, "?"), (42, "a " * 40)]
    rows = [
        *((n, generate_text(0, 60)) for n in range(200)),
        (200, "a " * 300),
        *make_edge_case_rows(2000),
    ]
    results = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window
    ).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in results
    ) == to_multiset(
        (doc_id, *reference_overlap(text, items, window)) for doc_id, text in rows
    )


def test_finds_longest_matches_and_drops_contaminated_documents(spark):
    item_words = prose(1, 40).split()
    rows = [
        (
            1,
            " ".join(
                [prose(2, 700_000), *item_words[5:32], "!", "zz", *item_words[:10]]
            ),
        ),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:15])),
        (None, "so WHAT, now"),
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()], partitions=1)
    benchmark_df = make_benchmark_df(
        spark, [(7, " ".join(item_words)), (8, "What now?")]
    )
    matches_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("n_hit > 0")
        .select("doc_id", "matches")
    )
    assert dict(matches_df.collect()) == {
        1: [(700_000, 27, "7", 5), (700_028, 10, "7", 0)],
        None: [(1, 2, "8", 0)],
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [*rows[1:3], *make_edge_case_rows()]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_benchmark_df(spark, []),
        ).count()
        == 2
    )
