"""Check prefix token counts against encoding each prefix directly with the tokenizer."""

from __future__ import annotations

import json
import random

import pytest

from tests.llm.corpus import (
    generate_edge_case_texts,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tillhouse.llm.prefix_bpe import PrefixCounter
from tillhouse.llm.segments import load_tokenizer, read_tokenizer
from tillhouse.llm.token_counts import count_tokens, tokens_in_prefix, truncated


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def count(definition):
    tokenizer = load_tokenizer(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizer(spark, definition, count):
    texts = [
        prose(1),
        "It'll be 2024, they'RE sure.\n\nYes",
        "a" * 300,
        "ab" * 99 + "!" * 70,
    ]
    texts += generate_edge_case_texts(3000)
    for row in count_tokens(
        make_documents_df(spark, enumerate(texts)), definition
    ).collect():
        assert row.prefix_tokens == [
            count(row.text[: end + 1]) for end in range(len(row.text))
        ], row.text


def test_mid_segment_prefix_counts_match_tokenizer(definition, count):
    parts = [
        "e\u0301",
        "a\u0323\u0302",
        "x\u0301",
        "\u1112\u1161\u11ab",
        "=\u0338",
        "\u0130",
        "ab" * 40,
    ]
    parts += ["'re", "'ll", "'", "s", "e", "!", "7", " ", "\n", "\u00a0", "\u3000" * 9]
    counter = PrefixCounter(load_tokenizer(definition))
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(rng.sample(parts, 5), k=14))
        assert counter.counts(text) == [
            count(text[:end]) for end in range(len(text) + 1)
        ], text


@pytest.mark.parametrize("part", ["e\u0301", "\u304b\u3099", "'re"])
def test_splitting_cost_is_linear_for_long_runs_of_accents_or_contractions(
    definition, count, part
):
    counter = PrefixCounter(load_tokenizer(definition))
    text = part * 3000
    input_lengths = []
    original_pieces = counter._pieces
    counter._pieces = lambda chunk: input_lengths.append(len(chunk)) or original_pieces(
        chunk
    )
    assert counter.counts(text)[-4:] == [
        count(text[: len(text) - offset]) for offset in (3, 2, 1, 0)
    ]
    assert sum(input_lengths) < 20 * len(text)


def test_truncation_and_prefix_lookup_work_on_stored_counts(
    spark, definition, count, tmp_path
):
    texts = [
        prose(2, 12),
        "internationalization of unbelievable things",
        "😀😀😀",
        "",
        None,
    ]
    count_tokens(make_documents_df(spark, enumerate(texts)), definition).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    budgets = (0, 1, 2, 5, 1000)
    for text, prefix_count, *truncations in stored_df.select(
        "text", tokens_in_prefix(7), *map(truncated, budgets)
    ).collect():
        prefixes = (
            [None] if text is None else [text[:end] for end in range(len(text) + 1)]
        )
        assert truncations == [
            [prefix for prefix in prefixes if count(prefix) <= budget][-1]
            for budget in budgets
        ]
        assert prefix_count == count(text and text[:7])


def test_counts_edge_case_rows_and_long_unbroken_texts(spark, definition, count):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a" * 50_000, "7" * 50_000, " " * 50_000 + "x"]),
    ]
    rows.append((4, "中文" * 9000 + "\u304b\u3099"))
    counts_df = count_tokens(make_documents_df(spark, rows), definition).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, count(text)) for doc_id, text in rows
    )
    assert count_tokens(make_documents_df(spark, []), definition).isEmpty()


def test_rejects_unsupported_tokenizer(spark, definition):
    unsupported_definition = json.dumps(
        json.loads(definition) | {"pre_tokenizer": {"type": "Whitespace"}}
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(make_documents_df(spark, []), unsupported_definition)
