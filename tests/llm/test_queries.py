"""Tests for the corpus queries on the generated sample dataset."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import to_multiset
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_simhash import reference_simhash
from tillhouse.llm import queries
from tillhouse.llm.segments import load_tokenizer, read_tokenizer
from tillhouse.specs import build_specification_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
    return dict(zip(*table.to_pydict().values()))


def encode(tokenizer_name, texts):
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_token_counts(spark, sample_dir, texts):
    counts = list(map(len, encode(queries.COUNTING_TOKENIZER, texts)))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for (doc_id, text), n_tokens in zip(texts.items(), counts)
    ]
    assert to_multiset(
        row[:4] for row in queries.token_counts(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_token_file_checksums(spark, sample_dir, texts):
    token_arrays = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in encode(queries.TRAINING_TOKENIZER, texts)
    ]
    expected = zip(
        texts,
        np.cumsum([0, *map(len, token_arrays)]).tolist(),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert to_multiset(queries.token_file_checksums(spark, sample_dir)) == to_multiset(
        expected
    )


def test_license_mentions(spark, sample_dir):
    result_df = queries.license_mentions(spark, sample_dir).drop("labels", "score")
    assert_same_rows(
        result_df, run_sql(build_specification_sql("base_license_phrases"), sample_dir)
    )


def test_archived_pages(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_same_rows(
        result_df, run_sql(build_specification_sql("archived_pages"), sample_dir)
    )


def test_text_duplicates(spark, sample_dir, texts):
    fingerprints = {
        row.doc_id: row.fingerprint
        for row in queries.text_duplicates(spark, sample_dir).collect()
    }
    assert fingerprints == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_benchmark_overlap(spark, sample_dir, texts):
    items = list(
        zip(
            *run_sql("SELECT item_id, text FROM benchmark", sample_dir)
            .to_pydict()
            .values()
        )
    )
    results = queries.benchmark_overlap(spark, sample_dir).collect()
    assert len(results) == len(texts) and any(row.contaminated for row in results)
    for row in results:
        n_words, n_hit, matched_item_ids = reference_overlap(
            texts[row.doc_id], items, 10
        )
        digest = hashlib.sha256(",".join(matched_item_ids).encode()).hexdigest()
        assert row[1:6] == (n_words, n_hit, len(matched_item_ids), digest, n_hit > 0)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.98
    )


def test_language_predictions_cover_all_rows_and_match_page_markup(
    spark, sample_dir, texts
):
    rows = queries.languages(spark, sample_dir).collect()
    pages = [row for row in rows if row.doc_id is None]
    assert (
        len(pages)
        == len(rows) - len(texts)
        == queries.read_table(spark, sample_dir, "pages").count()
    )
    assert (
        np.mean([row.lang == row.text_lang == row.declared_lang for row in pages])
        > 0.98
    )
