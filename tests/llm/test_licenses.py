"""Tests for license detection by diagonal voting, against a brute-force scan and on edited notices."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import (
    alphanumeric_words,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tillhouse.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES
from tillhouse.llm.licenses import find_license_spans, scan_licenses


def reference_license_scan(text):
    words = alphanumeric_words(text)
    phrases = [
        (phrase.label, alphanumeric_words(phrase.text)) for phrase in BASE_PHRASES
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase_words in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    first_offset, last_offset = (
        (matches[0][0], matches[-1][0]) if matches else (None, None)
    )
    return (
        len(words),
        len(matches),
        first_offset,
        last_offset,
        tuple(sorted({label for _, label in matches})),
    )


def test_base_phrase_scan_matches_brute_force(spark):
    rng = random.Random(1)
    words = (
        "CC cc-BY by General\npublic LICENSE all rights, reserved. Àll licenſe".split(
            " "
        )
    )
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(80)))) for n in range(300)]
    rows += [
        (300, prose(1, 50_000) + " cc by" * 3000),
        (None, "cc by"),
        (7, "CC BY"),
        (7, "CC BY"),
    ]
    rows += make_edge_case_rows(99)
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    expected = to_multiset(
        (doc_id, *reference_license_scan(text)) for doc_id, text in rows
    )
    assert (
        to_multiset((*row[:5], tuple(row.base_labels)) for row in results) == expected
    )
    assert all(
        set(row.base_labels) <= set(row.labels) and row.score == bool(row.labels)
        for row in results
    )


def test_detects_every_notice_template(spark):
    results = scan_licenses(
        make_documents_df(spark, enumerate(notice.text for notice in NOTICE_TEMPLATES))
    ).collect()
    assert all(
        NOTICE_TEMPLATES[row.doc_id].label in row.labels and row.score == 1
        for row in results
    )


def test_merges_shifted_diagonals_into_one_span_and_rejects_false_positives(spark):
    edited_notice = (
        "permission is hereby granted free of charge to any natural person obtaining a copy"
        " of this software and associated documentation files"
    )
    rows = [
        (1, f"{prose(1, 30)} {edited_notice} {prose(2)}"),
        (2, "Licensed under Apache License, Version 2.0"),
        (3, "Released under the XYZ License"),
        (4, "Permission is hereby granted, free of charge, to park here on Sundays"),
    ]
    spans_df = find_license_spans(make_documents_df(spark, rows)).select(
        "doc_id", "label", "start", "length", "similarity"
    )
    assert to_multiset(spans_df) == to_multiset(
        [(1, "mit", 30, 21, 1 - 1 / 20), (2, "apache-2.0", 0, 7, 1 - 1 / 8)]
    )


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    scan_licenses(make_documents_df(spark, [(1, "cc by")])).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert (
        scan_licenses(make_documents_df(spark, [(1, "cc by")]), (), ()).first().labels
        == []
    )


def test_heavily_duplicated_row_triggers_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    ids_df = spark.range(0, 40_000, numPartitions=8)
    docs_df = ids_df.selectExpr(
        "IF(id < 3, id, NULL) AS doc_id",
        "IF(id = 0, '', 'All rights reserved') AS text",
    )
    counts_df = scan_licenses(docs_df).groupBy("n_base").count()
    assert dict(counts_df.collect()) == {0: 1, 1: 39_999}
    assert "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()
