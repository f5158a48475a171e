"""Tests for language identification from text, markup and URL signals. All pages and URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tillhouse.llm import markup
from tillhouse.llm.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
    train_language_model,
)
from tillhouse.operators.control import create_small_table

WORDS_BY_LANGUAGE = {
    "de": "der und nicht über schön zwischen auch wird straße",
    "en": "the and with which through would their should know",
    "fr": "les être château avec pourquoi beaucoup déjà ceux où",
}


def make_html_page(language, n_words=30, declared=None):
    text = " ".join(
        random.Random(n_words).choices(WORDS_BY_LANGUAGE[language].split(), k=n_words)
    )
    return f"<html{f' lang={declared}' if declared else ''}><p>{text}</p></html>"


def run_language_identification(spark, model, rows):
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, "page_id bigint, url string, html string")
    )
    return identify_languages(
        extract_page_features(pages_df.repartition(3, "url")), model
    ).collect()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *WORDS_BY_LANGUAGE.items(),
        ("en", None),
        (None, "unlabelled"),
        ("en", WORDS_BY_LANGUAGE["en"]),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_small_table(spark, rows, "lang string, text string")
        )
    )


@pytest.fixture(scope="module")
def found(spark, model):
    background_pages = [
        ("http://big.example.com/", make_html_page("en", declared="en"))
    ] * 60
    background_pages += [
        ("http://www.paris.example/", make_html_page("fr", declared="en"))
    ] * 20
    background_pages += [("http://de.example.com/", make_html_page("de"))] * 15
    cases = {
        "text beats all else": (
            "http://big.example.com/",
            make_html_page("de", 50_000, declared="fr"),
        ),
        "host": ("http://de.example.com/x", "<p>123</p>"),
        "domain": ("http://new.paris.example/", None),
        "country": ("HTTPS://user@Only.example.DE:8080/", ""),
        "declaration": (None, '<html lang="de-AT">'),
        "nothing": ("not an address", None),
        "custom element": (None, f"<nav-bar></nav-bar>{make_html_page('fr')}"),
        "boilerplate": (
            None,
            f"<nav>{make_html_page('en')}</nav><script>{make_html_page('en')}</script>{make_html_page('fr', 3)}<!-- the",
        ),
    }
    case_rows = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    predictions = run_language_identification(
        spark, model, [(None, *row) for row in background_pages] + case_rows
    )
    assert len(predictions) == len(background_pages) + len(cases) and all(
        1 / 3 <= row.confidence <= 1 for row in predictions
    )
    return {
        list(cases)[row.page_id]: row for row in predictions if row.page_id is not None
    }


def test_uses_strongest_available_signal(found):
    assert {case: row.lang for case, row in found.items()} == {
        "text beats all else": "de",
        "host": "de",
        "domain": "fr",
        "country": "de",
        "declaration": "de",
        "nothing": "en",
        "custom element": "fr",
        "boilerplate": "fr",
    }
    assert found["text beats all else"][4:] == ("de", "fr", "en")
    assert found["host"].text_lang is None and found["nothing"].host is None


def test_prior_uses_hierarchical_smoothing(found):
    global_prior = (20 + 2 + 1) / (98 + 3)
    assert found["domain"].confidence == pytest.approx(
        (20 + 5 * global_prior) / 25, abs=1e-3
    )


def test_null_text_falls_back_to_source_language(spark, model):
    rows = [
        *((n, WORDS_BY_LANGUAGE["fr"], "letters") for n in range(20)),
        (20, None, "letters"),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(
        extract_document_features(make_documents_df(spark, rows)), model
    ).collect()
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert {row.lang for row in predictions if row.host} == {"fr"} and all(
        row.lang for row in predictions
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    train_df = docs_df.filter("doc_id < 500")
    test_df = docs_df.filter("doc_id >= 500")
    predictions_df = identify_languages(
        extract_document_features(test_df), train_language_model(train_df)
    ).select("doc_id", "lang")
    assert (
        to_multiset(predictions_df) & to_multiset(test_df.select("doc_id", "lang"))
    ).total() > 0.98 * test_df.count()


def test_parses_urls_into_host_domain_and_suffix(spark):
    urls = [
        "http://a.b.example.co.uk./x?y=z.de",
        "https://example.fr#top",
        "http://192.0.2.1:80/",
    ]
    urls += ["mailto:x", None]
    hosts_df = create_small_table(spark, zip(urls), "url string").select(
        markup.host("url").alias("host")
    )
    assert hosts_df.select(
        "host",
        markup.extract_registered_domain("host"),
        markup.extract_public_suffix("host"),
    ).collect() == [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("example.fr", "example.fr", "fr"),
        ("192.0.2.1", "192.0.2.1", None),
        (None, None, None),
        (None, None, None),
    ]


def test_handles_ties_and_empty_input(spark, model):
    assert run_language_identification(spark, model, []) == []
    assert run_language_identification(spark, model, [(1, None, None)])[0][2:4] == (
        "de",
        pytest.approx(1 / 3),
    )
    untrained_model = train_language_model(
        create_small_table(spark, [], "lang string, text string")
    )
    assert (
        run_language_identification(
            spark, untrained_model, [(1, "http://example.de/", make_html_page("de"))]
        )[0].lang
        is None
    )
