"""Language identification for web pages and documents by Bayesian fusion of text, markup and URL.

For each language, a page's posterior is the product of three terms:

- the likelihood of its text under a naive Bayes model of byte trigrams;
- the likelihood of the language declared in its markup. Co-occurrences of declarations and languages
  are counted over all pages, so boilerplate declarations from templates carry little weight;
- a hierarchical prior from the other pages on its host. The host is smoothed towards its domain, the
  domain towards its public suffix, and the suffix towards the global prior and its country's language.

A plain document is treated as a page without markup, with its source used as the host.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import markup
from tillhouse.llm.tasks import Batches, map_batches, map_texts, chunk_texts, utf8_bytes
from tillhouse.llm.texts import flatten_binary_array, list_array, get_parent_indices
from tillhouse.operators.joins import skew_lookup_join
from tillhouse.storage.scratch import Scratch, materialize

TRIGRAM_HASH_BITS = 15
MAX_LANGUAGES = 256
# Smoothing weight that each level of the hierarchy gives its parent, as a pseudo-count of pages.
SMOOTHING_PAGES = 5.0
# Prior probabilities that the declared language and the country's language match the page's language.
DECLARED_RIGHT, COUNTRY_RIGHT = 0.8, 0.7

_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams, with one row for each of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every trigram whose middle byte is a letter."""
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b" ", b"")
    )
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8).astype(np.uint32)
    in_word = letters[1:-1] != 32
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[in_word]
    return get_parent_indices(offsets)[1:-1][in_word], trigrams * np.uint32(
        0x9E3779B1
    ) >> (32 - TRIGRAM_HASH_BITS)


def _count_trigrams(languages: int, batches: Batches) -> Batches:
    """Count trigrams per language, pre-aggregating the whole partition before the shuffle."""
    counts = np.zeros(languages << TRIGRAM_HASH_BITS, np.int64)
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            rows, hashes = _hash_trigrams(batch["text"][chunk])
            language_offsets = batch["language"][chunk].to_numpy() << TRIGRAM_HASH_BITS
            counts += np.bincount(
                language_offsets[rows] + hashes, minlength=len(counts)
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a trigram model on the full text of all (`text`, `lang`) rows, for up to `MAX_LANGUAGES` languages.

    Unlabelled rows are ignored, null texts are treated as empty, and duplicate rows are each counted.
    """
    labelled_df = documents.select("lang", utf8_bytes("text").alias("text")).filter(
        F.col("lang") != ""
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    count_fn = partial(_count_trigrams, len(languages))
    partial_counts_df = map_batches(
        labelled_df.select(language_index.alias("language"), "text"),
        count_fn,
        "cell bigint, count bigint",
    )
    cells, sums = partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(languages), 1 << TRIGRAM_HASH_BITS))
    counts.flat[cells.to_numpy()] = sums.to_numpy()
    # Use a shared probability floor so unseen trigrams favour no language, regardless of training data size.
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return LanguageModel(
        languages,
        np.log(0.99 * frequencies + 0.01 / (1 << TRIGRAM_HASH_BITS)).astype(np.float32),
    )


def _log_likelihoods(model: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's log-likelihood per language, divided by three as each byte is in three trigrams."""
    rows, hashes = _hash_trigrams(texts)
    scores = np.array(
        [
            np.bincount(rows, log_probs.take(hashes), len(texts)) / 3
            for log_probs in model.value
        ]
    )
    return list_array(scores.T.ravel(), np.arange(len(texts) + 1) * len(scores))


@dataclass(frozen=True)
class _LanguageVectorOps:
    """Operations on array columns with one element per language."""

    languages: list[str]

    def each(self, element_fn: Callable[[int], Column]) -> Column:
        return F.array(*map(element_fn, range(len(self.languages)))).cast(
            "array<double>"
        )

    def summed(self, column: str) -> Column:
        return self.each(lambda index: F.sum(F.col(column)[index]))

    def number(self, language: Column) -> Column:
        """Return the language's zero-based index, or -1 if it is null or unknown."""
        position = F.array_position(
            F.lit(self.languages).cast("array<string>"), language
        )
        return (F.coalesce(position, F.lit(0)) - 1).cast("int")

    def best(self, column: str) -> Column:
        index = F.array_position(column, F.array_max(column)) - 1
        return F.get(F.lit(self.languages).cast("array<string>"), index.cast("int"))


def _normalise(vector: Column) -> Column:
    """Divide each element by the sum. The vector is bound to a function argument so it is evaluated once."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return F.transform(F.array(vector), divide_by_sum)[0]


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the input features for `identify_languages` from (`page_id`, `url`, `html`) rows."""
    return pages.select(
        "page_id",
        markup.extract_main_text("html").alias("text"),
        markup.host("url").alias("host"),
        markup.extract_declared_language("html").alias("declared_lang"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Extract the input features for `identify_languages` from (`doc_id`, `text`, `source`) rows."""
    return documents.selectExpr(
        "doc_id", "text", "source AS host", "string(NULL) AS declared_lang"
    )


def _score_texts(features: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with a `has_text` flag and `by_text`, the language probabilities from text alone."""
    broadcast_model = features.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    log_likelihoods = map_texts(
        partial(_log_likelihoods, broadcast_model), "array<double>", "text"
    )
    scored_df = features.withColumn("logs", log_likelihoods).drop("text")
    max_score = F.array_max("logs")
    likelihoods = F.zip_with(
        "logs", F.array_repeat(max_score, F.size("logs")), lambda a, b: F.exp(a - b)
    )
    return scored_df.withColumns(
        {"by_text": _normalise(likelihoods), "has_text": max_score < 0}
    ).drop("logs")


def _declaration_likelihoods(pages: DataFrame, ops: _LanguageVectorOps) -> Column:
    """Estimate P(declared language | language) over all pages. Pages with no declaration get all ones."""
    num_languages = len(ops.languages)
    declared_index = ops.number(F.col("declared_lang"))
    counts = SMOOTHING_PAGES * (
        DECLARED_RIGHT * np.eye(num_languages)
        + (1 - DECLARED_RIGHT) / max(num_languages, 1)
    )
    declared_df = pages.withColumn("number", declared_index).filter(
        "number >= 0 AND has_text"
    )
    for index, sums in (
        declared_df.groupBy("number").agg(ops.summed("by_text")).collect()
    ):
        counts[index] += sums
    likelihoods = F.lit(
        [[1.0] * num_languages, *(counts / counts.sum(0)).tolist()]
    ).cast("array<array<double>>")
    return likelihoods[declared_index + 1]


def _with_votes(scored_df: DataFrame, ops: _LanguageVectorOps) -> DataFrame:
    """Add probabilities from text and markup (`own`), the `vote` towards other pages' priors, and join keys."""
    page_probs = _normalise(
        _elementwise_product("by_text", _declaration_likelihoods(scored_df, ops))
    )
    return scored_df.withColumns(
        {"own": page_probs, "suffix": markup.extract_public_suffix("host")}
    ).withColumns(
        {
            "vote": F.transform(
                "own", lambda prob: F.when(F.col("has_text"), prob).otherwise(0.0)
            ),
            "host_key": F.xxhash64("host"),
            "domain_key": F.xxhash64(markup.extract_registered_domain("host")),
            "suffix_key": F.xxhash64("suffix"),
        }
    )


def _aggregate_host_votes(pages: DataFrame, ops: _LanguageVectorOps) -> DataFrame:
    """Return one row per host with vote totals at the host, domain and suffix levels."""

    def aggregate_level(
        df: DataFrame, level: str, votes_col: str, *parent_levels: str
    ) -> DataFrame:
        grouped = df.groupBy(*(f"{name}_key" for name in (level, *parent_levels)))
        return grouped.agg(
            ops.summed(votes_col).alias(f"{level}_votes"),
            F.count("*").alias(f"{level}_uses"),
        )

    # Pages with a null host are unrelated, so exclude their votes from the group totals.
    votes_df = pages.withColumn(
        "vote", F.when(F.col("host").isNotNull(), F.col("vote"))
    )
    with Scratch(pages.sparkSession) as scratch:
        hosts = scratch.materialize(
            aggregate_level(votes_df, "host", "vote", "domain", "suffix")
        )
        domains = scratch.materialize(
            aggregate_level(hosts, "domain", "host_votes", "suffix")
        )
        suffixes = scratch.materialize(
            aggregate_level(domains, "suffix", "domain_votes")
        )
        domains = scratch.materialize(
            skew_lookup_join(domains, suffixes, "suffix_key", "suffix_uses")
        )
        hosts = skew_lookup_join(
            hosts.drop("suffix_key"), domains, "domain_key", "domain_uses"
        )
        return materialize(hosts.drop("domain_key", "suffix_key"))


def _compute_host_prior(global_prior: list[float], ops: _LanguageVectorOps) -> Column:
    """Compute the prior top-down. Each level excludes its child level's votes to avoid double counting."""
    country_languages = F.create_map(
        *map(F.lit, chain.from_iterable(markup.COUNTRY_LANGUAGES.items()))
    )
    country_lang_index = ops.number(
        F.try_element_at(country_languages, F.substring_index("suffix", ".", -1))
    )

    def compute_base_prior(index: int) -> Column:
        return (
            F.when(country_lang_index == index, COUNTRY_RIGHT).otherwise(0)
            + (1 - COUNTRY_RIGHT) * global_prior[index]
        )

    def smooth_votes(prior_prob: Column, votes: Column) -> Column:
        return SMOOTHING_PAGES * prior_prob + F.greatest(votes, F.lit(0.0))

    prior = ops.each(compute_base_prior)
    for parent, child in pairwise(
        ["suffix_votes", "domain_votes", "host_votes", "vote"]
    ):
        prior = F.zip_with(
            _normalise(prior),
            F.zip_with(parent, child, lambda a, b: a - b),
            smooth_votes,
        )
    return _normalise(prior)


def identify_languages(features: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning its id, `host`, `lang` and posterior `confidence`.

    `features` holds rows from `extract_page_features`, `extract_document_features` or both. The output
    also includes `text_lang`, `declared_lang` and `prior_lang`, the predictions from each signal alone.

    Missing signals are neutral: a page with null or empty text has no `text_lang` and is classified by
    its URL, and one without a usable URL gets the global prior. Long pages are not truncated. Ties are
    broken alphabetically, and a model with no languages predicts null. Null ids and duplicate rows are
    preserved, and each contributes a vote. Other columns are ignored, and empty input gives empty output.
    """
    ops = _LanguageVectorOps(model.languages)
    id_cols = [name for name in ("doc_id", "page_id") if name in features.columns]
    scored_df = materialize(
        _score_texts(features.select(*id_cols, "text", "host", "declared_lang"), model)
    )
    votes_df = _with_votes(scored_df, ops)
    global_votes = [
        1 + (votes or 0) for votes in votes_df.agg(ops.summed("vote")).first()[0]
    ]
    joined_df = skew_lookup_join(
        votes_df,
        _aggregate_host_votes(votes_df, ops),
        "host_key",
        "host_uses",
        how="left",
    )
    prior_df = joined_df.withColumn(
        "prior",
        _compute_host_prior([votes / sum(global_votes) for votes in global_votes], ops),
    )
    return prior_df.withColumn(
        "posterior", _normalise(_elementwise_product("own", "prior"))
    ).select(
        *id_cols,
        "host",
        ops.best("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.col("has_text"), ops.best("by_text")).alias("text_lang"),
        "declared_lang",
        ops.best("prior").alias("prior_lang"),
    )
