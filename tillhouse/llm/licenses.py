"""Licence detection by n-gram diagonal voting, using only built-in Spark functions.

Documents are joined to templates on the hashes of their word k-grams. Each match votes for a
diagonal: its position in the document minus its position in the template. Inserted or deleted words
shift the diagonal, so neighbouring diagonals are merged. Each merged group yields a candidate span,
which is then verified by its word-level edit distance to the template.

Only the votes and their surrounding words are shuffled, never the full texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES, Template
from tillhouse.llm.texts import ALPHANUMERIC_SPLITTER, document_key
from tillhouse.operators.control import join_control_table, create_small_table
from tillhouse.operators.joins import lookup_join

NGRAM_SIZE = 3
TEMPLATE_SCHEMA = "template int, is_base boolean, label string, text string, min_similarity double, required string"


def _ngram_hash(words: Column, position: Column, size: int) -> Column:
    """Hash the n-gram at `position`. The size is included because xxhash64 skips nulls past the end."""
    return F.xxhash64(
        F.lit(size), *(F.get(words, position + offset) for offset in range(size))
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Tokenize templates into `wording` and derive their n-gram size `k` and maximum `edits`."""
    template_words = ALPHANUMERIC_SPLITTER.of("text")
    length = F.size(template_words)
    return templates.filter(length > 0).select(
        "template",
        "is_base",
        "label",
        template_words.alias("wording"),
        ALPHANUMERIC_SPLITTER.of("required").alias("required"),
        length.alias("length"),
        F.least(length, F.lit(NGRAM_SIZE)).alias("k"),
        F.floor(length * (1 - F.col("min_similarity")) + 1e-9)
        .cast("int")
        .alias("edits"),
    )


def _match_ngrams(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per document-template n-gram match, with its `place`, `diagonal` and `context`."""
    ngram_sizes = sorted({row.k for row in templates.collect()}) or [NGRAM_SIZE]
    template_words = F.col("wording")
    template_pos = F.col("at")
    template_hash = F.coalesce(
        *(
            F.when(F.col("k") == k, _ngram_hash(template_words, template_pos, k))
            for k in ngram_sizes
        )
    )
    template_ngrams = templates.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("k")))
    )
    template_ngrams = template_ngrams.select(
        template_hash.alias("hash"), "template", "at", "length", "edits"
    )

    tokenized = documents.select(
        document_key().alias("document"),
        ALPHANUMERIC_SPLITTER.of("text").alias("words"),
    )
    # posexplode_outer stops Catalyst from tokenizing each text a second time to filter out empty arrays.
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    hashes = F.array(
        *(_ngram_hash(F.col("words"), F.col("place"), k) for k in ngram_sizes)
    )
    matches = join_control_table(
        exploded.withColumn("hash", F.explode(hashes)),
        template_ngrams.collect(),
        template_ngrams.schema,
        "hash",
    )

    diagonal = F.col("place") - template_pos
    margin = F.col("edits")
    context_start = F.greatest(diagonal - margin, F.lit(0))
    context_words = F.slice(
        "words", context_start + 1, diagonal + F.col("length") + margin - context_start
    )
    context = F.struct(
        context_start.alias("first"), context_words.alias("words")
    ).alias("context")
    return matches.select(
        "document", "template", "edits", "place", diagonal.alias("diagonal"), context
    )


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Merge diagonals at most `edits` apart, keeping the context of the one with the most votes."""
    diagonals = votes.groupBy("document", "template", "edits", "diagonal").agg(
        F.count("*").alias("votes"),
        F.min("place").alias("earliest"),
        F.max("place").alias("latest"),
        F.first("context").alias("context"),
    )
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    flagged = diagonals.withColumn("apart", gap > F.col("edits"))
    grouped = flagged.withColumn("group", F.count_if("apart").over(window))
    return grouped.groupBy("document", "template", "group").agg(
        F.sum("votes").alias("votes"),
        F.min(F.struct("earliest", "diagonal"))["diagonal"].alias("opening"),
        F.max(F.struct("latest", "diagonal"))["diagonal"].alias("closing"),
        F.max_by("context", F.struct("votes", "diagonal")).alias("context"),
    )


def _word_edit_distance(
    span: Column, template_words: Column, max_template_length: int
) -> Column:
    """Compute the word-level Levenshtein distance.

    Each distinct template word is encoded as its own character; all other words share one character.
    """
    alphabet = F.lit([chr(0x10000 + index) for index in range(max_template_length + 1)])

    def encode_words(words: Column) -> Column:
        chars = F.transform(
            words,
            lambda word: alphabet[F.array_position(template_words, word).cast("int")],
        )
        return F.concat_ws("", chars)

    return F.levenshtein(encode_words(span), encode_words(template_words))


def _find_verified_spans(
    documents: DataFrame, base: Sequence[Template], notices: Sequence[Template]
) -> DataFrame:
    template_rows = [
        (index, index < len(base), *template)
        for index, template in enumerate([*base, *notices])
    ]
    templates = _prepare_templates(
        create_small_table(documents.sparkSession, template_rows, TEMPLATE_SCHEMA)
    )
    prepared_rows = templates.collect()
    candidates = _find_candidate_spans(_match_ngrams(documents, templates))
    candidates = join_control_table(
        candidates, prepared_rows, templates.schema, "template"
    )

    # Each edit affects at most k n-grams, which gives a lower bound on the votes of a match.
    filtered_candidates = candidates.filter("votes >= length - k + 1 - k * edits")
    context_start = F.col("context.first")
    context_words = F.col("context.words")
    start = F.greatest("opening", context_start)
    stop = F.least(
        F.col("closing") + F.col("length"), context_start + F.size(context_words)
    )
    span = F.slice(
        context_words, start - context_start + 1, F.greatest(stop - start, F.lit(0))
    )
    spans = filtered_candidates.withColumns({"start": start, "span": span})

    def to_padded_string(column: str) -> Column:
        return F.concat_ws(" ", F.lit(""), column, F.lit(""))

    max_template_length = max(
        (template.length for template in prepared_rows), default=0
    )
    scored = spans.withColumn(
        "distance",
        _word_edit_distance(F.col("span"), F.col("wording"), max_template_length),
    )
    has_required = to_padded_string("span").contains(to_padded_string("required"))
    return scored.filter((F.col("distance") <= F.col("edits")) & has_required).select(
        "document",
        "label",
        "is_base",
        F.col("start").cast("bigint"),
        F.size("span").cast("bigint").alias("length"),
        (1 - F.col("distance") / F.col("length")).alias("similarity"),
        F.concat_ws(" ", "span").alias("words"),
    )


def find_license_spans(
    documents: DataFrame,
    base: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Return one row per match: `doc_id`, `label`, `is_base`, `start`, `length`, `similarity`, `words`.

    `start` and `length` are measured in words. Rows with the same id and text produce a single set of
    matches. Input is otherwise handled as in `scan_licenses`.
    """
    return (
        _find_verified_spans(documents, base, notices)
        .select("document.doc_id", "*")
        .drop("document")
    )


def scan_licenses(
    documents: DataFrame,
    base: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Summarize the licence matches for each (`doc_id`, `text`) row.

    - `n_words`: word count. Words are runs of ASCII letters, digits and characters of other scripts;
      A-Z are lowercased.
    - `n_base`, `first_word`, `last_word`: the number of `base` matches and their minimum and maximum start.
    - `base_labels`, `labels`: sorted arrays of distinct labels; `labels` also includes `notices` matches.
    - `score`: the similarity of the best match, or 0.

    A null or empty text has no words, no labels and null start positions. Long texts are not truncated.
    Null ids and duplicate rows are preserved, each with the result for its own text. Other columns are
    ignored, and empty input produces empty output.
    """
    base_start = F.when(F.col("is_base"), F.col("start"))
    match_summary = (
        _find_verified_spans(documents, base, notices)
        .groupBy("document")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            F.collect_set(F.when(F.col("is_base"), F.col("label"))).alias(
                "base_labels"
            ),
            F.collect_set("label").alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    n_words = F.size(ALPHANUMERIC_SPLITTER.as_written("text")).cast("bigint")
    word_counts = documents.select(
        document_key().alias("document"), n_words.alias("n_words")
    )
    return lookup_join(word_counts, match_summary, "document").select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
