"""Helpers for building small test corpora. All texts, URLs and license lines in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.control import create_small_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ko ri tu mel san dor vi que lon ét ña".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size words word place node cell copies count score found document hash target weight lot label"
    " tags digest vector norm page payload bytes file start offset n_tokens prefix_tokens host own vote"
).split()

# Characters and strings that trigger edge cases in tokenizer splitting, normalization or merging.
EDGE_CASE_FRAGMENTS = [
    *"aAeElLrRsStTvVdm019 .,!?<|>=-_\n\t\r",
    *"\u00a0\u0085\u001c\u2003\u3000\u180e\u200b\u200d\ufeff\x00\x0b",
    *"éßİΣΩÅ\u212b\u0301\u0323\u0338\u1112\u1161\u11ab한中。、か\u3099กำ\u0958😀²Ⅻ",
    *[
        "'",
        "'",
        "'ll",
        "'RE",
        "'ve",
        "  ",
        " \n",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ],
]


def prose(seed: int, words: int = 60) -> str:
    """Generate deterministic, punctuated text from synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(words)
    )


def generate_edge_case_texts(count: int, max_fragments: int = 14) -> list[str]:
    """Generate strings by concatenating random samples of `EDGE_CASE_FRAGMENTS`."""
    rng = random.Random(5)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return (doc_id, text) rows with null and duplicate IDs, duplicate rows, and null, empty and long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, prose(901)),
        (None, prose(902)),
        (None, None),
        (9004, prose(904)),
        (9004, prose(904)),
        (9005, prose(905)),
        (9005, prose(906)),
        (-7, "One"),
        (9006, prose(907, long_text_words)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to check that operators handle column name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        create_small_table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
            partitions, "text"
        )
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Split text into words using the same rules as license scanning and decontamination."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, given an adjacency matrix."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = {
                    neighbor
                    for neighbor, has_edge in enumerate(adjacency[stack.pop()])
                    if has_edge
                } - visited
                visited |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                visited, min({ids[node] for node in visited} - {None}, default=None)
            )
    return [component_ids[node] for node in range(len(ids))]
