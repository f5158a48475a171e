"""Exact token counts for every prefix of every text, and column expressions that query them.

Persist the result of `count_tokens` once. Truncating to any token budget is then plain SQL on its
`prefix_tokens` column, and needs no tokenizer.
"""

from __future__ import annotations

from array import array
from functools import lru_cache, partial
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from tillhouse.llm.prefix_bpe import PrefixCounter
from tillhouse.llm.segments import SegmentCache, is_separable, load_tokenizer
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.texts import list_array


@lru_cache(1)
def _get_token_delta_cache(definition: str) -> SegmentCache:
    """Return a cache of per-character token count deltas, which do not depend on a segment's position."""
    tokenizer = load_tokenizer(definition)
    counter = PrefixCounter(tokenizer)

    def compute_deltas(segment: str) -> bytes:
        counts = counter.counts(segment)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    return SegmentCache(tokenizer, partial(map, compute_deltas))


def _count_prefix_tokens(definition: Broadcast, texts: pa.Array) -> pa.Array:
    deltas, byte_offsets = _get_token_delta_cache(definition.value)(texts)
    offsets = byte_offsets // 4
    running_totals = np.cumulative_sum(
        np.frombuffer(deltas, np.int32), dtype=np.int32, include_initial=True
    )
    return list_array(
        running_totals[1:] - np.repeat(running_totals[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """Add `n_tokens` and `prefix_tokens`, whose n-th element is the token count of the first n characters.

    `definition` is a GPT-2 or CLIP style byte-level BPE tokenizer, as returned by `read_tokenizer`.
    Counts match the tokenizer's: no special tokens are added, and each one in the text counts as one.

    Null text is treated as empty, with no prefixes and 0 tokens. Texts are never truncated. Rows are
    processed independently, so null ids and duplicate rows pass through. Existing columns with either
    output name are replaced, and empty input produces empty output.

    Runtime is linear in text length, and quadratic only in the number of accents on a single letter.
    """
    tokenizer = load_tokenizer(definition)
    model = tokenizer.model
    if (
        not (is_separable(tokenizer) and isinstance(model, BPE))
        or model.dropout
        or model.ignore_merges
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer in the style of GPT-2 or CLIP"
        )
    func = partial(
        _count_prefix_tokens, documents.sparkSession.sparkContext.broadcast(definition)
    )
    counts_df = documents.withColumn(
        "prefix_tokens", map_texts(func, "array<int>", F.make_valid_utf8("text"))
    )
    return counts_df.withColumn("n_tokens", tokens_in_prefix(F.size("prefix_tokens")))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first `num_chars` characters, or of the full text if it is shorter."""
    last_index = F.least(F.lit(num_chars).cast("int"), F.size("prefix_tokens")) - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens, using `prefix_tokens`.

    Counts can drop as a word is completed, so this finds the last prefix that fits, not the first overflow.
    """
    length = F.size("prefix_tokens")
    within_budget = F.transform("prefix_tokens", lambda count: count <= budget)
    position_from_end = F.array_position(
        F.reverse(F.array_prepend(within_budget, True)), True
    )
    return F.when(tokens_in_prefix(length) <= budget, length).otherwise(
        length + 1 - position_from_end
    )


def truncated(budget: Column | int) -> Column:
    """Truncate `text` to its longest prefix with at most `budget` tokens, using `prefix_tokens`."""
    return F.left("text", max_prefix_length(budget).cast("int"))
