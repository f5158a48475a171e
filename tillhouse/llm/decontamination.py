"""Detect benchmark contamination in training documents with suffix arrays and drop affected documents.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is then looked up in every shard. The corpus is read
once and never shuffled, and the benchmark is streamed from shared storage, so it can be any size.
Words are compared exactly rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.llm.tasks import open_file, map_texts, chunk_texts, utf8_bytes
from tillhouse.llm.texts import ALPHANUMERIC_SPLITTER, list_array, get_parent_indices
from tillhouse.storage.scratch import materialize

ITEMS_PER_READ = 8192
FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


class _Shard:
    """A batch of documents with its suffix array and accumulated benchmark matches."""

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = ALPHANUMERIC_SPLITTER.split(texts)
        encoded = words.dictionary_encode()
        # End each document with a unique sentinel so that matches cannot cross document boundaries.
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        self.vocabulary = encoded.dictionary
        self.suffixes = SuffixArray(
            np.insert(encoded.indices.to_numpy(), offsets[1:], sentinels)
        )
        self.bounds = offsets + np.arange(len(offsets))
        self.document = get_parent_indices(self.bounds)
        self.item_ids: list[set[str | None]] = [set() for _ in range(len(texts))]
        # For each word position: the length of the longest match starting there and its index in `origins`.
        self.longest, self.origin = np.zeros((2, self.bounds[-1]), np.int64)
        self.origins: list[tuple[str | None, int]] = []

    def search(self, items: pa.RecordBatch, window: int) -> None:
        """Search for every suffix of the items. Out-of-vocabulary words and item ends are encoded as -1."""
        words, offsets = ALPHANUMERIC_SPLITTER.split(items["text"])
        query = np.insert(
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy(),
            offsets[1:],
            -1,
        )
        item_offsets = offsets + np.arange(len(offsets))
        item_indices = get_parent_indices(item_offsets)
        item_ids = items["item_id"].to_pylist()
        min_lengths = np.minimum(np.diff(offsets), window)[item_indices]
        seen = set()
        for length, start, low, high in self.suffixes.matches(query, min_lengths):
            item_idx = item_indices[start]
            if (item_idx, length, low) not in seen:
                seen.add((item_idx, length, low))
                self._record(
                    self.suffixes.order[low:high],
                    length,
                    item_ids[item_idx],
                    start - item_offsets[item_idx],
                )

    def _record(
        self, positions: np.ndarray, length: int, item_id: str | None, item_start: int
    ) -> None:
        for doc_idx in np.flatnonzero(np.bincount(self.document[positions])):
            self.item_ids[doc_idx].add(item_id)
        to_update = positions[self.longest[positions] < length]
        if len(to_update):
            self.longest[to_update], self.origin[to_update] = length, len(self.origins)
            self.origins.append((item_id, item_start))

    def findings(self) -> pa.StructArray:
        """Return the results for each document, excluding matches contained in another match."""
        starts = np.flatnonzero(self.longest)
        ends = starts + self.longest[starts]
        prev_max_ends = np.maximum.accumulate(np.append(0, ends))[:-1]
        new_word_counts = (ends - np.maximum(starts, prev_max_ends))[
            ends > prev_max_ends
        ]
        starts = starts[ends > prev_max_ends]
        origins = [self.origins[origin_idx] for origin_idx in self.origin[starts]]
        matches = pa.record_batch(
            {
                "start": starts - self.bounds[self.document[starts]],
                "length": self.longest[starts],
                "item_id": pa.array([item_id for item_id, _ in origins], pa.string()),
                "item_start": pa.array(
                    [item_start for _, item_start in origins], pa.int64()
                ),
            }
        )
        match_offsets = np.searchsorted(starts, self.bounds)
        columns = {
            "n_words": np.diff(self.bounds) - 1,
            "n_hit": np.diff(
                np.cumulative_sum(new_word_counts, include_initial=True)[match_offsets]
            ),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in self.item_ids], pa.list_(pa.string())
            ),
            "matches": list_array(matches.to_struct_array(), match_offsets),
        }
        return pa.record_batch(columns).to_struct_array()


def _stream_items(uris: list[str]) -> Iterator[pa.RecordBatch]:
    for uri in uris:
        with open_file(*uri.rsplit("/", 1)) as file:
            for items in pq.ParquetFile(file).iter_batches(
                ITEMS_PER_READ, use_threads=False
            ):
                for chunk in chunk_texts(items["text"]):
                    yield items[chunk]


def _search_shard(
    item_files: list[str], window: int, texts: pa.Array
) -> pa.StructArray:
    shard = _Shard(texts)
    for items in _stream_items(item_files):
        shard.search(items, window)
    return shard.findings()


def _build_findings_column(benchmark_df: DataFrame, window: int) -> Column:
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    item_files = sorted(
        materialize(items_df.distinct().orderBy("item_id", "text")).inputFiles()
    )
    return map_texts(
        partial(_search_shard, item_files, window), FINDINGS_SCHEMA, "text"
    )


def find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Find verbatim matches between each document (`doc_id`, `text`) and benchmark items (`item_id`, `text`).

    A match requires `window` consecutive words of an item, or all words of a shorter item. Words are
    runs of ASCII alphanumerics and characters from other scripts, with A-Z lowercased. The result has
    `doc_id` and:

    - `n_words` and `n_hit`: the total word count and the number of words covered by any match.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `matches`: the maximal matches, with `start` and `length` in document words, `item_id` and
      `item_start`. Ties between items go to the lexicographically smallest id.

    Null or empty document and item texts match nothing, and long texts are not truncated. Documents
    are processed independently, so null ids and duplicate rows pass through. An item with a null id
    counts towards `n_hit` but is omitted from `item_ids`. Other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark produces no matches.
    """
    return documents_df.select(
        "doc_id", _build_findings_column(benchmark_df, window).alias("found")
    ).select("doc_id", "found.*")


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, preserving all columns."""
    return documents_df.filter(
        _build_findings_column(benchmark_df, window)["n_hit"] == 0
    )
