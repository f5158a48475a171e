"""Near-duplicate text detection with SimHash, using pivot distances to find candidate pairs.

Each fingerprint has a vector of Hamming distances to 64 reference fingerprints, the pivots. By the
triangle inequality, no coordinate of two vectors differs by more than the fingerprints do. Pairs are
pruned by their largest coordinate difference, and only the remaining candidates are compared exactly.

The vectors also provide blocking keys. Half of the pivots, the markers, each differ from the first
pivot in a distinct pair of bits. Flipping a bit therefore changes all but one marker coordinate by the
same amount as the first coordinate. With the markers split into bands, d flips affect at most d bands,
and the unaffected bands hash to a cell (bucket) that contains both fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.linking import assign_component_ids, link_slices, slice_cells
from tillhouse.llm.tasks import Batches, map_batches, map_texts
from tillhouse.llm.texts import document_key
from tillhouse.operators.joins import skew_lookup_join
from tillhouse.storage.scratch import Scratch, materialize

SHINGLE_SEED = 42
NUM_MARKERS = 32


def _generate_hashes(count: int, namespace: bytes) -> list[int]:
    return [xxh64_intdigest(namespace, seed) for seed in range(count)]


# The zero fingerprint, followed by the markers and pseudorandom fingerprints.
PIVOTS = np.array(
    [0, *(0b11 << 2 * n for n in range(NUM_MARKERS)), *_generate_hashes(31, b"pivot")],
    np.uint64,
)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed long, by majority vote over its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null text or a text with no words has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances to the pivots, with one row per pivot and one column per fingerprint."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints.view(np.uint64)).view(
        np.int8
    )


@dataclass(frozen=True)
class PivotSearch:
    """Finds every pair of fingerprints within Hamming distance `max_distance`.

    `matched_bands` only affects performance: higher values give smaller cells but more cells per fingerprint.
    """

    max_distance: int = 2
    matched_bands: int = 3

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.max_distance
            < self.max_distance + self.matched_bands
            <= NUM_MARKERS
        ):
            raise ValueError(
                f"the distance and the matched bands must add up to between 1 and {NUM_MARKERS}"
            )

    def cells(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return cell ids, with one row per combination of bands and one column per fingerprint."""
        num_bands = self.max_distance + self.matched_bands
        relative_distances = (
            pivot_distances[1 : 1 + NUM_MARKERS] - pivot_distances[0]
        ).astype(np.int64)
        multipliers = np.array(_generate_hashes(NUM_MARKERS, b"cell"), np.uint64).view(
            np.int64
        )
        # The offset keeps every term nonzero, so different bands produce different cell ids.
        terms = (relative_distances + 3) * multipliers[:, None]
        band_hashes = [terms[band::num_bands].sum(0) for band in range(num_bands)]
        return np.array(
            [sum(subset) for subset in combinations(band_hashes, self.matched_bands)]
        )

    def enter_cells(self, batches: Batches) -> Batches:
        """Explode each fingerprint `node` into one row per `cell` it belongs to."""
        for batch in batches:
            for cell_ids in self.cells(
                compute_pivot_distances(batch["node"].to_numpy())
            ):
                yield batch.append_column("cell", cell_ids)


class _PivotFilter:
    """Prunes pairs by pivot distance and verifies the rest. A pair only counts in its lowest shared cell."""

    def __init__(self, search: PivotSearch, members: pa.StructArray) -> None:
        self._search = search
        self._cell = members.field("cell").to_numpy()
        self._bits = members.field("node").to_numpy().view(np.uint64)
        self._tables = compute_pivot_distances(self._bits)

    def screen(self, rows: slice, columns: slice) -> np.ndarray:
        differences = self._tables[:, rows, None] - self._tables[:, None, columns]
        return np.abs(differences).max(0) <= self._search.max_distance

    def confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_link = (
            np.bitwise_count(self._bits[left] ^ self._bits[right])
            <= self._search.max_distance
        )
        for cell_ids in self._search.cells(self._tables):
            is_link &= (cell_ids[left] != cell_ids[right]) | (cell_ids >= self._cell)[
                left
            ]
        return is_link


def _cluster_fingerprints(df: DataFrame, id_col: str, search: PivotSearch) -> DataFrame:
    """Return the link count and the cluster's minimum `id_col` per distinct `node` of a materialized `df`."""
    with Scratch(df.sparkSession) as scratch:
        nodes_df = df.groupBy("node").agg(
            F.min(id_col).alias("first_id"), F.count("*").alias("copies")
        )
        nodes_df = scratch.materialize(nodes_df)
        cells_df = map_batches(
            nodes_df.drop("first_id"),
            search.enter_cells,
            "node long, copies long, cell long",
        )
        slices_df = slice_cells(
            cells_df.withColumn("clique", F.lit(None).cast("long")), scratch
        )
        links_df = link_slices(slices_df, partial(_PivotFilter, search), "cell")
        return materialize(assign_component_ids(nodes_df, links_df, scratch))


def find_near_duplicate_texts(
    documents: DataFrame, shingle_words: int = 3, search: PivotSearch = PivotSearch()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `n_links` for each (`doc_id`, `text`) row.

    The search finds every link. `component_id` is the minimum id in the connected component, or null
    if it has no ids. Texts are never truncated; empty and null texts share fingerprint zero and are
    therefore linked. Duplicate rows link to each other and get identical results, and rows with a null
    id are included. Other columns are ignored, and empty input produces empty output.
    """
    hashed_df = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    labeled_df = skew_lookup_join(
        hashed_df,
        _cluster_fingerprints(hashed_df, "doc_id", search),
        "node",
        uses="copies",
    )
    return labeled_df.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, search: PivotSearch = PivotSearch()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `find_near_duplicate_texts`.

    The row with the lowest `doc_id` is kept, with nulls ordered last. Ties are broken by a hash of
    the text and then by the other columns, so the result is deterministic.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), document_key().alias("document")
    ).alias("key")
    with Scratch(documents.sparkSession) as scratch:
        hashed_df = scratch.materialize(
            documents.select(key, fingerprint("text", shingle_words).alias("node"))
        )
        clusters_df = _cluster_fingerprints(hashed_df, "key", search)
    canonical_df = clusters_df.filter("first_id = component_id").select(
        F.col("first_id").alias("key")
    )
    # Cast to the materialized key's exact type so the join can reuse the window's shuffle.
    keyed_df = documents.select(
        key.cast(canonical_df.schema["key"].dataType), F.struct("*").alias("row")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(canonical_df, "key", "left_semi").select("row.*")
