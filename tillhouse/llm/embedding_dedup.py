"""Find near-duplicate embeddings using E8 lattice LSH for candidates and cosine similarity to verify them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.e8 import LatticeHash
from tillhouse.llm.linking import (
    deduplicate_cells,
    assign_component_ids,
    link_slices,
    slice_cells,
)
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.llm.texts import list_array, get_parent_indices
from tillhouse.operators.joins import skew_lookup_join
from tillhouse.storage.scratch import Scratch, materialize

VECTORS_PER_CHUNK = 2048
# These two settings only reduce comparisons: vectors outside the hot-cell cliques are compared in tiles.
MIN_HOT_CELL_SIZE = 32
MAX_HOT_CELLS = 512


def _chunk_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of same-dimension vectors, each with its double-precision matrix of unit vectors."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            same_dim_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(same_dim_batch), VECTORS_PER_CHUNK):
                chunk = same_dim_batch.slice(start, VECTORS_PER_CHUNK)
                matrix = (
                    chunk["vector"].flatten().to_numpy().reshape(len(chunk), dimension)
                )
                yield chunk, matrix / chunk["norm"].to_numpy()[:, None]


@dataclass(frozen=True)
class _VectorHasher:
    """Hashes vectors into lattice cells on the executors."""

    min_cosine: float
    hashing: LatticeHash

    @property
    def near_distance(self) -> float:
        return np.sqrt(2 - 2 * self.min_cosine)

    def add_home_cell(self, batches: Batches) -> Batches:
        """Add a `cell` column with each vector's home cell in the first hash table."""
        first_table = replace(self.hashing, tables=1, probes=0)
        for chunk, unit_vectors in _chunk_by_dimension(batches):
            yield chunk.append_column(
                "cell", first_table.cells(unit_vectors, self.near_distance).ravel()
            )

    def place(self, centroids: list[np.ndarray], batches: Batches) -> Batches:
        """Assign each node its `cells` and `clique`, the first centroid within half the threshold angle."""
        half_angle_cosine = np.sqrt((1 + self.min_cosine) / 2) + 1e-12
        for chunk, unit_vectors in _chunk_by_dimension(batches):
            cells = self.hashing.cells(unit_vectors, self.near_distance)
            clique_ids = np.full(len(chunk), -1)
            for centroid_idx, centroid in enumerate(centroids):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        (clique_ids < 0)
                        & (unit_vectors @ centroid >= half_angle_cosine)
                    ] = centroid_idx
            cell_lists = list_array(
                cells.ravel(), np.arange(len(chunk) + 1) * cells.shape[1]
            )
            assignments = chunk.select(["node", "copies"]).append_column(
                "cells", cell_lists
            )
            yield assignments.append_column(
                "clique", pa.array(clique_ids, mask=clique_ids < 0)
            )


class _CosineComparison:
    """Links members by cosine similarity. Each pair counts once: in its clique, or else its lowest shared cell."""

    def __init__(self, hasher: _VectorHasher, members: pa.StructArray) -> None:
        self._search = hasher
        self._members = pa.RecordBatch.from_struct_array(members)
        vectors = members.field("vector")
        self._bounds = np.cumulative_sum(
            vectors.value_lengths().to_numpy(), include_initial=True
        )
        self._units = (
            vectors.flatten().to_numpy()
            / members.field("norm").to_numpy()[get_parent_indices(self._bounds)]
        )

    def _matrix(self, members: slice) -> np.ndarray:
        flat_vectors = self._units[
            self._bounds[members.start] : self._bounds[members.stop]
        ]
        return flat_vectors.reshape(members.stop - members.start, -1)

    def screen(self, rows: slice, columns: slice) -> np.ndarray:
        return self._matrix(rows) @ self._matrix(columns).T >= self._search.min_cosine

    def _cells_in(self, table_idx: int, indices: np.ndarray) -> np.ndarray:
        """Return one row of cell ids per member, populated only at `indices`.

        Recomputing the hashes is cheaper than shuffling the cell ids.
        """
        hashing = self._search.hashing
        near_distance = self._search.near_distance
        cells = np.zeros((len(self._members), 1 + hashing.probes), np.int64)
        for chunk, unit_vectors in _chunk_by_dimension(
            [self._members.take(indices).append_column("row", indices)]
        ):
            cells[chunk["row"].to_numpy()] = hashing.cells_in(
                table_idx, unit_vectors, near_distance
            )
        return cells

    def confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that share neither a clique nor a cell with a lower id.

        Tables are checked in order. Similar vectors share many cells, so most pairs are ruled out early.
        """
        clique_ids = self._members["clique"].fill_null(-1).to_numpy()
        current_cells = self._members["cell"].to_numpy()[left]
        is_new = (clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right])
        pending = np.flatnonzero(is_new)
        for table_idx in range(self._search.hashing.tables):
            cells = self._cells_in(table_idx, np.union1d(left[pending], right[pending]))
            for probe in cells.T:
                cell = probe[left[pending]]
                shares_lower_cell = (cell < current_cells[pending]) & (
                    cells[right[pending]] == cell[:, None]
                ).any(1)
                is_new[pending[shares_lower_cell]], pending = (
                    False,
                    pending[~shares_lower_cell],
                )
        return is_new


def _compute_hot_cell_centroids(
    nodes_df: DataFrame, hasher: _VectorHasher
) -> list[np.ndarray]:
    """Return unit-length centroids of the first hash table's largest cells, in descending order of size."""
    hashed_df = map_batches(
        nodes_df, hasher.add_home_cell, f"{nodes_df.schema.toDDL()}, cell bigint"
    )
    sizes_df = (
        hashed_df.groupBy("cell").count().filter(F.col("count") >= MIN_HOT_CELL_SIZE)
    )
    hot_nodes_df = hashed_df.join(
        F.broadcast(sizes_df.orderBy(F.desc("count"), "cell").limit(MAX_HOT_CELLS)),
        "cell",
    )
    # Use fixed-point integers so that the sum does not depend on aggregation order.
    fixed_point = (F.col("col") / F.col("norm") * 2**20).cast("bigint")
    grouped_by_axis = hot_nodes_df.select("*", F.posexplode("vector")).groupBy(
        "count", "cell", "pos"
    )
    hot_cells = grouped_by_axis.agg(F.sum(fixed_point).alias("sum")).groupBy(
        "count", "cell"
    )
    hot_cells = hot_cells.agg(
        F.array_sort(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    vector_sums = [
        np.array(axis_sums, float)
        for _, _, axis_sums in sorted(hot_cells.collect(), reverse=True)
    ]
    return [
        direction / np.linalg.norm(direction)
        for direction in vector_sums
        if direction.any()
    ]


def _build_edges(
    nodes_df: DataFrame, hasher: _VectorHasher, scratch: Scratch
) -> DataFrame:
    """Return the edges within cliques, implied by the triangle inequality, and those found within cells."""
    assign_fn = partial(hasher.place, _compute_hot_cell_centroids(nodes_df, hasher))
    assigned_df = map_batches(
        nodes_df,
        assign_fn,
        "node bigint, copies bigint, cells array<bigint>, clique bigint",
    )
    assigned_df = scratch.materialize(assigned_df)

    cliques_df = assigned_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    clique_edges_df = assigned_df.join(F.broadcast(cliques_df), "clique")
    clique_edges_df = clique_edges_df.select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("linked")
    )

    sliced_df = slice_cells(
        assigned_df.select("node", "clique", F.explode("cells").alias("cell")), scratch
    )
    members_df = deduplicate_cells(sliced_df, scratch).join(nodes_df, "node")
    cell_edges_df = link_slices(
        members_df,
        partial(_CosineComparison, hasher),
        "vector",
        "norm",
        "cell",
        "clique",
    )
    return clique_edges_df.unionByName(cell_edges_df)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    hashing: LatticeHash = LatticeHash(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Two rows are linked if they share a lattice cell and their cosine similarity is at least
    `min_cosine`. The default hashing has over 99% recall at the threshold and finds nearly all closer
    pairs. `component_id` is the smallest id in the connected component, and the row with that id is
    marked `kept`.

    Exact duplicates are hashed once, and a tight cluster of near-duplicates is linked without pairwise
    comparison. Only a cluster wider than the threshold angle takes quadratic work, which is split into
    tiles. Cell sizes are computed without the vectors, and each vector is shuffled once per distinct
    set of cell members it belongs to.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other and get identical results.
    A row with a null id is included, but is kept only if its component has no non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    with_norm_df = vectors_df.select(
        "vec_id", F.col("embedding").alias("vector"), norm.alias("norm")
    )
    has_valid_norm = (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    digest = F.array(F.xxhash64("vector"), F.xxhash64("norm", "vector"))
    with_digest_df = with_norm_df.withColumn("digest", F.when(has_valid_norm, digest))
    distinct_df = with_digest_df.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
        F.first("norm").alias("norm"),
    )
    with Scratch(vectors_df.sparkSession) as scratch:
        nodes_df = scratch.materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        nodes_df = nodes_df.filter(F.col("digest").isNotNull())
        edges_df = _build_edges(
            nodes_df.drop("digest", "first_id"),
            _VectorHasher(min_cosine, hashing),
            scratch,
        )
        components_df = materialize(
            assign_component_ids(nodes_df.drop("vector", "norm"), edges_df, scratch)
        )
    members_df = materialize(with_digest_df.select("vec_id", "digest"))
    valid_df = skew_lookup_join(
        members_df.filter("digest IS NOT NULL"), components_df, "digest", uses="copies"
    )
    invalid_df = members_df.filter("digest IS NULL").select(
        "vec_id", F.lit(0), "vec_id"
    )
    labelled_df = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return labelled_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
