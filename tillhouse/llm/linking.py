"""Cluster near duplicates from candidate cells without materializing a row per pair.

A node is a distinct value, such as a fingerprint, that represents all its exact duplicates. A cell is
a bucket of nodes that must be compared. Large cells are split into slices, and each pair of slices is
compared in a tile of bounded size. Each task reduces the links in its tiles to one row per node.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Batches, map_batches, chunk_by_size
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_lookup_join
from tillhouse.storage.scratch import Scratch

NODES_PER_SLICE = 512
# Size budget, in pairs, for the tiles a task processes at once, and the overhead charged per member.
PAIRS_PER_SLAB, PAIRS_PER_MEMBER = 1 << 20, 128


class Comparison(Protocol):
    """Two-stage link test for the members of a chunk of tiles, which are identified by index."""

    def screen(self, rows: slice, columns: slice) -> np.ndarray:
        """Return a candidate mask for one tile that is false where a pair is definitely not linked."""

    def confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return which candidate pairs are links. A pair may be accepted in only one of its shared cells."""


ComparisonFactory = Callable[[pa.StructArray], Comparison]


def slice_cells(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the entries (`node`, `cell`, `clique`) of cells that need comparisons and assign each a `slice`.

    Nodes in the same non-null `clique` are known to be linked. A cell's largest clique is assigned to
    its last slices, which need not be compared with each other: each entry is compared only with the
    first `partners` slices.
    """
    singletons = entries.filter("clique IS NULL").select("cell", "clique", F.lit(1))
    clique_sizes = (
        entries.filter("clique IS NOT NULL")
        .groupBy("cell", "clique")
        .count()
        .union(singletons)
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    cells = clique_sizes.groupBy("cell").agg(
        F.sum("count").alias("nodes"),
        F.coalesce(largest_clique["count"], F.lit(0)).alias("settled"),
        largest_clique["clique"].alias("settled_clique"),
    )
    cells_to_compare = scratch.materialize(cells.filter("nodes > greatest(1, settled)"))
    n_other_slices = F.ceil((F.col("nodes") - F.col("settled")) / NODES_PER_SLICE)
    n_clique_slices = F.ceil(F.col("settled") / NODES_PER_SLICE)
    in_largest_clique = F.col("clique") == F.col("settled_clique")
    node_hash = F.xxhash64("node")
    clique_slice = F.when(
        in_largest_clique, n_other_slices + F.pmod(node_hash, n_clique_slices)
    )
    return skew_lookup_join(entries, cells_to_compare, "cell", uses="nodes").select(
        *entries.columns,
        clique_slice.otherwise(F.pmod(node_hash, n_other_slices)).alias("slice"),
        F.when(in_largest_clique, n_other_slices)
        .otherwise(n_other_slices + n_clique_slices)
        .alias("partners"),
    )


def deduplicate_cells(sliced_entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate cells with identical node sets, keeping the lowest `cell`, and materialize the entries.

    Near duplicates share most of their cells. Every pair is still compared in its lowest shared cell.
    """
    entries = scratch.materialize(sliced_entries)
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(salt), "node")) for salt in range(2)))
    cells = entries.groupBy("cell").agg(
        digest.alias("members"), F.count("*").alias("nodes")
    )
    distinct_cells = (
        cells.groupBy("members", "nodes")
        .agg(F.min("cell").alias("cell"))
        .drop("members")
    )
    deduplicated = skew_lookup_join(
        entries, scratch.materialize(distinct_cells), "cell", uses="nodes"
    )
    return scratch.materialize(deduplicated.drop("nodes"))


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, for each of `size` nodes, the lowest node index in its connected component."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _link_chunk(tiles: pa.RecordBatch, comparer: ComparisonFactory) -> pa.RecordBatch:
    """Compare each tile's first `height` members with its last `width`, returning a row per linked node."""
    members = tiles["members"].flatten()
    comparison = comparer(members)
    offsets = np.cumulative_sum(
        tiles["members"].value_lengths().to_numpy(), include_initial=True
    ).tolist()
    left_indices, right_indices = [], []
    heights = tiles["height"].to_pylist()
    widths = tiles["width"].to_pylist()
    for (start, stop), height, width in zip(pairwise(offsets), heights, widths):
        row, column = np.nonzero(
            comparison.screen(slice(start, start + height), slice(stop - width, stop))
        )
        left_indices.append(start + row)
        right_indices.append(stop - width + column)
    pairs = np.array([np.concatenate(left_indices), np.concatenate(right_indices)])
    pairs = pairs[:, pairs[0] < pairs[1]]
    left, right = pairs[:, comparison.confirm(*pairs)]

    nodes, node_index = np.unique(members.field("node").to_numpy(), return_inverse=True)
    copies = members.field("copies").to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, node_index[left], copies[right])
    np.add.at(link_counts, node_index[right], copies[left])
    roots = nodes[
        _find_component_roots(len(nodes), node_index[left], node_index[right])
    ]
    return pa.record_batch(
        {"node": nodes, "root": roots, "linked": link_counts}
    ).filter(link_counts > 0)


def _link_tiles(comparer: ComparisonFactory, batches: Batches) -> Batches:
    for batch in batches:
        height = batch["height"].to_numpy()
        width = batch["width"].to_numpy()
        for chunk in chunk_by_size(
            height * width + PAIRS_PER_MEMBER * (height + width), PAIRS_PER_SLAB
        ):
            yield _link_chunk(batch[chunk], comparer)


def link_slices(
    sliced_entries: DataFrame, comparer: ComparisonFactory, *fields: Column | str
) -> DataFrame:
    """Compare the entries from `slice_cells`, passing `node`, `copies` and `fields` to `comparer`.

    Each output row connects `node` to `root`, and `linked` is a partial count of the rows directly
    linked to that node.
    """
    slice_id = F.col("slice")
    partner_id = F.col("partner")
    member = F.col("member")
    assignments = sliced_entries.select(
        "cell", "slice", "partners", F.struct("node", "copies", *fields).alias("member")
    )
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    slice_pairs = assignments.groupBy(
        "cell",
        F.least(slice_id, partner_id).alias("low"),
        F.greatest(slice_id, partner_id).alias("high"),
    ).agg(
        F.collect_list(F.when(slice_id <= partner_id, member)).alias("rows"),
        F.collect_list(F.when(slice_id > partner_id, member)).alias("columns"),
    )
    tiles = slice_pairs.select(
        F.concat("rows", "columns").alias("members"),
        F.size("rows").alias("height"),
        F.when(F.col("low") == F.col("high"), F.size("rows"))
        .otherwise(F.size("columns"))
        .alias("width"),
    )
    return map_batches(
        tiles, partial(_link_tiles, comparer), "node bigint, root bigint, linked bigint"
    )


def assign_component_ids(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `n_links` and `component_id`, the minimum `first_id` in its connected component, to each node."""
    links = scratch.materialize(links)
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    roots = connected_components(links, "node", "root")
    nodes_with_roots = nodes.join(link_counts, "node", "left").join(
        roots, "node", "left"
    )
    nodes_with_roots = scratch.materialize(
        nodes_with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    components = nodes_with_roots.filter("linked > 0").groupBy("root")
    components = components.agg(
        F.min("first_id").alias("least_id"), F.count("*").alias("nodes")
    )
    return skew_lookup_join(
        nodes_with_roots,
        scratch.materialize(components),
        "root",
        uses="nodes",
        how="left",
    ).select(
        *nodes.columns,
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("least_id", "first_id").alias("component_id"),
    )
