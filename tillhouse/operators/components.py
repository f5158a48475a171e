"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import explode_variants
from tillhouse.storage.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    return lookup_join(edges, min_nodes, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    src_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_nodes, "high")
        .select(src_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        explode_variants(
            [
                {"node": F.col("high"), "leaf": True},
                {"node": F.col("low"), "leaf": False},
            ]
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("leaf") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node of its component. Roots are omitted."""
    oriented = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    scratch = Scratch(df.sparkSession)
    edges = scratch.materialize(oriented.filter("high > low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.materialize(_small_star(_large_star(edges)))
        scratch.release(previous_edges)
    return edges.toDF("node", "root")
