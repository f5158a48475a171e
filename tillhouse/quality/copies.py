"""Verifying that one table is an exact copy of another, without shuffling what they agree on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import as_column
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

ROWS_PER_BLOCK = 64


def _differing_blocks(both: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """The blocks in which the rows of the two sides differ in number or in the sum of their hashes."""
    # The hash passes over nulls, so it is told where they are. Its halves are summed apart, to fit.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    terms = [F.lit(1), F.shiftright("_hash", 32), F.col("_hash").bitwiseAND(0xFFFFFFFF)]
    is_unbalanced = F.greatest(*(F.sum(term * F.col("_side")) != 0 for term in terms))
    blocks = (
        both.withColumn("_hash", row_hash)
        .groupBy("_block")
        .agg(is_unbalanced.alias("_differs"))
    )
    return blocks.filter("_differs").select("_block")


def copy_differences(
    source: DataFrame, copy: DataFrame, stored_by: str = "row_no"
) -> DataFrame:
    """Each distinct whole row that the two tables hold a different number of times.

    Blocks of rows with neighbouring values of the integer column `stored_by` are first compared by
    64-bit checksum. Only the rows of blocks that differ are then shuffled and compared in full.
    """
    if sorted(source.dtypes) != sorted(copy.dtypes):
        raise ValueError(
            f"the copy has the columns {copy.dtypes}, its source {source.dtypes}"
        )
    columns = [as_column(name) for name in source.columns]
    sides = source.withColumn("_side", F.lit(1)).unionByName(
        copy.withColumn("_side", F.lit(-1))
    )
    both = sides.withColumn("_block", F.expr(f"{stored_by} div {ROWS_PER_BLOCK}"))
    suspects = lookup(
        both, materialize(_differing_blocks(both, columns)), "_block", how="left_semi"
    )
    counts = suspects.groupBy(*columns).agg(
        F.expr("count_if(_side > 0) AS source_count"),
        F.expr("count_if(_side < 0) AS copy_count"),
    )
    return counts.filter("source_count != copy_count")
