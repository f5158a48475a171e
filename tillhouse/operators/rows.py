"""Helpers for deduplicating, unioning, exploding and formatting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def first_of(columns: Iterable[str], order_by: str) -> list[Column]:
    """Build aggregates that take `columns`, including nulls, from a group's row with the lowest `order_by`."""
    return [F.min_by(name, order_by).alias(name) for name in columns]


def last_of(columns: Iterable[str], order_by: str) -> list[Column]:
    """Build aggregates that take `columns`, including nulls, from a group's row with the highest `order_by`."""
    return [F.max_by(name, order_by).alias(name) for name in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_no"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row. `order_by` must be unique within a key.

    Uses an aggregation, so duplicates of a hot key are reduced before the shuffle, and columns
    that are unused downstream are never scanned or parsed.
    """
    return df.groupBy(*keys).agg(
        *first_of([c for c in df.columns if c not in keys], order_by)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per variant, a mapping of names to columns or literals."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so filters do not recompute them.

    Catalyst pushes a filter below a projection by copying its expressions, but not below a generator.
    """
    return df.select("*", explode_variants([columns]))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply last, after all sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
