"""Many-to-one joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions, is_skew_join_enabled
from tillhouse.storage.scratch import materialize

HOT_KEYS = 4096


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with salting for keys that would fill several partitions, replicating their `table` rows.

    There are fewer such keys than shuffle partitions, so their list can be broadcast.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_uses"))
    fraction = F.col("_uses") / counts.agg(F.sum("_uses")).scalar()
    salts = counts.select(
        *keys,
        F.ceil(fraction * get_shuffle_partitions(rows.sparkSession)).alias("_salts"),
    )
    hot_keys = F.broadcast(materialize(salts.filter("_salts > 1")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _null_safe_join(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _null_safe_join(salted_rows, replicated_table, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key, using null-safe equality.

    No join hint is set, so Spark broadcasts `table` only if its measured size is small. Otherwise
    adaptive query execution (AQE) splits skewed partitions, but only if both sides come directly
    from a shuffle, which a table just aggregated on the join key does not. The null-safe
    comparison hashes differently from the plain key, which forces that shuffle on `table`.

    If skew join optimization is disabled, inner and left joins count the keys first and salt the
    hot ones. The result is the same.
    """
    if how in ("inner", "left") and not is_skew_join_enabled(rows.sparkSession):
        return _salted_join(rows, table, keys, how)
    return _null_safe_join(rows, table, keys, how)


def skew_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, uses: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left lookup join on a materialized table with per-key row counts in column `uses`.

    The `HOT_KEYS` most frequent keys are broadcast, so their rows avoid a shuffle. Only the remaining
    rows are shuffled, and none of their keys accounts for more than 1 / `HOT_KEYS` of all rows.
    Does not require adaptive query execution.
    """
    if table.count() <= HOT_KEYS:
        return _null_safe_join(rows, F.broadcast(table), [key], how)
    hot_keys = F.broadcast(table.orderBy(F.desc(uses), key).limit(HOT_KEYS))
    cold_rows = _null_safe_join(rows, hot_keys, [key], "left_anti")
    return _null_safe_join(rows, hot_keys, [key], "inner").unionByName(
        _null_safe_join(cold_rows, table, [key], how)
    )


def with_totals(
    rows: DataFrame, value_col: str, totals: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add sums of `value_col`; `totals` maps each new column to its grouping keys, if any.

    Aggregates and joins back, because a window would move an entire group into one task.
    """
    materialized = result = materialize(rows)
    for name, keys in totals.items():
        sums = materialized.groupBy(*keys).agg(F.sum(value_col).alias(name))
        result = (
            lookup_join(result, sums, *keys)
            if keys
            else result.withColumn(name, sums.scalar())
        )
    return result
