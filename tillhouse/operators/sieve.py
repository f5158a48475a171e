"""Bitmap pre-filter for keys shared across groups, so all other rows can skip an exact comparison.

Like a Bloom filter, it allows false positives but no false negatives. Each word covers 64 consecutive
keys, so the more tightly clustered a group's keys are, the fewer rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are hashed into this many slots, which caps the bitmap at 16 MB regardless of table size.
SLOTS = 1 << 20


def _word_index(key: Column) -> Column:
    return F.shiftright(F.coalesce(key, F.lit(0)).cast("long"), 6)


def _bit_mask(key: Column) -> Column:
    bit_index = F.coalesce(key, F.lit(0)).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _slot(scope: Column, word_index: Column) -> Column:
    return F.pmod(F.xxhash64(scope.cast("long"), word_index), F.lit(SLOTS))


def build_shared_key_bitmap(
    rows: DataFrame, scope: Column, key: Column, group: Column
) -> DataFrame:
    """Build a bitmap of the integer keys that occur in multiple groups within the same numeric `scope`.

    A null group counts as a separate group, and a null key is treated as 0.
    """
    words = rows.groupBy(
        scope.alias("scope"), _word_index(key).alias("word"), group.alias("group")
    ).agg(F.bit_or(_bit_mask(key)).alias("bits"))
    window = (
        Window.partitionBy("word", "scope")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = words.withColumn(
        "again", F.bit_or("bits").over(window).bitwiseAND(F.col("bits"))
    )
    slot = _slot(F.col("scope"), F.col("word"))
    return (
        overlaps.filter("again != 0")
        .groupBy(slot.alias("_slot"))
        .agg(F.bit_or("again").alias("_bits"))
    )


def probe_bitmap(
    rows: DataFrame, scope: Column, key: Column, bitmap: DataFrame
) -> tuple[DataFrame, Column]:
    """Return `rows` left joined to a `build_shared_key_bitmap` result, and a possible-match condition."""
    with_slots = rows.join(
        F.broadcast(bitmap), _slot(scope, _word_index(key)) == bitmap["_slot"], "left"
    )
    return (
        with_slots,
        F.coalesce(bitmap["_bits"], F.lit(0)).bitwiseAND(_bit_mask(key)) != 0,
    )
