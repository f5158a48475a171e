"""Ranks, running sums and exact quantiles, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.control import join_control_table
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

VALUES_PER_BLOCK = 1 << 16


def running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add each measure's cumulative sum as `running_<name>` and its grand total as `grand_<name>`.

    `order_by` must have no ties. Rows are range-partitioned and the partitions are summed in parallel.
    Only the partition totals are collected to the driver, at most one row per shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    sums = F.struct(*(total(measure).alias(name) for name, measure in measures.items()))
    summary = partitioned.groupBy("_slice").agg(sums.alias("sums"))
    subtotals = sorted(summary.collect())
    offsets = list(
        zip(
            *(
                accumulate([row.sums[name] for row in subtotals], initial=0)
                for name in measures
            )
        )
    )
    sums_type = summary.schema["sums"].dataType.simpleString()
    with_offsets = join_control_table(
        partitioned,
        [
            (row["_slice"], offset, offsets[-1])
            for row, offset in zip(subtotals, offsets)
        ],
        f"_slice int, _before {sums_type}, _grand {sums_type}",
        "_slice",
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = []
    for name, measure in measures.items():
        running = F.col("_before")[name] + F.coalesce(
            F.sum(measure).over(window), F.lit(0)
        )
        total_cols += [
            running.alias(f"running_{name}"),
            F.col("_grand")[name].alias(f"grand_{name}"),
        ]
    return with_offsets.select(*rows.columns, *total_cols)


def with_global_rank(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    running: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number as `rank_col`. `order_by` must have no ties.

    If `running` names a column, also add its `running_total` in the same order and its `grand_total`.
    """
    measures = {"total": F.col(running)} if running else {}
    ranked = running_totals(rows, order_by, rows_seen=F.lit(1), **measures)
    return ranked.withColumnRenamed("running_rows_seen", rank_col).drop(
        "grand_rows_seen"
    )


def describe_integers(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's `row_count`, and the `value_count`, `mean` and exact quantiles of non-null integers.

    Quantile q of n values is the value at rank ceil(q * n) in ascending order (nearest-rank method).
    Ranks are cumulative counts over a histogram, within blocks of adjacent values and then across
    blocks, so window size depends on the range of the values and never on the row count.
    """
    histogram = rows.groupBy(*keys, value_col).agg(
        F.count("*").alias("_rows"), F.count(value_col).alias("_values")
    )
    histogram = materialize(
        histogram.withColumn("_block", F.floor(F.col(value_col) / VALUES_PER_BLOCK))
    )
    key_window = Window.partitionBy(*keys)
    blocks = histogram.groupBy(*keys, "_block").agg(F.sum("_values").alias("_size"))
    offsets = blocks.select(
        *keys,
        "_block",
        (F.sum("_size").over(key_window.orderBy("_block")) - F.col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(key_window).alias("_all"),
    )
    rank_in_block = F.sum("_values").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    with_offsets = lookup_join(
        histogram.withColumn("_in_block", rank_in_block), offsets, *keys, "_block"
    )
    cumulative_count = F.col("_before") + F.col("_in_block")

    def compute_quantile(q: Fraction) -> Column:
        reaches_rank = cumulative_count * q.denominator >= F.col("_all") * q.numerator
        return F.min(F.when(reaches_rank, F.col(value_col)))

    value_sum = F.sum(F.col(value_col).cast("decimal(19,0)") * F.col("_values"))
    return with_offsets.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("value_count"),
        safe_divide(value_sum, F.sum("_values")).alias("mean"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
    )
