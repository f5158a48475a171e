"""Profiles of the raw Bronze data, for detecting broken or changed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import as_column
from tillhouse.functions.numbers import has_wrong_decimal_mark, to_money, total
from tillhouse.functions.text import clean_text
from tillhouse.model.silver import (
    LINE_ATTRIBUTES,
    MONEY_KEYS,
    clean_meta_key,
    id_column,
)
from tillhouse.sources.datasets import LOADER_COLUMNS

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def meta_key_profile(meta: DataFrame) -> DataFrame:
    """Profile each cleaned metadata key, including the number of lines where its value was overwritten.

    Values are compared by 64-bit hash to avoid shuffling long text.
    """
    value = F.col("meta_value")
    hashed_meta = meta.select(
        clean_meta_key("meta_key").alias("meta_key"),
        id_column(meta, "order_item_id").alias("order_item_id"),
        F.length(value).cast("long").alias("length"),
        F.when(value.isNotNull(), F.xxhash64(clean_text("meta_value"))).alias("hash"),
    )
    line_stats = hashed_meta.groupBy("meta_key", "order_item_id").agg(
        F.count("*").alias("rows"),
        F.count("length").alias("values"),
        F.max("length").alias("length"),
        (F.min("hash") != F.max("hash")).alias("overwritten"),
    )
    has_line_id = F.col("order_item_id").isNotNull()
    return line_stats.groupBy("meta_key").agg(
        F.col("meta_key").isin(*LINE_ATTRIBUTES).eqNullSafe(True).alias("is_kept"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("values")).alias("null_values"),
        F.max("length").alias("longest_value"),
        F.count_if(has_line_id).alias("line_count"),
        F.count_if(has_line_id & F.col("overwritten")).alias("overwritten_lines"),
        F.max(F.when(has_line_id, F.col("rows")).otherwise(0)).alias(
            "max_rows_per_line"
        ),
    )


def classify_money_formats(meta: DataFrame, assignments: DataFrame) -> DataFrame:
    """Classify raw amounts as missing, unparsable, dot_decimal or regular, and summarise by field.

    A dot_decimal amount such as `19.95` is parsed as 1995; `overstated_by` sums the resulting error.
    """
    meta_fields = meta.select(clean_meta_key("meta_key"), "meta_value").toDF(
        "field_name", "text"
    )
    line_amounts = meta_fields.filter(F.col("field_name").isin(*MONEY_KEYS))
    amounts = line_amounts.union(
        assignments.select(F.lit("total_value"), "total_value")
    )
    # Prices repeat, so aggregate first and parse each distinct string once.
    value_counts = amounts.groupBy("field_name", "text").count()
    value_form = (
        F.when(F.col("text").isNull(), "missing")
        .when(F.col("parsed").isNull(), "unparsable")
        .when(has_wrong_decimal_mark("text"), "dot_decimal")
        .otherwise("regular")
    )
    overstatement = (F.col("parsed") - to_money("text", decimal_mark=".")) * F.col(
        "count"
    )
    return (
        value_counts.withColumn("parsed", to_money("text"))
        .withColumn("value_form", value_form)
        .groupBy("field_name", "value_form")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.col("parsed") * F.col("count")).alias("parsed_sum"),
            total(overstatement, where=F.col("value_form") == "dot_decimal").alias(
                "overstated_by"
            ),
        )
    )


def column_profile(bronze: DataFrame, table: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for each exported column in one pass."""
    profiles = []
    for name in bronze.drop(*LOADER_COLUMNS).columns:
        value = as_column(name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        profiles.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return bronze.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
