"""Slowly changing dimension (SCD Type 2) versions, inferred from observed attribute values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError


def count_monthly_values(
    df: DataFrame, key: str, value_col: str, date_col: Column | str
) -> DataFrame:
    """Count rows per key, `month` and value, returning the count as `votes`."""
    counts = df.groupBy(key, F.trunc(date_col, "month").alias("month"), value_col).agg(
        F.count("*").alias("votes")
    )
    return counts.filter("month IS NOT NULL")


def build_scd2_versions(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build SCD Type 2 versions per key; `valid_to` is exclusive, and null for the current version.

    Each month takes its most frequent value from `count_monthly_values`, or the lowest on a tie.
    Inactive months do not close a version. The windows process one row per key and month, regardless
    of how many source rows a key has.
    """
    modes = counts.groupBy(key, "month").agg(
        F.min_by(value_col, F.struct(-F.col("votes"), value_col)).alias(value_col)
    )
    month_window = Window.partitionBy(key).orderBy("month")
    changes = modes.withColumns(
        {
            "changed": ~F.lag(value_col)
            .over(month_window)
            .eqNullSafe(F.col(value_col)),
            "month_no": F.row_number().over(month_window),
            "months": F.count("*").over(Window.partitionBy(key)),
        }
    ).filter("changed")
    valid_to = F.lead("month").over(month_window)
    next_month_no = F.coalesce(
        F.lead("month_no").over(month_window), F.col("months") + 1
    )
    return changes.select(
        key,
        F.row_number().over(month_window).alias("version_no"),
        value_col,
        F.col("month").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_month_no - F.col("month_no")).alias("active_months"),
    )


def require_disjoint_versions(versions: DataFrame, key: str) -> None:
    """Raise `DataQualityError` if any key has versions with overlapping validity intervals."""
    next_start = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    overlaps = versions.withColumn("next_start", next_start).filter(
        "next_start IS NOT NULL AND (valid_to IS NULL OR valid_to > next_start)"
    )
    if example := overlaps.first():
        raise DataQualityError(f"the versions of {key} {example[key]} overlap")
