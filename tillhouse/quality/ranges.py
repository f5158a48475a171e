"""Range checks for numeric columns. Bounds are inclusive and nulls are ignored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError

Bounds = Mapping[str, tuple[float, float]]

EXPECTED_RANGES: Mapping[str, Bounds] = {
    "fact_order_items": {
        "quantity": (1, 100),
        "line_total": (0, 5000),
        "unit_price": (0, 1000),
    },
    "dim_order": {"num_items": (0, 500), "total_value": (0, 10000)},
    "dim_time": {"order_month": (1, 12), "order_hour": (0, 23)},
}


def range_report(df: DataFrame, bounds: Bounds, table: str) -> DataFrame:
    """Compute the min, max and out-of-range counts for each column in `bounds` in one pass."""
    checks = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked"),
            F.count_if(F.col(name) < low).alias("too_low"),
            F.count_if(F.col(name) > high).alias("too_high"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name, (low, high) in bounds.items()
    ]
    report = df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
    return report.withColumn("passed", F.expr("too_low = 0 AND too_high = 0"))


def require_in_range(df: DataFrame, bounds: Bounds, table: str) -> None:
    """Raise `DataQualityError` if any value is outside its column's bounds."""
    failed_columns = [
        row.column_name
        for row in range_report(df, bounds, table).collect()
        if not row.passed
    ]
    if failed_columns:
        errors = [
            f"{name} leaves {bounds[name][0]} to {bounds[name][1]}"
            for name in failed_columns
        ]
        raise DataQualityError(f"{table}: {'; '.join(errors)}")
