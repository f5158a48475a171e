"""Referential integrity checks for the star schema. An orphan is a fact row with a null or unmatched key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import explode_variants, union_all


@dataclass(frozen=True)
class Relationship:
    """A fact table's foreign key and the dimension it references."""

    fact: str
    key: str
    dimension: str

    @property
    def name(self) -> str:
        return f"{self.fact} → {self.dimension}"


DIMENSION_KEYS = {
    "dim_order": "order_id",
    "dim_time": "time_id",
    "dim_staff": "staff_id",
}
RELATIONSHIPS = (
    Relationship("fact_order_items", "order_id", "dim_order"),
    Relationship("fact_orders_time", "order_id", "dim_order"),
    Relationship("fact_staff_orders", "order_id", "dim_order"),
    Relationship("fact_orders_time", "time_id", "dim_time"),
    Relationship("fact_staff_orders", "assignment_time_id", "dim_time"),
    Relationship("fact_staff_orders", "staff_id", "dim_staff"),
)
# Columns that identify a row in the orphan log, and the subset that each fact table provides.
TRACE_COLUMNS = ["order_id", "order_item_id", "staff_id", "event_time"]
_TRACE_EXPRESSIONS = {
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_orders_time": ["order_id", "order_timestamp AS event_time"],
    "fact_staff_orders": ["order_id", "staff_id", "assignment_timestamp AS event_time"],
}


def _dimension_index(name: str) -> int:
    return list(DIMENSION_KEYS).index(name)


def _relationship_name() -> Column:
    return F.get(F.lit([rel.name for rel in RELATIONSHIPS]), "link").alias(
        "relationship"
    )


def _select_foreign_keys(
    warehouse: Warehouse, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return one row per fact row and foreign key, scanning each fact table once.

    Relationships and dimensions are encoded as indexes (`link` and `dimension`) to reduce shuffle size.
    """
    foreign_key_dfs = []
    for fact, trace_exprs in _TRACE_EXPRESSIONS.items():
        variants = [
            {
                "link": index,
                "dimension": _dimension_index(rel.dimension),
                "key": F.col(rel.key),
            }
            for index, rel in enumerate(relationships)
            if rel.fact == fact
        ]
        if variants:
            foreign_key_dfs.append(
                warehouse.keys_of(fact).select(
                    explode_variants(variants), *map(F.expr, trace_exprs)
                )
            )
    return union_all(foreign_key_dfs)


def _select_dimension_keys(
    warehouse: Warehouse, relationships: Sequence[Relationship]
) -> DataFrame:
    return union_all(
        warehouse[name].selectExpr(
            f"{_dimension_index(name)} AS dimension", f"{DIMENSION_KEYS[name]} AS key"
        )
        for name in sorted({rel.dimension for rel in relationships})
    )


def integrity_summary(
    warehouse: Warehouse, relationships: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Count the fact rows and orphans for each relationship.

    Foreign keys are matched to dimension keys in one aggregation instead of one anti join per
    relationship, so each table is read once and hot keys are pre-aggregated before the shuffle.
    """
    keys = union_all(
        [
            _select_foreign_keys(warehouse, relationships),
            _select_dimension_keys(warehouse, relationships),
        ]
    )
    indexes = range(len(relationships))
    key_counts = keys.groupBy("dimension", "key").agg(
        F.expr("bool_and(link IS NOT NULL) AS is_unknown"),
        *(F.expr(f"count_if(link = {n}) AS uses_{n}") for n in indexes),
    )
    counts = key_counts.agg(
        *(total(f"uses_{n}").alias(f"rows_{n}") for n in indexes),
        *(
            total(f"uses_{n}", where=F.col("is_unknown")).alias(f"orphans_{n}")
            for n in indexes
        ),
    )
    return counts.select(
        explode_variants(
            {
                "relationship": rel.name,
                "fact_rows": F.col(f"rows_{n}"),
                "orphans": F.col(f"orphans_{n}"),
            }
            for n, rel in enumerate(relationships)
        )
    )


def orphan_rows(warehouse: Warehouse) -> DataFrame:
    """Return each orphan row with its trace columns, once per relationship it violates."""
    foreign_keys = _select_foreign_keys(warehouse, RELATIONSHIPS)
    dimension_keys = _select_dimension_keys(warehouse, RELATIONSHIPS)
    orphans = lookup_join(
        foreign_keys, dimension_keys, "dimension", "key", how="left_anti"
    )
    return orphans.select(
        _relationship_name(), F.col("key").alias("missing_key"), *TRACE_COLUMNS
    )


def find_missing_keys(warehouse: Warehouse) -> DataFrame:
    """Return the foreign key values, including null, missing from their dimension, with row counts."""
    key_counts = (
        _select_foreign_keys(warehouse, RELATIONSHIPS)
        .groupBy("link", "dimension", "key")
        .count()
    )
    missing_keys = lookup_join(
        key_counts,
        _select_dimension_keys(warehouse, RELATIONSHIPS),
        "dimension",
        "key",
        how="left_anti",
    )
    report = missing_keys.select(_relationship_name(), "key", "count")
    return report.toDF("relationship", "missing_key", "orphan_rows")


def preview_orphans(orphans: DataFrame, size: int) -> DataFrame:
    """Return the first `size` orphans per relationship. Each task applies the limit before the shuffle."""
    window = Window.partitionBy("relationship").orderBy(
        *map(F.asc_nulls_last, TRACE_COLUMNS)
    )
    ranked = orphans.select(
        "relationship",
        F.row_number().over(window).alias("preview_no"),
        "missing_key",
        *TRACE_COLUMNS,
    )
    return ranked.filter(F.col("preview_no") <= size)


def find_missing_hours(df: DataFrame, key: str, dim_time: DataFrame) -> DataFrame:
    """Return the non-null hour keys in `df` missing from `dim_time`, with row count and total value."""
    hourly_totals = df.groupBy(F.col(key).alias("time_id")).agg(
        F.count("*").alias("row_count"), total("total_value").alias("amount")
    )
    return hourly_totals.filter("time_id IS NOT NULL").join(
        dim_time, "time_id", "left_anti"
    )
