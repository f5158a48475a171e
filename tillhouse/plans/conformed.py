"""Publish a star schema with unique grains and valid foreign keys, quarantining fact rows that violate them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError
from tillhouse.model import gold
from tillhouse.model.publish import write_model_tables
from tillhouse.model.warehouse import GOLD_TABLES, SHARED_SILVER, Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_all
from tillhouse.plans.daily import INTEGRITY_SUMMARY
from tillhouse.plans.reports import sum_amount
from tillhouse.quality.integrity import DIMENSION_KEYS, RELATIONSHIPS, integrity_summary
from tillhouse.quality.keys import UNIQUE_KEYS, require_unique
from tillhouse.session import run_in_parallel
from tillhouse.storage.files import join_path, literal_path
from tillhouse.storage.lake import AUDIT, GOLD, QUARANTINE, Lake
from tillhouse.storage.scratch import Scratch

PUBLISHED, REPEATED = "published", "repeated"
# Outcome for a row whose foreign key is missing from a dimension. The first match takes precedence.
ORPHAN_OUTCOMES = {
    "dim_order": "no_order",
    "dim_staff": "no_staff",
    "dim_time": "no_time",
}
FACT_TABLES = [name for name in GOLD_TABLES if name not in DIMENSION_KEYS]


def _build_facts_with_source_row(
    warehouse: Warehouse, scratch: Scratch
) -> dict[str, DataFrame]:
    """Build the unvalidated fact tables, with each row's lowest source `row_no` as `_source_row`.

    Each table is read twice, for its keys and for its rows, so the aggregated one is materialized. Order
    items are not joined to their metadata yet, because no check needs it.
    """
    items = warehouse.silver_order_items.withColumn("_source_row", F.col("row_no"))
    posts = warehouse.silver_posts.groupBy("order_id", "order_timestamp")
    first_posts = posts.agg(F.min("row_no").alias("_source_row"))
    assignments = warehouse.silver_staff_assignment.withColumnRenamed(
        "row_no", "_source_row"
    )
    return {
        "fact_order_items": items,
        "fact_orders_time": scratch.materialize(
            gold.fact_orders_time(first_posts, "_source_row")
        ),
        "fact_staff_orders": gold.fact_staff_orders(assignments, "_source_row"),
    }


def _flag_orphans(
    warehouse: Warehouse,
    df: DataFrame,
    foreign_keys: Mapping[str, str],
    grouped_by: Sequence[str] = (),
) -> DataFrame:
    """Add a `_not_in_<dimension>` flag per foreign key, true where the dimension has no matching row."""
    for dimension, key in foreign_keys.items():
        dim_keys = (
            warehouse[dimension]
            .select(DIMENSION_KEYS[dimension], F.lit(True))
            .toDF(key, "_known_key")
        )
        # Rows grouped by the join key alone are unique and partitioned on it, so there is no skew or extra shuffle.
        joined = (
            df.join(dim_keys, key, "left")
            if list(grouped_by) == [key]
            else lookup_join(df, dim_keys, key)
        )
        df = joined.withColumn(f"_not_in_{dimension}", F.isnull("_known_key")).drop(
            "_known_key"
        )
    return df


def _orphan_outcome(dimensions: Collection[str]) -> Column:
    """Return the outcome for a row flagged as an orphan of any of `dimensions`, otherwise null."""
    cases = [
        F.when(F.col(f"_not_in_{name}"), ORPHAN_OUTCOMES[name])
        for name in ORPHAN_OUTCOMES
        if name in dimensions
    ]
    return F.coalesce(*cases, F.lit(None))


def _with_outcomes(warehouse: Warehouse, fact: str, df: DataFrame) -> DataFrame:
    """Classify the rows of a fact table, adding `outcome` and dropping `_source_row`.

    The grain is validated on its key columns alone. Only orphan or duplicate keys are joined back to the full rows.
    """
    grain = UNIQUE_KEYS[fact]
    foreign_keys = {rel.dimension: rel.key for rel in RELATIONSHIPS if rel.fact == fact}
    grain_keys = {
        dimension: key for dimension, key in foreign_keys.items() if key in grain
    }
    other_keys = {
        dimension: key for dimension, key in foreign_keys.items() if key not in grain
    }

    flagged = _flag_orphans(warehouse, df, other_keys)
    first_row = F.min(
        F.when(_orphan_outcome(other_keys).isNull(), F.col("_source_row"))
    ).alias("_first_row")
    key_stats = flagged.groupBy(*grain).agg(
        first_row, (F.count("*") > 1).alias("_repeats")
    )
    is_violation = _orphan_outcome(grain_keys).isNotNull() | F.col("_repeats")
    violations = (
        _flag_orphans(warehouse, key_stats, grain_keys, grain)
        .filter(is_violation)
        .drop("_repeats")
    )

    dedup_outcome = F.when(
        F.col("_source_row") > F.col("_first_row"), REPEATED
    ).otherwise(PUBLISHED)
    classified = lookup_join(flagged, violations, *grain).withColumn(
        "outcome", F.coalesce(_orphan_outcome(foreign_keys), dedup_outcome)
    )
    return classified.drop(
        "_source_row",
        "_first_row",
        *(f"_not_in_{dimension}" for dimension in foreign_keys),
    )


def _write_by_outcome(classified: DataFrame, fact: str, path: str) -> DataFrame:
    """Write a fact table once, partitioned by outcome, so published files can be promoted to Gold without a rewrite.

    A partitioned write sorts its rows. Rebalancing keeps that sort small and out of the join tasks.
    """
    grain = UNIQUE_KEYS[fact]
    sorted_df = classified.hint("rebalance", *grain).sortWithinPartitions(
        "outcome", *grain
    )
    sorted_df.write.partitionBy("outcome").parquet(path)
    return classified.sparkSession.read.schema(classified.schema).parquet(
        literal_path(path)
    )


def _require_unique_fact_keys(warehouse: Warehouse, lake: Lake) -> None:
    summary = lake.write(AUDIT, INTEGRITY_SUMMARY, integrity_summary(warehouse))
    if violation := summary.filter("orphans > 0").first():
        raise DataQualityError(
            f"{violation.relationship}: {violation.orphans} orphans were published"
        )
    run_in_parallel(
        lake.spark,
        lambda fact: require_unique(warehouse[fact], UNIQUE_KEYS[fact], fact),
        FACT_TABLES,
    )


def publish(warehouse: Warehouse, lake: Lake) -> None:
    """Validate all fact rows and quarantine the failures, then write and audit the six Gold tables."""
    with Scratch(lake.spark) as scratch, Scratch(lake.spark, lake.base_dir) as staging:

        def materialize_dimension(name: str) -> None:
            warehouse[name] = scratch.materialize(warehouse[name])

        def validate_and_stage(fact: str) -> None:
            classified = _with_outcomes(warehouse, fact, unvalidated_facts[fact])
            if fact == "fact_order_items":
                classified = gold.fact_order_items(
                    classified, warehouse.silver_order_itemmeta
                )
            staged = _write_by_outcome(
                classified, fact, join_path(staging.folder, fact)
            )
            lake.save(QUARANTINE, fact, staged.filter(F.col("outcome") != PUBLISHED))
            warehouse[fact] = staged.filter(F.col("outcome") == PUBLISHED).drop(
                "outcome"
            )

        def promote_to_gold(fact: str) -> None:
            published_path = join_path(staging.folder, fact, f"outcome={PUBLISHED}")
            lake.adopt(GOLD, fact, published_path, warehouse[fact].schema)
            warehouse[fact] = lake.read(GOLD, fact)

        write_model_tables(
            warehouse,
            lake,
            [name for name in SHARED_SILVER if name not in warehouse.stored],
        )
        run_in_parallel(lake.spark, materialize_dimension, DIMENSION_KEYS)
        unvalidated_facts = _build_facts_with_source_row(warehouse, scratch)
        run_in_parallel(lake.spark, validate_and_stage, FACT_TABLES)
        write_model_tables(warehouse, lake, DIMENSION_KEYS)
        run_in_parallel(lake.spark, promote_to_gold, FACT_TABLES)
    _require_unique_fact_keys(warehouse, lake)


def describe_outcomes(lake: Lake) -> DataFrame:
    """Return the row count, distinct order and hour counts, and total amount per stored table and outcome."""
    reports = []
    for name in GOLD_TABLES:
        df = lake.read(GOLD, name).withColumn("outcome", F.lit(PUBLISHED))
        if name in FACT_TABLES:
            df = df.unionByName(lake.read(QUARANTINE, name))
        df = df.withColumnRenamed("assignment_time_id", "time_id")
        distinct_counts = [
            (
                F.count_distinct(key)
                if key in df.columns
                else F.lit(None).cast("bigint")
            ).alias(metric)
            for key, metric in (("order_id", "order_count"), ("time_id", "hour_count"))
        ]
        agg_exprs = [
            F.count("*").alias("row_count"),
            *distinct_counts,
            sum_amount(name).alias("amount"),
        ]
        reports.append(
            df.groupBy(F.lit(name).alias("table_name"), "outcome").agg(*agg_exprs)
        )
    return union_all(reports)
