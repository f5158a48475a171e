"""Validation rules for the Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataQualityError
from tillhouse.functions.numbers import total
from tillhouse.functions.times import hour_key
from tillhouse.model import gold, silver
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.rows import union_all
from tillhouse.quality.keys import UNIQUE_KEYS


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level validation rule. `violated` is a Column or SQL predicate that is true for invalid rows.

    The rule passes if there are no violations, or if the violation rate is below `tolerated`.
    """

    name: str
    violated: Column | str
    tolerated: float = 0.0

    @property
    def condition(self) -> Column:
        return (
            F.expr(self.violated) if isinstance(self.violated, str) else self.violated
        )


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness constraint. Every row after the first for a value of `key` is a violation."""

    name: str
    key: Sequence[str]


def check_rules(
    df: DataFrame, *rules: Rule, unique: UniqueRule | None = None
) -> DataFrame:
    """Return one row per rule with its `checked` and `violations` counts and a `passed` flag.

    All rules are evaluated in a single scan of the table.
    """
    count_exprs = [F.count_if(rule.condition).alias(rule.name) for rule in rules]
    group_counts = df.groupBy(*(unique.key if unique else ())).agg(
        F.count("*").alias("_rows"), *count_exprs
    )
    row_count = total("_rows")

    def build_result(name: str, violations: Column, tolerance: float = 0.0) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            row_count.alias("checked"),
            violations.alias("violations"),
            ((violations == 0) | (violations < row_count * tolerance)).alias("passed"),
        )

    results = [build_result(unique.name, row_count - F.count("*"))] if unique else []
    results += [
        build_result(rule.name, total(rule.name), rule.tolerated) for rule in rules
    ]
    return group_counts.agg(F.array(*results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def require_passed(report: DataFrame) -> None:
    """Raise `DataQualityError` listing the failed rules in `report`, if there are any."""
    failed_rules = [
        f"{row.rule_name} ({row.violations} rows)"
        for row in report.collect()
        if not row.passed
    ]
    if failed_rules:
        raise DataQualityError(f"rules broken: {', '.join(sorted(failed_rules))}")


def check_silver_rules(warehouse: Warehouse) -> DataFrame:
    """Validate the four Silver tables."""
    # Unparsable values and missing keys are both null in Silver; the row numbers distinguish them.
    has_unparsable_amount = " OR ".join(
        f"({name} IS NULL AND {name}_row_no IS NOT NULL)"
        for name in silver.MONEY_ATTRIBUTES
    )
    items_report = check_rules(
        warehouse.silver_order_items,
        unique=UniqueRule("item_unique", UNIQUE_KEYS["silver_order_items"]),
    )
    meta_report = check_rules(
        silver.latest_attributes(warehouse.attribute_updates),
        Rule("meta_amounts", has_unparsable_amount),
        Rule("meta_quantity", "quantity < 1"),
        # Shipping and fee lines are expected to have no product.
        Rule("meta_product", "product_id IS NULL", tolerated=0.5),
    )
    assignments_report = check_rules(
        warehouse.silver_staff_assignment,
        Rule("assignment_order", "order_id IS NULL"),
        Rule("assignment_staff", "staff_id IS NULL"),
        Rule("assignment_time", "assignment_timestamp IS NULL"),
        Rule("assignment_value", "total_value < 0"),
        unique=UniqueRule("assignment_unique", UNIQUE_KEYS["silver_staff_assignment"]),
    )
    posts_report = check_rules(
        warehouse.silver_posts,
        Rule("post_time", "order_timestamp IS NULL"),
        unique=UniqueRule("post_unique", UNIQUE_KEYS["silver_posts"]),
    )
    return union_all([items_report, meta_report, assignments_report, posts_report])


def check_fact_rules(warehouse: Warehouse) -> DataFrame:
    """Validate the three fact tables."""
    lines_report = check_rules(
        warehouse.fact_order_items,
        Rule("line_quantity", "quantity < 1"),
        Rule("line_amounts", F.least(*silver.MONEY_ATTRIBUTES) < 0),
        Rule("line_unit_price", "unit_price IS NOT NULL AND quantity < 1"),
        Rule(
            "line_taxed_total",
            "line_tax IS NULL AND total_with_tax IS DISTINCT FROM line_total",
        ),
        unique=UniqueRule("line_unique", UNIQUE_KEYS["fact_order_items"]),
    )
    assignments_report = check_rules(
        warehouse.fact_staff_orders,
        Rule("staff_order_time", "assignment_timestamp IS NULL"),
        Rule("staff_order_value", "total_value < 0"),
        Rule("staff_order_items", "num_items < 1"),
        unique=UniqueRule("staff_order_unique", UNIQUE_KEYS["fact_staff_orders"]),
    )
    order_times_report = check_rules(
        warehouse.fact_orders_time,
        Rule("order_time_valid", "order_timestamp IS NULL"),
        unique=UniqueRule("order_time_unique", UNIQUE_KEYS["fact_orders_time"]),
    )
    return union_all([lines_report, assignments_report, order_times_report])


def check_dimension_rules(warehouse: Warehouse) -> DataFrame:
    """Validate the three dimension tables, including the orders that `dim_order` filters out."""

    def has_wrong_hour_key(timestamp_col: str) -> Column:
        return ~F.col("time_id").eqNullSafe(hour_key(timestamp_col))

    orders_report = check_rules(
        gold.get_first_order_rows(warehouse.silver_staff_assignment),
        Rule("order_time", "order_timestamp IS NULL"),
        Rule("order_time_key", has_wrong_hour_key("order_timestamp")),
        Rule("order_item_count", "num_items < 0"),
        Rule("order_value", "total_value < 0"),
        unique=UniqueRule("order_unique", ["order_id"]),
    )
    staff_report = check_rules(
        warehouse.dim_staff,
        Rule("staff_named", "staff_name_clean IS NULL OR staff_name_clean = ''"),
        Rule(
            "staff_dates", "first_seen_date IS NULL OR first_seen_date > last_seen_date"
        ),
        unique=UniqueRule("staff_unique", ["staff_id"]),
    )
    has_invalid_time_fields = "ts IS NULL OR order_month NOT BETWEEN 1 AND 12 OR order_hour NOT BETWEEN 0 AND 23"
    time_report = check_rules(
        warehouse.dim_time,
        Rule("time_fields", F.expr(has_invalid_time_fields) | has_wrong_hour_key("ts")),
        unique=UniqueRule("time_unique", ["time_id"]),
    )
    return union_all([orders_report, staff_report, time_report])
