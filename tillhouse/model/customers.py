"""The customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.series import DateSpan

RECENT_DAYS = 90


def dim_customer(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build one row per customer found in either input, as of the latest purchase date overall.

    A customer is `at_risk` when the time since their last purchase exceeds their longest gap between
    purchases. Purchases are pre-aggregated, so the window processes only one row per customer and date.
    """
    as_of_date = F.lit(DateSpan.of(purchases).last)
    daily_totals = purchases.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    with_gaps = daily_totals.withColumn("gap", F.datediff("order_date", previous_date))
    age_days = F.datediff(as_of_date, "order_date")
    customer_metrics = with_gaps.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("lifetime_value"),
        total("amount", where=age_days < RECENT_DAYS).alias("recent_value"),
        total("amount", where=age_days.between(RECENT_DAYS, 2 * RECENT_DAYS - 1)).alias(
            "previous_value"
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("gap").alias("longest_gap_days"),
        (F.min(age_days) > F.max("gap")).alias("at_risk"),
    )
    sum_columns = ["order_count", "lifetime_value", "recent_value", "previous_value"]
    return (
        customers.join(customer_metrics, "customer_id", "full")
        .fillna(0, sum_columns)
        .fillna(False, "at_risk")
    )
