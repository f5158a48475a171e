"""Monthly cohort analysis of customers, grouped by first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import period_number
from tillhouse.operators.series import DateSpan


def compute_lifetime_value(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative value per customer for each cohort, up to the latest month.

    A cohort is the customers in a segment who made their first purchase in the same month. Purchases are
    pre-aggregated to one row per customer and month, so window partitions are bounded by the number of months.
    """
    customer_months = purchases.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    with_cohort = with_cohort.join(customers, "customer_id", "left")
    first_month = period_number("cohort_month", "month")
    month_offset = (period_number("month", "month") - first_month).alias("active_no")
    active_months = with_cohort.groupBy("segment", "cohort_month", month_offset).agg(
        F.count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )

    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy("segment", "cohort_month").orderBy("active_no")
    max_month_offset = (
        period_number(F.lit(DateSpan.of(purchases).last), "month") - first_month
    )
    month_ranges = active_months.withColumns(
        {
            "cohort_size": F.first("active_customers").over(cohort_window),
            "so_far": F.sum("revenue").over(cohort_window),
            "until_no": F.coalesce(
                F.lead("active_no").over(cohort_window) - 1, max_month_offset
            ),
        }
    )
    metrics = ["active_customers", "order_count", "revenue"]
    dense_months = month_ranges.withColumn(
        "month_no", F.explode(F.sequence("active_no", "until_no"))
    )
    return dense_months.withColumns(
        {m: F.expr(f"IF(month_no = active_no, {m}, 0)") for m in metrics}
    ).select(
        "segment",
        "cohort_month",
        F.col("month_no").cast("int"),
        "cohort_size",
        *metrics,
        safe_divide("active_customers", "cohort_size").alias("retention"),
        safe_divide("so_far", "cohort_size").alias("value_per_customer"),
    )
