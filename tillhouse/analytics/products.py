"""Sales analytics by product, size and colour."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, snap_to_zero, total
from tillhouse.model.extensions import with_returns_policy
from tillhouse.operators.control import create_small_table
from tillhouse.operators.joins import lookup_join, with_totals
from tillhouse.operators.ranking import with_global_rank
from tillhouse.operators.rows import explode_variants
from tillhouse.operators.series import DateSpan
from tillhouse.storage.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
RECENT_DAYS = 30


def top_products(
    product_lines: DataFrame, order_items: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` products by revenue, taking each name from the product's earliest line.

    Names are looked up in the Silver `order_items` for the top products only, so no text is parsed or shuffled.
    """
    products = product_lines.groupBy("product_id").agg(
        total("line_total").alias("revenue"),
        total("quantity").alias("units"),
        F.count_distinct("order_id").alias("order_count"),
        F.min_by("row_no", "order_item_id").alias("row_no"),
    )
    top_products = products.orderBy(F.desc("revenue"), "product_id").take(top_n)
    earliest_lines = order_items.filter(
        F.col("row_no").isin([product.row_no for product in top_products])
    )
    names_by_row_no = dict(earliest_lines.select("row_no", "order_item_name").collect())
    return create_small_table(
        order_items.sparkSession,
        [
            (product_id, rank, names_by_row_no[row_no], *metrics)
            for rank, (product_id, *metrics, row_no) in enumerate(top_products, start=1)
        ],
        "product_id bigint, revenue_rank int, product_name string, revenue decimal(28,4), units bigint,"
        " order_count bigint",
    )


def assign_abc_classes(product_lines: DataFrame) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    products = product_lines.groupBy("product_id").agg(
        total("line_total").alias("revenue")
    )
    ranked = with_global_rank(
        products.filter("revenue > 0"),
        [F.desc("revenue"), "product_id"],
        "revenue_rank",
        running="revenue",
    )
    scaled_preceding_revenue = (F.col("running_total") - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < F.col("grand_total") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < F.col("grand_total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_size_color_mix(product_lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by size, by colour and by both."""
    variants = product_lines.groupBy("order_item_size", "order_item_color").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("units"),
        total("line_total").alias("revenue"),
    )
    size = F.col("order_item_size")
    color = F.col("order_item_color")
    null_string = F.lit(None).cast("string")
    breakdowns = explode_variants(
        [
            {
                "breakdown": "size",
                "order_item_size": size,
                "order_item_color": null_string,
            },
            {
                "breakdown": "color",
                "order_item_size": null_string,
                "order_item_color": color,
            },
            {
                "breakdown": "size_color",
                "order_item_size": size,
                "order_item_color": color,
            },
        ]
    )
    metrics = ["line_count", "units", "revenue"]
    return (
        with_totals(variants, "units", {"all_units": []})
        .select(breakdowns, *metrics, "all_units")
        .groupBy("breakdown", "order_item_size", "order_item_color")
        .agg(
            *(F.sum(metric).alias(metric) for metric in metrics),
            safe_divide(F.sum("units"), F.max("all_units")).alias("unit_share"),
        )
    )


def get_top_sizes(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` best-selling sizes per item name, with each size's share of the item's units."""
    size_units = materialize(
        lines.filter("order_item_name != '' AND order_item_size != ''")
        .groupBy("order_item_name", "order_item_size")
        .agg(total("quantity").alias("units"))
        .filter("units > 0")
    )
    rank_window = Window.partitionBy("order_item_name").orderBy(
        F.desc("units"), "order_item_size"
    )
    top_sizes = size_units.withColumn(
        "size_rank", F.row_number().over(rank_window)
    ).filter(F.col("size_rank") <= top_n)
    name_units = size_units.groupBy("order_item_name").agg(
        F.sum("units").alias("name_units")
    )
    return lookup_join(top_sizes, name_units, "order_item_name").select(
        "order_item_name",
        "size_rank",
        "order_item_size",
        "units",
        safe_divide("units", "name_units").alias("unit_share"),
    )


def compute_store_mix(dated_product_lines: DataFrame) -> DataFrame:
    """Aggregate sales by store and product, with units as a share of the store and product totals."""
    store_product_sales = dated_product_lines.groupBy("store_name", "product_id").agg(
        total("quantity").alias("units"), total("line_total").alias("revenue")
    )
    subtotal_keys = {"store_units": ["store_name"], "product_units": ["product_id"]}
    return with_totals(store_product_sales, "units", subtotal_keys).select(
        *store_product_sales.columns,
        safe_divide("units", "store_units").alias("share_of_store"),
        safe_divide("units", "product_units").alias("share_of_product"),
    )


def compute_sales_velocity(dated_product_lines: DataFrame, span: DateSpan) -> DataFrame:
    """Compute each product's sales rate and days since its last sale; inventory levels are not available."""
    as_of_date = F.lit(span.last)
    is_recent = F.datediff(as_of_date, "order_date") < RECENT_DAYS
    return (
        dated_product_lines.filter("quantity > 0")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
            safe_divide(
                F.sum("quantity"), F.datediff(as_of_date, F.min("order_date")) + 1
            ).alias("units_per_day"),
            total("quantity", where=is_recent).alias("recent_units"),
            F.datediff(as_of_date, F.max("order_date")).alias("days_since_last_sale"),
        )
    )


def units_by_month_of_year(dated_product_lines: DataFrame) -> DataFrame:
    """Return each product's total `units` and a `monthly_units` array ordered from January to December."""
    order_month = F.month("order_date")
    monthly_totals = [
        total("quantity", where=order_month == month) for month in range(1, 13)
    ]
    return dated_product_lines.groupBy("product_id").agg(
        total("quantity").alias("units"),
        F.array(*monthly_totals).alias("monthly_units"),
    )


def compute_seasonality(dated_product_lines: DataFrame, span: DateSpan) -> DataFrame:
    """Compute each product's seasonal index: mean units per month of the year over its overall monthly mean.

    `spread` is the standard deviation of a product's indexes and measures the strength of its seasonality.
    """
    periods = range(
        span.first.year * 12 + span.first.month - 1,
        span.last.year * 12 + span.last.month,
    )
    month_counts = Counter(period % 12 + 1 for period in periods)
    months = F.array(
        *(
            F.struct(
                F.lit(month).alias("month_of_year"),
                (F.get("monthly_units", month - 1) / count).alias("mean_units"),
            )
            for month, count in sorted(month_counts.items())
        )
    )
    overall_mean = F.col("units") / len(periods)
    monthly_means = F.col("months.mean_units")
    sum_of_squares = F.aggregate(
        monthly_means, F.lit(0.0), lambda acc, x: acc + (x - F.col("centre")) ** 2
    )
    products = (
        units_by_month_of_year(dated_product_lines)
        .filter("units > 0")
        .select("product_id", "units", months.alias("months"))
        .withColumn(
            "centre",
            F.aggregate(monthly_means, F.lit(0.0), lambda acc, x: acc + x)
            / len(month_counts),
        )
        .withColumn(
            "spread",
            snap_to_zero(F.sqrt(sum_of_squares / len(month_counts)) / overall_mean),
        )
    )
    ranked = with_global_rank(
        products, [F.round("spread", 6).desc(), "product_id"], "spread_rank"
    )
    return ranked.select("*", F.inline("months")).select(
        "product_id",
        "month_of_year",
        "mean_units",
        snap_to_zero(F.col("mean_units") / overall_mean).alias("season_index"),
        "spread",
        "spread_rank",
    )


def compute_return_rates(product_lines: DataFrame) -> DataFrame:
    """Compute sales, returns and return rate per product and size, to help identify poorly fitting sizes."""
    line_kind = F.col("line_kind")
    return (
        with_returns_policy(product_lines)
        .groupBy("product_id", "order_item_size")
        .agg(
            total("quantity", where=line_kind == "sale").alias("sold_units"),
            (-total("quantity", where=line_kind == "return")).alias("returned_units"),
            total("sold_amount").alias("sold_amount"),
            total("returned_amount").alias("returned_amount"),
        )
        .withColumn("return_rate", safe_divide("returned_units", "sold_units"))
    )
