"""Business reports. `data` is a Bronze history directory or a warehouse, such as a published run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    cohorts,
    products,
    sales,
    sketches,
    staff,
    statuses,
    trends,
)
from tillhouse.analytics.baskets import Baskets
from tillhouse.model.warehouse import WarehouseSource, Warehouse
from tillhouse.operators.rows import cast_decimals_to_double
from tillhouse.sources.customers import read_customers, read_purchases
from tillhouse.sources.datasets import POSTS
from tillhouse.storage.lake import GOLD, Lake


def sales_by_period(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return order count, item count and revenue per day, week and month."""
    return cast_decimals_to_double(
        sales.aggregate_by_period(Warehouse.open(spark, data).dim_order)
    )


def average_order_value(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the average order value per month, per year and overall."""
    return cast_decimals_to_double(
        sales.compute_average_order_value(Warehouse.open(spark, data).dim_order)
    )


def weekday_profile(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the mean order count and revenue for each day of the week."""
    return cast_decimals_to_double(
        sales.compute_weekday_profile(Warehouse.open(spark, data).dim_order)
    )


def daily_sales_trend(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return daily revenue with day-over-day change, seven-day moving average and running total."""
    return cast_decimals_to_double(
        sales.compute_daily_trend(Warehouse.open(spark, data).dim_order)
    )


def sales_year_over_year(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return year-over-year revenue growth per store and month, which controls for seasonality."""
    return cast_decimals_to_double(
        sales.compute_year_over_year(Warehouse.open(spark, data).dim_order)
    )


def store_ranking(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Rank stores by revenue, with their share of the total."""
    return cast_decimals_to_double(
        sales.store_ranking(Warehouse.open(spark, data).dim_order)
    )


def sales_by_time_slot(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return sales per store and time slot (morning, afternoon, night)."""
    return cast_decimals_to_double(
        sales.aggregate_by_time_slot(Warehouse.open(spark, data).dim_order)
    )


def sales_by_order_status(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return monthly revenue by order status, such as completed, cancelled, refunded or still open."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        sales.aggregate_by_status(warehouse.dim_order, warehouse.silver_posts)
    )


def order_status_flow(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the order count and duration for each transition from first to last status."""
    warehouse = Warehouse.open(spark, data)
    return statuses.summarize_status_transitions(
        warehouse.bronze(POSTS), warehouse.formats
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and value per customer by segment, cohort and months since first purchase."""
    return cohorts.compute_lifetime_value(
        read_customers(spark, data_dir), read_purchases(spark, data_dir)
    )


def gross_to_net_by_month(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Break down each store's monthly line revenue into gross sales, discounts, returns and net revenue."""
    warehouse = Warehouse.open(spark, data)
    lines = warehouse.lines("quantity", "line_subtotal", "line_total", "line_tax")
    return cast_decimals_to_double(sales.compute_gross_to_net(warehouse.dated(lines)))


def top_products(
    spark: SparkSession, data: WarehouseSource, size: int = 20
) -> DataFrame:
    """Return the top `size` products by revenue."""
    warehouse = Warehouse.open(spark, data)
    lines = warehouse.product_lines("quantity", "line_total")
    return cast_decimals_to_double(
        products.top_products(lines, warehouse.silver_order_items, size)
    )


def product_abc_classes(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(
        products.assign_abc_classes(
            Warehouse.open(spark, data).product_lines("line_total")
        )
    )


def size_color_mix(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the sales mix by size, by colour and by both."""
    lines = Warehouse.open(spark, data).product_lines("quantity", "line_total")
    return cast_decimals_to_double(products.compute_size_color_mix(lines))


def top_sizes_per_product(
    spark: SparkSession, data: WarehouseSource, size: int = 3
) -> DataFrame:
    """Return the best-selling sizes for each item name."""
    return products.get_top_sizes(Warehouse.open(spark, data).lines("quantity"), size)


def store_product_mix(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the distribution of product sales across stores."""
    lines = Warehouse.open(spark, data).dated_product_lines("quantity", "line_total")
    return cast_decimals_to_double(products.compute_store_mix(lines))


def product_velocity(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return units per day and days since the last sale, to identify fast- and slow-moving products."""
    warehouse = Warehouse.open(spark, data)
    return products.compute_sales_velocity(
        warehouse.dated_product_lines("quantity"), warehouse.order_span
    )


def product_seasonality(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return each product's seasonal index per month of the year, ranked by strength of seasonality."""
    warehouse = Warehouse.open(spark, data)
    return products.compute_seasonality(
        warehouse.dated_product_lines("quantity"), warehouse.order_span
    )


def product_return_rates(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute returned units as a share of sold units, per product and size."""
    lines = Warehouse.open(spark, data).product_lines("quantity", "line_total")
    return cast_decimals_to_double(products.compute_return_rates(lines))


def staff_ranking(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Rank staff by the number and value of orders handled."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        staff.rank_staff(warehouse.silver_staff_assignment, warehouse.dim_staff)
    )


def staff_peak_hours(
    spark: SparkSession, data: WarehouseSource, peak_hours: int = 3
) -> DataFrame:
    """Rank staff by orders handled during the peak hours of the day."""
    warehouse = Warehouse.open(spark, data)
    return cast_decimals_to_double(
        staff.rank_staff_in_peak_hours(
            warehouse.silver_staff_assignment, warehouse.dim_staff, peak_hours
        )
    )


def assignment_delay_by_store(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the delay from order placement to staff assignment, per store and month."""
    warehouse = Warehouse.open(spark, data)
    return staff.compute_assignment_delays(
        warehouse.dim_order, warehouse.silver_staff_assignment
    )


def order_reassignments(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Summarize order reassignments between staff; `staff_ranking` counts these orders for both assignees."""
    return staff.summarize_reassignments(
        Warehouse.open(spark, data).silver_staff_assignment
    )


def product_growth_trends(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Identify growing and declining products from their monthly revenue trend."""
    warehouse = Warehouse.open(spark, data)
    lines = warehouse.dated_product_lines("line_total")
    return cast_decimals_to_double(
        trends.compute_product_growth(lines, warehouse.order_span)
    )


def store_growth_trends(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Identify growing and declining stores from their weekly revenue trend."""
    return trends.compute_store_growth(Warehouse.open(spark, data).dim_order)


def revenue_forecast(
    spark: SparkSession, data: WarehouseSource, days: int = 30
) -> DataFrame:
    """Forecast daily revenue for the next `days` days using a linear trend."""
    return trends.forecast_revenue(Warehouse.open(spark, data).dim_order, days)


def product_demand_forecast(
    spark: SparkSession, data: WarehouseSource, days: int = 7
) -> DataFrame:
    """Forecast units per product for the next `days` days using a linear trend."""
    warehouse = Warehouse.open(spark, data)
    return trends.forecast_demand(
        warehouse.dated_product_lines("quantity"), warehouse.order_span, days
    )


def order_value_forecast(
    spark: SparkSession, data: WarehouseSource, weeks: int = 4
) -> DataFrame:
    """Forecast average order value for the next `weeks` weeks using a linear trend."""
    return trends.forecast_order_value(Warehouse.open(spark, data).dim_order, weeks)


def basket_pairs(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return product pairs bought together at least twice, with support, confidence and lift."""
    return Baskets(Warehouse.open(spark, data).product_lines()).pairs()


def frequent_itemsets(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return all itemsets of two or more products that are frequently bought together."""
    return Baskets(Warehouse.open(spark, data).product_lines()).itemsets()


def basket_rules(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return cross-selling association rules that predict one product from others in the basket."""
    return Baskets(Warehouse.open(spark, data).product_lines()).rules()


def product_affinity_groups(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return groups of products connected by co-purchases, for merchandising and bundling."""
    return Baskets(Warehouse.open(spark, data).product_lines()).affinity_groups()


def approx_product_reach(
    spark: SparkSession, data: WarehouseSource, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per product and use them to estimate reach (distinct orders)."""
    monthly_sketches = sketches.build_reach_sketches(
        Warehouse.open(spark, data).dated_product_lines()
    )
    stored_sketches = Lake.for_output(spark, output_dir).write(
        GOLD, "product_reach_sketches", monthly_sketches
    )
    return sketches.estimate_reach_by_period(stored_sketches)


def approx_order_value_quantiles(
    spark: SparkSession, data: WarehouseSource
) -> DataFrame:
    """Estimate order value quantiles per store, which are more robust to outliers than the mean."""
    return sketches.estimate_order_value_quantiles(
        Warehouse.open(spark, data).dim_order
    )


def approx_heavy_variants(
    spark: SparkSession, data: WarehouseSource, min_share: float = 0.0015
) -> DataFrame:
    """Find the most ordered variants: by default, all with at least 0.2% of lines and none below 0.1%."""
    return sketches.find_heavy_hitter_variants(
        Warehouse.open(spark, data).product_lines(), min_share
    )
