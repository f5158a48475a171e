"""Anomaly checks for values that parse and pass validation, but are probably wrong and distort reports."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import quantize_unit_price, safe_divide, total
from tillhouse.functions.text import clean_text, title_case
from tillhouse.model.silver import meta_values
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import describe_integers
from tillhouse.operators.rows import explode_variants
from tillhouse.storage.scratch import materialize

# Unit prices are compared to four decimal places, matching the scale of amounts.
PRICE_SCALE_FACTOR = 10_000


def find_price_outliers(product_lines: DataFrame, factor: int) -> DataFrame:
    """Return sales whose unit price is at least `factor` times their product's median.

    Only high outliers are flagged: parsing with a decimal comma inflates `19.9` 10x and `19.95` 100x,
    while discounts only lower a price. Uses the lower median; `product_sales` is its sample size.
    """
    price = quantize_unit_price("line_total", "quantity", PRICE_SCALE_FACTOR).alias(
        "price"
    )
    sales = materialize(
        product_lines.filter("quantity > 0 AND line_total > 0").select(
            "order_item_id", "order_id", "product_id", "quantity", "line_total", price
        )
    )
    price_stats = describe_integers(
        sales, ["product_id"], "price", {"median": Fraction(1, 2)}
    )
    sales_with_stats = lookup_join(sales, price_stats, "product_id", how="inner")
    return sales_with_stats.filter(
        f"price > median AND price div {factor:d} >= median"
    ).select(
        *sales.drop("price").columns,
        safe_divide("line_total", "quantity").alias("unit_price"),
        (F.col("median") / PRICE_SCALE_FACTOR).alias("median_unit_price"),
        F.col("value_count").alias("product_sales"),
    )


def find_store_name_variants(orders: DataFrame) -> DataFrame:
    """Return store names that differ only in case from `usual_name`, the spelling with the most orders."""
    name_stats = materialize(
        orders.groupBy("store_name")
        .agg(F.count("*").alias("order_count"), total("total_value").alias("revenue"))
        .withColumn("store", title_case("store_name"))
    )
    most_frequent_name = F.min_by(
        "store_name", F.struct(-F.col("order_count"), "store_name")
    )
    canonical_names = name_stats.groupBy("store").agg(
        most_frequent_name.alias("usual_name")
    )
    variants = lookup_join(name_stats, canonical_names, "store").filter(
        "store_name != usual_name"
    )
    return variants.select("store_name", "usual_name", "order_count", "revenue")


def find_label_conflicts(
    lines: DataFrame, meta: DataFrame, label_keys: Mapping[str, str]
) -> DataFrame:
    """Return labels parsed from item names that differ from the latest line metadata, ignoring case.

    `label_keys` maps each label column to its metadata key. Names with a size but no colour, or
    with an unusual dash, are parsed incorrectly and are reported with the affected `line_count`.
    """
    value = clean_text("meta_value")
    latest_value_exprs = [
        F.max_by(value, F.when(F.col("meta_key") == key, F.col("row_no"))).alias(
            f"stated_{label}"
        )
        for label, key in label_keys.items()
    ]
    meta_labels = (
        meta_values(meta, label_keys.values())
        .groupBy("order_item_id")
        .agg(*latest_value_exprs)
    )
    label_pairs = explode_variants(
        {
            "label": label,
            "from_name": F.col(label),
            "from_metadata": F.col(f"stated_{label}"),
        }
        for label in label_keys
    )
    return (
        lines.join(meta_labels, "order_item_id")
        .select("order_item_id", label_pairs)
        .filter(
            "from_metadata != '' AND lower(from_name) IS DISTINCT FROM lower(from_metadata)"
        )
        .groupBy("label", "from_name", "from_metadata")
        .agg(
            F.count("*").alias("line_count"),
            F.min("order_item_id").alias("first_order_item_id"),
        )
    )
