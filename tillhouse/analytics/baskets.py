"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    basket_items,
    frequent_pairs,
    frequent_itemsets,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize


def _meets_min_share(
    count_col: str, total_count: Column, min_share: Fraction
) -> Column:
    """Check `count_col / total_count >= min_share` using integer arithmetic to avoid rounding errors."""
    return F.col(count_col) * min_share.denominator >= total_count * min_share.numerator


def _format_product_list(products_col: str) -> Column:
    return F.array_join(F.col(products_col).cast("array<string>"), ",")


class Baskets:
    """Baskets built from order lines, materialized once because mining takes several passes."""

    def __init__(self, lines: DataFrame) -> None:
        self.members = basket_items(lines, "order_id", "product_id")

    @cached_property
    def count(self) -> int:
        """The number of baskets, including single-product baskets."""
        return self.members.select("basket").distinct().count()

    def pairs(self, min_baskets: int = 2) -> DataFrame:
        """Return product pairs that co-occur in at least `min_baskets` baskets, with support, confidence and lift."""
        total_baskets = F.lit(self.count)
        return frequent_pairs(self.members, min_baskets).select(
            F.col("item_a").alias("product_a"),
            F.col("item_b").alias("product_b"),
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            safe_divide("pair_baskets", total_baskets).alias("support"),
            safe_divide("pair_baskets", "baskets_a").alias("confidence_a_to_b"),
            safe_divide("pair_baskets", "baskets_b").alias("confidence_b_to_a"),
            (
                safe_divide("pair_baskets", "baskets_a")
                * safe_divide(total_baskets, "baskets_b")
            ).alias("lift"),
        )

    def _frequent(self, min_baskets: int, min_support: Fraction) -> DataFrame:
        return frequent_itemsets(
            self.members, max(min_baskets, math.ceil(self.count * min_support))
        )

    def itemsets(
        self, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
    ) -> DataFrame:
        """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`."""
        itemsets = self._frequent(min_baskets, min_support).select(
            _format_product_list("items").alias("product_ids"),
            F.array_size("items").alias("set_size"),
            F.col("baskets").alias("basket_count"),
            safe_divide("baskets", F.lit(self.count)).alias("support"),
        )
        return itemsets.filter("set_size > 1")

    def rules(
        self,
        min_baskets: int = 5,
        min_support: Fraction = Fraction(1, 1000),
        min_confidence: Fraction = Fraction(1, 5),
    ) -> DataFrame:
        """Derive cross-selling association rules from frequent itemsets, each with a single-product consequent."""
        itemsets = self._frequent(min_baskets, min_support)
        candidates = (
            itemsets.filter(F.array_size("items") > 1)
            .selectExpr(
                "items", "baskets AS basket_count", "explode(items) AS consequent"
            )
            .withColumn("antecedent", F.expr("array_remove(items, consequent)"))
        )
        item_counts = itemsets.filter(F.array_size("items") == 1).selectExpr(
            "items[0]", "baskets"
        )
        candidates = lookup_join(
            candidates, itemsets.toDF("antecedent", "antecedent_count"), "antecedent"
        )
        candidates = lookup_join(
            candidates, item_counts.toDF("consequent", "consequent_count"), "consequent"
        )
        confidence = safe_divide("basket_count", "antecedent_count")
        return candidates.filter(
            _meets_min_share("basket_count", F.col("antecedent_count"), min_confidence)
        ).select(
            _format_product_list("antecedent").alias("antecedent_ids"),
            "consequent",
            "basket_count",
            safe_divide("basket_count", F.lit(self.count)).alias("support"),
            confidence.alias("confidence"),
            (confidence * safe_divide(F.lit(self.count), "consequent_count")).alias(
                "lift"
            ),
        )

    def affinity_groups(
        self, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 20)
    ) -> DataFrame:
        """Group products into connected components; an isolated product forms its own group.

        Two products share an edge if they co-occur in at least `min_baskets` baskets and their Jaccard
        similarity is at least `min_jaccard`. This rules out edges between rare and common products.
        """
        union_count = F.expr("baskets_a + baskets_b - pair_baskets")
        pairs = frequent_pairs(
            self.members,
            min_baskets,
            math.ceil(1 / min_jaccard) if min_jaccard else None,
        )
        edges = materialize(
            pairs.filter(_meets_min_share("pair_baskets", union_count, min_jaccard))
        )
        components = connected_components(edges, "item_a", "item_b").toDF(
            "product_id", "root"
        )
        group_sizes = (
            components.groupBy("root")
            .agg(F.count("*") + 1)
            .toDF("group_id", "group_size")
        )
        endpoints = edges.select(
            F.explode(F.array("item_a", "item_b")).alias("product_id")
        )
        products = (
            self.members.select(F.col("item").alias("product_id"))
            .distinct()
            .join(components, "product_id", "left")
            .join(
                endpoints.groupBy("product_id").agg(F.count("*").alias("link_count")),
                "product_id",
                "left",
            )
            .withColumn("group_id", F.coalesce("root", "product_id"))
        )
        grouped = lookup_join(products, group_sizes, "group_id").fillna(
            {"group_size": 1, "link_count": 0}
        )
        return grouped.select("product_id", "group_id", "group_size", "link_count")
