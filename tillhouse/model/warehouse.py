"""Single entry point to all model tables, each derived from its upstream layer unless materialized."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import gold, silver
from tillhouse.model.silver import ValueFormats
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.series import DateSpan
from tillhouse.sources.datasets import (
    ASSIGNMENTS,
    ITEM_META,
    ORDER_ITEMS,
    POSTS,
    Dataset,
)
from tillhouse.sources.history import read_history, read_snapshots
from tillhouse.storage.lake import BRONZE, GOLD, SILVER, Lake

SILVER_TABLES = (
    "silver_order_items",
    "silver_order_itemmeta",
    "silver_staff_assignment",
    "silver_posts",
)
GOLD_TABLES = (
    "dim_order",
    "dim_time",
    "dim_staff",
    "fact_order_items",
    "fact_orders_time",
    "fact_staff_orders",
)
# These Silver tables feed several Gold tables, so they are worth materializing first.
SHARED_SILVER = ("silver_staff_assignment", "silver_posts")
LAYER_BY_TABLE = dict.fromkeys(SILVER_TABLES, SILVER) | dict.fromkeys(GOLD_TABLES, GOLD)


class Warehouse:
    """Exposes the Silver and Gold tables as lazy attributes, built from a Bronze reader.

    `warehouse[name] = table` registers a materialized copy, used by all tables derived afterwards.
    """

    def __init__(
        self,
        bronze_reader: Callable[[Dataset], DataFrame],
        formats: ValueFormats = ValueFormats(),
    ) -> None:
        self.bronze = bronze_reader
        self.formats = formats
        self.stored: set[str] = set()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: WarehouseSource,
        formats: ValueFormats = ValueFormats(),
        *,
        unknown_columns: bool = False,
    ) -> Warehouse:
        """Open a warehouse over a Bronze history directory, or return an existing one unchanged."""
        if isinstance(source, Warehouse):
            return source
        return cls(
            cache(
                partial(read_history, spark, source, unknown_columns=unknown_columns)
            ),
            formats,
        )

    @classmethod
    def over_bronze(
        cls, lake: Lake, formats: ValueFormats = ValueFormats()
    ) -> Warehouse:
        """Create a warehouse that recomputes the model from a lake's Bronze tables."""
        return cls(lambda dataset: lake.read(BRONZE, dataset.name), formats)

    @classmethod
    def across_dates(
        cls,
        lake: Lake,
        formats: ValueFormats = ValueFormats(),
        run_dates: Sequence[date] | None = None,
    ) -> Warehouse:
        """Create a warehouse that reads a lake's Bronze snapshots (all by default) as one history."""
        return cls(cache(partial(read_snapshots, lake, run_dates=run_dates)), formats)

    @classmethod
    def published(cls, lake: Lake) -> Warehouse:
        """Load the tables published by a run or rebuild, so reports do not repeat the cleaning."""
        warehouse = cls.over_bronze(lake)
        for name, layer in LAYER_BY_TABLE.items():
            warehouse[name] = lake.read(layer, name)
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __setitem__(self, name: str, df: DataFrame) -> None:
        setattr(self, name, df)
        self.stored.add(name)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.order_items(self.bronze(ORDER_ITEMS))

    @cached_property
    def silver_order_itemmeta(self) -> DataFrame:
        return silver.order_itemmeta(self.bronze(ITEM_META), self.formats)

    @cached_property
    def silver_staff_assignment(self) -> DataFrame:
        return silver.staff_assignment(self.bronze(ASSIGNMENTS), self.formats)

    @cached_property
    def silver_posts(self) -> DataFrame:
        return silver.posts(self.bronze(POSTS), self.formats)

    @cached_property
    def dim_order(self) -> DataFrame:
        return gold.dim_order(self.silver_staff_assignment)

    @cached_property
    def dim_time(self) -> DataFrame:
        return gold.dim_time(self.silver_posts, self.silver_staff_assignment)

    @cached_property
    def dim_staff(self) -> DataFrame:
        return gold.dim_staff(self.silver_staff_assignment)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(
            self.silver_order_items, self.silver_order_itemmeta
        )

    @cached_property
    def fact_orders_time(self) -> DataFrame:
        return gold.fact_orders_time(self.silver_posts)

    @cached_property
    def fact_staff_orders(self) -> DataFrame:
        return gold.fact_staff_orders(self.silver_staff_assignment)

    @cached_property
    def attribute_updates(self) -> DataFrame:
        """The individual attribute updates that are aggregated into the Silver metadata."""
        return silver.attribute_updates(self.bronze(ITEM_META), self.formats)

    @cached_property
    def order_span(self) -> DateSpan:
        """The date range from the earliest order to the latest."""
        return DateSpan.of(self.dim_order)

    def keys_of(self, name: str) -> DataFrame:
        """Return a table's rows for a key audit, skipping the metadata join for `fact_order_items`."""
        if name == "fact_order_items" and name not in self.stored:
            return self.silver_order_items.select("order_item_id", "order_id")
        return self[name]

    def lines(self, *attributes: str) -> DataFrame:
        """Return deduplicated order lines with their labels and the requested metadata attributes.

        Metadata is by far the largest dataset. Unless Silver is materialized, rows for all other keys
        are filtered out before parsing, which column pruning alone would not achieve.
        """
        if "silver_order_itemmeta" in self.stored:
            meta = self.silver_order_itemmeta.select("order_item_id", *attributes)
        else:
            meta = silver.order_itemmeta(
                self.bronze(ITEM_META), self.formats, attributes
            )
        return gold.get_distinct_lines_with_meta(self.silver_order_items, meta)

    def priced_lines(self) -> DataFrame:
        """Return order lines with product, quantity, total, tax, unit price and total including tax."""
        return gold.with_line_metrics(
            self.lines("product_id", "quantity", "line_total", "line_tax")
        )

    def product_lines(self, *attributes: str) -> DataFrame:
        """Return order lines that have a `product_id`, which excludes shipping, fees and coupons."""
        return self.lines("product_id", *attributes).filter("product_id IS NOT NULL")

    def dated(self, lines: DataFrame) -> DataFrame:
        """Inner join `lines` to their orders to add `order_date` and `store_name`.

        Order-level amounts are omitted because summing them across lines would double count.
        """
        orders = self.dim_order.select("order_id", "order_date", "store_name")
        return lookup_join(
            lines.filter("order_id IS NOT NULL"), orders, "order_id", how="inner"
        )

    def dated_product_lines(self, *attributes: str) -> DataFrame:
        """Return product lines that match an order, with its date and store."""
        return self.dated(self.product_lines(*attributes))


# Query input: a Bronze history directory or an open warehouse.
WarehouseSource = str | Warehouse
