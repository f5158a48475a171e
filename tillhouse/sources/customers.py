"""Readers for customers and purchases, stored separately because the shop's exports have no customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import join_path


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per `customer_id` of `customer.parquet`; of several, that with the least name and segment."""
    customers = spark.read.parquet(join_path(data_dir, "customer.parquet")).filter(
        "c_custkey IS NOT NULL"
    )
    details = F.expr(
        "min(struct(c_name AS customer_name, c_mktsegment AS segment)) AS details"
    )
    deduplicated = customers.groupBy(F.col("c_custkey").alias("customer_id")).agg(
        details
    )
    return deduplicated.select("customer_id", "details.*")


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of `orders.parquet` with a customer and a date. An amount that is no number counts 0."""
    price = F.col("o_totalprice")
    purchases = spark.read.parquet(join_path(data_dir, "orders.parquet")).select(
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.when(F.abs(price) < float("inf"), price).otherwise(0.0).alias("amount"),
    )
    return purchases.dropna()
