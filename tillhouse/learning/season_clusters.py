"""Cluster products by monthly sales profile using Spark ML k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.products import units_by_month_of_year
from tillhouse.operators.control import join_control_table
from tillhouse.storage.scratch import materialize

MIN_UNITS = 12
# k-means samples its initial centroids per partition, so partitioning is fixed for reproducibility.
PARTITIONS = 16
SEEDS = range(5)


def build_seasonal_profiles(dated_product_lines: DataFrame) -> DataFrame:
    """Build a `profile` of twelve monthly unit shares for each product with at least `MIN_UNITS` sold."""
    products = units_by_month_of_year(dated_product_lines.filter("quantity > 0"))
    return products.filter(F.col("units") >= MIN_UNITS).select(
        "product_id",
        "units",
        F.array_position("monthly_units", F.array_max("monthly_units"))
        .cast("int")
        .alias("peak_month"),
        F.transform("monthly_units", lambda units: units / F.col("units")).alias(
            "profile"
        ),
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int, num_partitions: int = PARTITIONS
) -> DataFrame:
    """Add `cluster_id`, capping the number of clusters at the number of distinct profiles."""
    profiles = materialize(profiles)
    k = min(num_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    repartitioned = features.repartition(
        num_partitions, "product_id"
    ).sortWithinPartitions("product_id")
    for seed in SEEDS:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=5, maxIter=100, predictionCol="cluster_id"
        )
        model = kmeans.fit(repartitioned)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return materialize(model.transform(features).drop("features"))


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's product count and centroid (`mean_profile`)."""
    shares = [F.get("profile", month).cast("decimal(19,18)") for month in range(12)]
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("product_count"),
        F.array(*(F.avg(share).cast("double") for share in shares)).alias(
            "mean_profile"
        ),
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add `centre_distance`, the Euclidean distance from each profile to its cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = join_control_table(
        clustered, centroids.collect(), centroids.schema, "cluster_id"
    )
    return with_centroids.withColumn("centre_distance", distance)
