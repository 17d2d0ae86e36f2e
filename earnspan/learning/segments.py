"""Cluster customers by invoice count, total billings and tenure."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents
from earnspan.revenue.invoices import AMOUNT_USD, START, select_positive_amounts
from earnspan.sources.scratch import materialize

FEATURE_COLUMNS = ("n_invoices", "billed_usd", "tenure_days")


def segment_customers(
    invoices: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's features and ``segment``, numbered in ascending order of billings.

    Features are log-transformed and standardized before computing distances, so that neither a
    feature's scale nor a single reseller dominates the clustering.
    """
    customers = materialize(_build_billing_features(invoices), "customers")
    standardized = customers.withColumn("point", _standardize_features(customers))
    centroids = _fit_centroids(standardized, n_segments, seed)
    point = F.col("point")
    distances = F.array(
        *[
            sum((point[i] - value) ** 2 for i, value in enumerate(centroid))
            for centroid in centroids
        ]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return standardized.select(
        *customers.columns, nearest_index.cast("int").alias("segment")
    )


def _build_billing_features(invoices: DataFrame) -> DataFrame:
    return (
        select_positive_amounts(invoices, "customer_id", START)
        .dropna()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_invoices"),
            round_to_cents(F.sum(AMOUNT_USD)).alias("billed_usd"),
            F.datediff(F.max(START), F.min(START)).alias("tenure_days"),
        )
    )


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = customers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    return F.array(
        *[
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats, strict=True)
        ]
    )


def _fit_centroids(
    standardized: DataFrame, n_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids sorted by billings.

    Points are deduplicated and weighted by their count. If there are no more distinct points than
    clusters, the points themselves are the optimal centroids.
    """
    points = materialize(standardized.groupBy("point").count(), "points")
    centroids = [row.point for row in points.take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            weightCol="count",
            initSteps=4,
            tol=1e-3,
            maxIter=60,
        )
        model = k_means.fit(
            points.withColumn("features", array_to_vector(F.col("point")))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(
        centroids, key=lambda centroid: centroid[FEATURE_COLUMNS.index("billed_usd")]
    ) or [[0.0]]
