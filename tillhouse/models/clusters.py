"""Behavioural customer segmentation using k-means clustering rather than fixed rules."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import DELIVERY
from tillhouse.functions.money import safe_divide, sum_money
from tillhouse.functions.orders import filter_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

FEATURES = ("ln(orders)", "log1p(greatest(avg_order_value, 0))", "delivery_share")


def behaviour_clusters(
    orders: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Cluster customers by order frequency, average order value and delivery share.

    K-means is fitted on the distinct feature vectors, weighted by customer count. The lowest-cost
    model of ``num_runs`` initialisations is used to assign each customer to the nearest centroid.
    """
    customers = materialize(
        filter_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            safe_divide(sum_money("total"), F.count("*")).alias("avg_order_value"),
            safe_divide(
                F.count_if(F.col("delivery_type") == DELIVERY), F.count("*")
            ).alias("delivery_share"),
        )
    )
    features = _standardise_features(customers)
    points = materialize(
        customers.groupBy(F.array(features).alias("point")).agg(
            F.count("*").alias("weight")
        )
    )
    squared_distances = [
        sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )
        for centroid in _fit_centroids(points, num_clusters, num_runs)
    ]
    return (
        customers.withColumn("distances", F.array(squared_distances))
        .withColumn(
            "cluster_id",
            F.expr("int(array_position(distances, array_min(distances))) - 1"),
        )
        .drop("distances")
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    feature_stats = customers.selectExpr(
        *[
            f"struct(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
            for feature in FEATURES
        ]
    ).first()
    return [
        (F.expr(feature) - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    ]


def _fit_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Fit cluster centroids and return them sorted by ascending order frequency."""
    sample_rows = points.select("point").take(num_clusters + 1)
    if len(sample_rows) <= num_clusters:
        return sorted(row.point for row in sample_rows) or [[0.0] * len(FEATURES)]
    training = points.select(array_to_vector("point").alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="weight", seed=seed, maxIter=50, tol=0.01
        ).fit(training)

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
