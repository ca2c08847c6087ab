"""User segmentation using k-means on log-transformed action counts."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.job import Job
from eventlens.operators.rows import filter_not_null
from eventlens.plans.behavior import ACTIONS, action_counts
from eventlens.session import get_shuffle_partitions
from eventlens.sinks.store import Commit
from eventlens.sources.logs import BEHAVIOR


def build_activity_features(behavior: DataFrame) -> DataFrame:
    """Build each user's feature vector (``point``) from ln(1 + count) of each action."""
    counts = (
        filter_not_null(behavior, "user_id").groupBy("user_id").agg(*action_counts())
    )
    return counts.select("user_id", F.array(*map(F.log1p, ACTIONS)).alias("point"))


def fit_centroids(features: DataFrame, k: int) -> DataFrame:
    """Fit k-means and return each segment's centroid, numbered from least to most active.

    Many users share a feature vector, so vectors are deduplicated and weighted by user count.
    They are also sorted so that seeded initialization doesn't depend on how the log is stored.
    """
    centroids = []
    if not features.isEmpty():
        vector_counts = (
            features.groupBy("point")
            .count()
            .repartition(get_shuffle_partitions(features), "point")
        )
        training_data = vector_counts.sortWithinPartitions("point").withColumn(
            "features", array_to_vector("point")
        )
        model = KMeans(k=k, weightCol="count", seed=1, maxIter=50, tol=5e-3).fit(
            training_data
        )
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    centroid_cols = F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
        "segment", "centre"
    )
    return features.sparkSession.range(1, numPartitions=1).select(centroid_cols)


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each user to the nearest centroid's ``segment``, even if not seen in training."""
    squared_distances = [
        sum((F.col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid))
        for _, centroid in sorted(centroids.collect())
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return features.withColumn(
        "distances", F.array(*squared_distances).cast("array<double>")
    ).select("user_id", nearest_index.cast("int").alias("segment"))


@dataclass(frozen=True)
class UserSegments(Job):
    """Cluster users into k behavioral segments.

    Tables: segments, centres (the model).
    """

    inputs = (BEHAVIOR,)
    result_table = "segments"

    k: int = 4

    def update(self, df: DataFrame, commit: Commit) -> None:
        features = commit.cached(build_activity_features(df))
        centroids = commit.table("centres")
        centroids.replace(fit_centroids(features, self.k))
        commit.table("segments").replace(assign_segments(features, centroids.read()))
