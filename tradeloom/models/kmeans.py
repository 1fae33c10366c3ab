"""K-means clustering, with each iteration implemented as an aggregation over all rows.

MLlib initializes centroids from per-partition random streams, so its results depend on the file layout, and
extreme outliers can leave it with too few centroids. Hash-based initialization avoids both problems.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    log,
    min_by,
    sqrt,
    try_divide,
)

from tradeloom.models.features import FEATURES, Scaling, hash_to_uniform
from tradeloom.operators.volumes import METRIC_KEY

# A cost reduction this small is floating-point noise, e.g. when every point already coincides with a centroid.
_CONVERGENCE_TOLERANCE = 1e-15

Centroids = list[list[float]]


@dataclass(frozen=True)
class KMeans:
    """K-means model with centroids in standardized feature space."""

    scaling: Scaling
    centres: Centroids

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        num_clusters: int = 4,
        seed: int = 0,
        tolerance: float = 0.005,
    ) -> "KMeans":
        """Run Lloyd's algorithm until the relative reduction in squared error falls below ``tolerance``.

        The model has fewer than ``num_clusters`` centroids only if there are fewer distinct points.
        """
        scaling = Scaling.fit(features)
        points = features.withColumn("point", array(*scaling.columns()))
        centroids = []
        while True:
            centroids = _init_centroids(points, centroids, num_clusters, seed)
            means, cost, cost_reduction = _compute_cluster_means(points, centroids)
            if (
                len(means) == len(centroids)
                and cost_reduction <= tolerance * cost + _CONVERGENCE_TOLERANCE
            ):
                return cls(scaling, centroids)
            centroids = means

    def score(self, features: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster``, its centroid as ``centre``, and the distance to it as ``score``."""
        cluster, squared_distance = _find_nearest_centroid(self.centres)
        centroid = get(lit(self.centres).cast("array<array<double>>"), cluster)
        points = features.withColumn("point", array(*self.scaling.columns()))
        scored = points.withColumns(
            {"cluster": cluster, "centre": centroid, "score": sqrt(squared_distance)}
        )
        return scored.drop("point")


def _init_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int, seed: int
) -> Centroids:
    """Initialize missing centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Taking the row with the minimum ``-log(u) / weight`` samples with probability proportional to ``weight``,
    here the squared distance to the nearest existing centroid.
    """
    while len(centroids) < num_clusters:
        weight = _find_nearest_centroid(centroids)[1] if centroids else lit(1.0)
        uniform_sample = hash_to_uniform(*METRIC_KEY, lit(seed), lit(len(centroids)))
        (new_centroid,) = points.select(
            min_by("point", try_divide(-log(uniform_sample), weight))
        ).first()
        if new_centroid is None:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _compute_cluster_means(
    points: DataFrame, centroids: Centroids
) -> tuple[Centroids, float, float]:
    """Return the means of non-empty clusters, the total squared error, and its reduction from a centroid update."""
    cluster, squared_distance = _find_nearest_centroid(centroids)
    mean_expr = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))
    cluster_stats = points.groupBy(cluster).agg(
        mean_expr, count("*"), F.sum(squared_distance)
    )
    means, cost, cost_reduction = [], 0.0, 0.0
    for index, cluster_mean, size, cluster_cost in sorted(cluster_stats.collect()):
        means.append(cluster_mean)
        cost += cluster_cost
        cost_reduction += size * math.dist(cluster_mean, centroids[index]) ** 2
    return means, cost, cost_reduction


def _find_nearest_centroid(centroids: Centroids) -> tuple[Column, Column]:
    """Return the index of the centroid nearest to each ``point`` and the squared distance to it."""
    # A single SQL expression is much faster to rebuild on every iteration than dozens of Column objects.
    distance_sql = (
        " + ".join(f"pow(point[{axis}] - ({x}D), 2)" for axis, x in enumerate(c))
        for c in centroids
    )
    distances = expr(f"array({', '.join(distance_sql)})").cast("array<double>")
    min_distance = array_min(distances)
    return (array_position(distances, min_distance) - 1).cast("int"), min_distance
