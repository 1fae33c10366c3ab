"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Spark samples each tree's training data from all rows and builds the trees in parallel. The fitted forest has a fixed
size, about a megabyte by default, and scores rows one Arrow batch at a time.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pandas_udf, sequence, xxhash64

from tradeloom.models.features import FEATURES, hash_to_uniform
from tradeloom.operators.volumes import METRIC_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Summation order can change a feature's last digits. Splitting on such differences would not be reproducible.
_EPSILON = 1e-12

_TREE_SCHEMA = (
    "tree int, axes array<int>, cuts array<double>, path_lengths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees stored as arrays, where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if the feature at index ``axes[i]`` exceeds the threshold ``cuts[i]``. Padding nodes below a leaf
    always send rows left, so every row reaches the maximum depth, where ``path_lengths`` stores its leaf's path length.
    """

    sample_size: int
    axes: list[list[int]]
    cuts: list[list[float]]
    path_lengths: list[list[float]]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        num_trees: int = 100,
        max_samples: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on ``max_samples`` rows sampled without replacement, or on all rows if there are fewer."""
        num_rows = features_df.count()
        sample_size = min(max_samples, num_rows)

        def fit_tree(key: tuple[int], candidates_pdf: pd.DataFrame) -> pd.DataFrame:
            sample = candidates_pdf.nsmallest(sample_size, "draw")[
                list(FEATURES)
            ].to_numpy()
            return pd.DataFrame(
                [(*key, *_build_tree(sample, np.random.default_rng([seed, *key])))]
            )

        candidates_df = _sample_candidates(
            features_df, num_rows, num_trees, sample_size, seed
        )
        trees = sorted(
            candidates_df.groupBy("tree")
            .applyInPandas(fit_tree, _TREE_SCHEMA)
            .collect()
        )
        return cls(
            sample_size,
            *(
                [tree[field] for tree in trees]
                for field in ("axes", "cuts", "path_lengths")
            )
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column in (0, 1], computed as 2^(-mean path length / expected path length)."""
        trees = list(
            zip(
                np.array(self.axes),
                np.array(self.cuts),
                np.array(self.path_lengths),
                strict=True,
            )
        )
        expected_total_length = len(trees) * (
            _expected_path_length(self.sample_size) or 1.0
        )

        @pandas_udf("double")
        def anomaly_score(*columns: pd.Series) -> pd.Series:
            points = np.column_stack(columns)
            return pd.Series(
                2.0
                ** (
                    -sum(_traverse_tree(points, *tree) for tree in trees)
                    / expected_total_length
                )
            )

        return features_df.withColumn("score", anomaly_score(*FEATURES))


def _sample_candidates(
    features_df: DataFrame, num_rows: int, num_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample candidate rows uniformly for each tree, oversampling so that each gets well over ``sample_size`` rows.

    The input is first downsampled to a shared pool, so only the pool is replicated for each tree.
    """
    candidates_per_tree = 2 * sample_size + 64
    pool_size = max(1, min(num_rows, num_trees * candidates_per_tree))
    return (
        features_df.select(*FEATURES, xxhash64(*METRIC_KEY, lit(seed)).alias("row"))
        .where(hash_to_uniform("row") * num_rows < pool_size)
        .withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
        .select("tree", *FEATURES, hash_to_uniform("row", "tree").alias("draw"))
        .where(col("draw") * pool_size < candidates_per_tree)
    )


def _expected_path_length(size: int) -> float:
    """Return the mean depth of an unsuccessful search in a binary search tree of ``size`` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _build_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    num_internal_nodes = 2**max_depth - 1
    split_features = np.zeros(num_internal_nodes, np.int32)
    thresholds = np.full(num_internal_nodes, sys.float_info.max)
    path_lengths = np.zeros(num_internal_nodes + 1)

    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(high - low > _EPSILON * np.abs(high))
        if depth == max_depth or len(splittable_features) == 0:
            leftmost_descendant = ((node + 1) << (max_depth - depth)) - 1
            path_lengths[leftmost_descendant - num_internal_nodes] = (
                depth + _expected_path_length(len(points))
            )
            continue
        feature = split_features[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        thresholds[node] = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], low[feature]),
        )
        right_mask = points[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return split_features, thresholds, path_lengths


def _traverse_tree(
    points: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    values = points.ravel()
    row_starts = np.arange(0, points.size, points.shape[1])
    nodes = np.zeros(len(points), np.intp)
    for _ in range(len(split_features).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (values[row_starts + split_features[nodes]] > thresholds[nodes])
        )
    return path_lengths[nodes - len(split_features)]
