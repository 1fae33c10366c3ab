"""Feature extraction and standardization shared by all models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    shiftrightunsigned,
    stddev_samp,
    xxhash64,
    zeroifnull,
)

from tradeloom.operators.volumes import METRIC_KEY

FEATURES = ("mean_volume", "max_volume", "std_volume")

# A standard deviation below this fraction of the mean is floating-point noise, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-13


def build_volume_features(metrics_df: DataFrame) -> DataFrame:
    """Select the daily volume metrics as doubles, using 0 for the standard deviation of a single trade."""
    return metrics_df.select(
        *METRIC_KEY,
        col("average_trade_volume").cast("double").alias("mean_volume"),
        col("max_trade_volume").cast("double").alias("max_volume"),
        zeroifnull(col("trade_volume_std_dev").cast("double")).alias("std_volume"),
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash columns to a pseudo-random value in (0, 1) that is deterministic across retries and repartitioning."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


@dataclass(frozen=True)
class Scaling:
    """Standardizes features using their mean and sample standard deviation. Constant features map to 0."""

    means: list[float]
    factors: list[float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "Scaling":
        """Compute each feature's mean and scale factor over all rows."""
        means, stddevs = features_df.select(
            array(*(zeroifnull(avg(name)) for name in FEATURES)),
            array(*(zeroifnull(stddev_samp(name)) for name in FEATURES)),
        ).first()
        stats = zip(means, stddevs, strict=True)
        return cls(
            means,
            [
                1 / std if std > _CONSTANT_TOLERANCE * abs(mean) else 0.0
                for mean, std in stats
            ],
        )

    def columns(self, transform: Callable[[str], Column] = col) -> list[Column]:
        """Return the standardized feature columns. ``transform`` must match any transformation applied before fitting."""
        return [
            (transform(name) - self.means[index]) * self.factors[index]
            for index, name in enumerate(FEATURES)
        ]
