"""Iterative sigma clipping, for per-security trade volume baselines that are robust to outlier masking.

Each pass drops volumes more than a given number of standard deviations from the mean of the remaining ones, so the
retained volumes always form an interval. Each pass is therefore one aggregation, and volumes are never collected.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from tradeloom.functions.amounts import deviation
from tradeloom.functions.conditions import all_not_null
from tradeloom.operators.joins import lookup_join
from tradeloom.scratch import materialize

# Retain a volume exactly on the bound, even if floating-point error makes the bound slightly too tight.
_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class ClippingConfig:
    """Clipping threshold in standard deviations and the maximum number of passes."""

    deviations: float = 3.0
    max_passes: int = 20

    def keeps(self, volume_col: str) -> Column:
        """Return whether the next pass retains a volume."""
        max_distance = zeroifnull("typical_std") * (self.deviations * _TOLERANCE_FACTOR)
        within_threshold = F.abs(col(volume_col) - col("typical_mean")) <= max_distance
        return col(volume_col).between(col("low"), col("high")) & within_threshold

    def is_settled(self) -> Column:
        """Return whether clipping has converged (no outliers remain) or reached ``max_passes``."""
        converged = (col("low") == col("high")) | (
            self.keeps("low") & self.keeps("high")
        )
        return converged | (col("rounds") >= self.max_passes)


THREE_SIGMA_CLIPPING = ClippingConfig()


def compute_clipped_volume_baselines(
    trades: DataFrame, config: ClippingConfig = THREE_SIGMA_CLIPPING
) -> DataFrame:
    """Return per-security clipped statistics, inlier and outlier counts, and the number of passes that dropped rows."""
    valid_trades = trades.filter(all_not_null("security_id", "trade_volume"))
    volume = col("trade_volume").cast("double").alias("volume")
    volumes = materialize(valid_trades.select("security_id", volume), "volumes")
    pass_stats = [
        materialize(_aggregate_volume_stats(volumes, 0, count("*")), "clipping")
    ]
    while not (unconverged := pass_stats[-1].filter(~config.is_settled())).isEmpty():
        inliers = lookup_join(volumes, unconverged, ["security_id"], "inner").filter(
            config.keeps("volume")
        )
        pass_stats.append(
            materialize(
                _aggregate_volume_stats(inliers, len(pass_stats), F.max("total")),
                "clipping",
            )
        )
    outlier_count = (col("total") - col("kept_count")).alias("outlier_count")
    final_stats = reduce(DataFrame.union, pass_stats).filter(config.is_settled())
    return final_stats.select(
        "security_id",
        "rounds",
        "kept_count",
        outlier_count,
        "typical_mean",
        "typical_std",
    )


def _aggregate_volume_stats(
    volumes: DataFrame, num_passes: int, total_count: Column
) -> DataFrame:
    return volumes.groupBy("security_id").agg(
        lit(num_passes).alias("rounds"),
        total_count.alias("total"),
        count("*").alias("kept_count"),
        F.min("volume").alias("low"),
        F.max("volume").alias("high"),
        avg("volume").alias("typical_mean"),
        deviation("volume").alias("typical_std"),
    )
