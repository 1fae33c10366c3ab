"""Statistical anomaly detectors that compare each value with earlier values in its time series.

Each series has one row per day, so window partitions stay small regardless of trading volume. Baselines count
observations rather than calendar days, exclude the current value, and include previously flagged days.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    floor,
    format_string,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tradeloom.functions.amounts import EPSILON, deviation, mean_amount, safe_divide
from tradeloom.functions.conditions import all_not_null, is_true
from tradeloom.functions.ids import surrogate_id
from tradeloom.operators.bitemporal import with_valid_period
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.performance import compute_daily_returns
from tradeloom.operators.volumes import METRIC_KEY, SERIES_KEY, filter_metric_trades


@dataclass(frozen=True)
class DetectionRule:
    """Flags a value if its absolute score reaches ``threshold``, given at least ``min_history`` baseline values."""

    threshold: float
    min_history: int = 5

    def flags(self) -> Column:
        """Return whether a row's ``score`` is anomalous, or null if the score is null."""
        return F.abs("score") >= self.threshold


THREE_SIGMA = DetectionRule(threshold=3.0)
LARGE_SHIFT = DetectionRule(threshold=0.75)

STATISTICAL_ANOMALY_TYPES = ("high_volume", "low_volume", "volume_shift", "price_spike")


def detect_zscore_anomalies(
    metrics: DataFrame,
    lookback: int = 14,
    rule: DetectionRule = THREE_SIGMA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the days whose mean volume has an anomalous z-score relative to the lookback window."""
    scored = _with_zscore(
        _select_observations(metrics, by),
        "observed",
        _lookback_window([*SERIES_KEY, *by], lookback),
        rule,
    )
    anomaly_type = (
        when(col("score") > 0, "high_volume")
        .otherwise("low_volume")
        .alias("anomaly_type")
    )
    return scored.filter(rule.flags()).select(
        *METRIC_KEY,
        *by,
        anomaly_type,
        "observed",
        "baseline_mean",
        "baseline_std",
        "score",
    )


def detect_moving_average_anomalies(
    metrics: DataFrame, lookback: int = 7, rule: DetectionRule = LARGE_SHIFT
) -> DataFrame:
    """Return the days whose mean volume has a large relative deviation from the trailing moving average."""
    window = _lookback_window(SERIES_KEY, lookback)
    return (
        _select_observations(metrics)
        .withColumns(
            {
                "moving_average": avg("observed").over(window),
                "seen": count("*").over(window),
            }
        )
        .withColumn("score", _relative_shift(col("moving_average"), col("seen"), rule))
        .filter(rule.flags())
        .select(
            *METRIC_KEY,
            lit("volume_shift").alias("anomaly_type"),
            "observed",
            "moving_average",
            "score",
        )
    )


def detect_price_spike_anomalies(
    closes: DataFrame, lookback: int = 14, rule: DetectionRule = THREE_SIGMA
) -> DataFrame:
    """Detect daily returns with an anomalous z-score, in either direction, against the security's previous returns."""
    returns = compute_daily_returns(closes).filter(isnotnull("daily_return"))
    anomaly_type = lit("price_spike").alias("anomaly_type")
    return (
        _with_zscore(
            returns, "daily_return", _lookback_window(["security_id"], lookback), rule
        )
        .filter(rule.flags())
        .select(
            "security_id",
            "date",
            anomaly_type,
            "closing_price",
            "daily_return",
            "score",
        )
    )


def compute_ema_scores(
    metrics: DataFrame, alpha: float = 0.25, rule: DetectionRule = LARGE_SHIFT
) -> DataFrame:
    """Score each day against the exponential moving average (EMA) of all earlier days in its series.

    The EMA starts at the first observation and gives each later one the weight ``alpha``. This recurrence is
    equivalent to a running sum of observations scaled by powers of the decay factor, which a window computes in
    linear time. To avoid overflowing a double, the sum restarts in blocks, each carrying over the final value of
    the previous block. Blocks are long enough that anything older has decayed by a factor of 1e-100.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_length = math.ceil(-100 / math.log10(decay))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("date")
    history_count = col("seen")
    block_offset = col("seen") % block_length

    scaled = (
        col("observed")
        * when(history_count == 0, 1.0).otherwise(alpha)
        * F.pow(decay, -block_offset)
    )
    block_end = when(block_offset == block_length - 1, col("block_level"))
    carryover = last(block_end, ignorenulls=True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _select_observations(metrics)
        .withColumn("seen", row_number().over(series_window) - 1)
        .withColumn("block", floor(history_count / block_length))
        .withColumn(
            "block_level", F.sum(scaled).over(block_window) * F.pow(decay, block_offset)
        )
        .withColumn(
            "level",
            col("block_level") + zeroifnull(carryover) * F.pow(decay, block_offset + 1),
        )
        .withColumn("expected", lag("level").over(series_window))
        .withColumn("score", _relative_shift(col("expected"), history_count, rule))
        .select(
            *METRIC_KEY,
            "observed",
            "expected",
            "score",
            is_true(rule.flags()).alias("flagged"),
        )
    )


def build_anomaly_records(metrics: DataFrame, closes: DataFrame) -> DataFrame:
    """Run the z-score, moving-average and price spike detectors and return rows for the anomalies table."""
    spikes = detect_price_spike_anomalies(closes).withColumn(
        "region_id", lit(None).cast("string")
    )
    anomaly_dfs = [
        to_anomaly_records(
            detect_zscore_anomalies(metrics),
            format_string(
                "Mean volume %.2f is %+.1f deviations from its recent days",
                "observed",
                "score",
            ),
        ),
        to_anomaly_records(
            detect_moving_average_anomalies(metrics),
            format_string(
                "Mean volume %.2f against a moving average of %.2f",
                "observed",
                "moving_average",
            ),
        ),
        to_anomaly_records(
            spikes,
            format_string(
                "Return %+.4f is %+.1f deviations from recent returns",
                "daily_return",
                "score",
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, anomaly_dfs)


def to_anomaly_records(anomalies: DataFrame, description: Column) -> DataFrame:
    """Convert rows with ``anomaly_type`` and ``score`` to records with a deterministic ID and one-day valid period."""
    records = anomalies.select(
        surrogate_id("anomaly", *METRIC_KEY, "anomaly_type").alias("anomaly_id"),
        *METRIC_KEY,
        "anomaly_type",
        F.abs("score").alias("anomaly_score"),
        description.alias("description"),
    )
    return with_valid_period(records, "date", "date")


def get_top_trades_per_anomaly(
    anomalies: DataFrame, trades: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` largest trades for each anomaly's security, region and day, with their volume share.

    Spark applies the rank limit on ``place`` in each task before the shuffle, so high-volume days do not cause skew.
    """
    matched = lookup_join(
        filter_metric_trades(trades),
        anomalies.select(*METRIC_KEY, "score"),
        METRIC_KEY,
        "inner",
    )
    daily_totals = matched.groupBy(*METRIC_KEY).agg(
        F.sum("trade_volume").alias("day_volume")
    )
    rank_window = Window.partitionBy(*METRIC_KEY).orderBy(
        desc("trade_volume"), asc_nulls_last("transaction_id")
    )
    top_trades = matched.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    volume_share = safe_divide(col("trade_volume"), col("day_volume")).alias(
        "volume_share"
    )
    return lookup_join(top_trades, daily_totals, METRIC_KEY).select(
        *METRIC_KEY, "place", "transaction_id", "trade_volume", volume_share, "score"
    )


def compute_volume_baselines(
    trades: DataFrame, rule: DetectionRule = THREE_SIGMA
) -> DataFrame:
    """Compute trade volume mean and standard deviation for each security with enough trades and nonzero variance."""
    return (
        trades.filter(all_not_null("security_id", "trade_volume"))
        .groupBy("security_id")
        .agg(
            count("*").alias("seen"),
            mean_amount("trade_volume").alias("baseline_mean"),
            deviation("trade_volume").alias("baseline_std"),
        )
        .filter((col("seen") >= rule.min_history) & (col("baseline_std") >= EPSILON))
        .drop("seen")
    )


def detect_outlier_trades(
    trades: DataFrame, baselines: DataFrame, rule: DetectionRule = THREE_SIGMA
) -> DataFrame:
    """Return batch or streaming trades that are outliers against :func:`compute_volume_baselines`, with ``score``."""
    return (
        lookup_join(trades, baselines, ["security_id"], "inner")
        .withColumn("score", _zscore("trade_volume"))
        .filter(rule.flags())
        .drop("baseline_mean", "baseline_std")
    )


def _select_observations(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return metrics.select(
        *METRIC_KEY, *by, col("average_trade_volume").cast("double").alias("observed")
    )


def _lookback_window(partition_keys: Sequence[str], lookback: int) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys).orderBy("date").rowsBetween(-lookback, -1)
    )


def _zscore(column: str) -> Column:
    return try_divide(col(column) - col("baseline_mean"), col("baseline_std"))


def _with_zscore(
    df: DataFrame, column: str, window: WindowSpec, rule: DetectionRule
) -> DataFrame:
    baseline = {
        "baseline_mean": avg(column).over(window),
        "baseline_std": stddev_samp(column).over(window),
        "seen": count("*").over(window),
    }
    has_valid_baseline = (col("seen") >= rule.min_history) & (
        col("baseline_std") >= EPSILON
    )
    return df.withColumns(baseline).withColumn(
        "score", when(has_valid_baseline, _zscore(column))
    )


def _relative_shift(
    expected: Column, history_count: Column, rule: DetectionRule
) -> Column:
    has_valid_baseline = (history_count >= rule.min_history) & (
        F.abs(expected) > EPSILON
    )
    return when(has_valid_baseline, try_divide(col("observed"), expected) - 1)
