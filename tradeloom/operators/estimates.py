"""Approximate quantiles and distinct counts, using sketches whose size is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tradeloom.functions.conditions import all_not_null
from tradeloom.functions.dates import SECONDS_PER_DAY, seconds_between, utc_day
from tradeloom.operators.joins import lookup_join, semi_join, anti_join
from tradeloom.operators.order_statistics import compute_exact_quantiles

# Limits the relative rank error of approximate quantiles to 1/10,000.
_QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2^14 values and have a standard error of 0.8% above that.
_SKETCH_BITS = 14
# Amounts below this have at most 15 digits, so they round-trip through a double without precision loss.
_DOUBLE_PRECISION_LIMIT = 10**10

_VOLUME_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_volume_quantiles(trades: DataFrame) -> DataFrame:
    """Return the trade count and approximate p50, p95 and p99 volumes for each security.

    Every estimate is an observed volume. The sketch stores doubles, so securities whose volumes exceed double
    precision fall back to exact quantiles. Parquet statistics can usually rule out such volumes without a scan.
    """
    volume = col("trade_volume")
    volumes = trades.filter(all_not_null("security_id", "trade_volume")).select(
        "security_id", volume
    )
    trade_count = count("*").alias("trade_count")
    oversized_ids = volumes.filter(
        (volume >= _DOUBLE_PRECISION_LIMIT) | (volume <= -_DOUBLE_PRECISION_LIMIT)
    ).select("security_id")

    def compute_approx_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("security_id").agg(
            trade_count, *_approx_quantiles(volume, _VOLUME_QUANTILES)
        )

    if oversized_ids.isEmpty():
        return compute_approx_stats(volumes)
    fallback_volumes = semi_join(volumes, oversized_ids)
    exact_quantiles = (
        compute_exact_quantiles(
            fallback_volumes,
            ["security_id"],
            "trade_volume",
            list(_VOLUME_QUANTILES.values()),
        )
        .groupBy("security_id")
        .pivot("quantile", list(_VOLUME_QUANTILES.values()))
        .agg(F.min("lower"))
        .toDF("security_id", *_VOLUME_QUANTILES)
    )
    exact_stats = (
        fallback_volumes.groupBy("security_id")
        .agg(trade_count)
        .join(exact_quantiles, "security_id")
    )
    return compute_approx_stats(anti_join(volumes, oversized_ids)).unionByName(
        exact_stats
    )


def estimate_active_securities(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct counts of traded securities per region name.

    Trades are scanned once. Each seven-day count comes from a union of the daily sketches.
    """
    # Hash the IDs first, because the theta sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("security_id"), _SKETCH_BITS)
    daily_sketches = (
        trades.filter(all_not_null("security_id", "transaction_date"))
        .groupBy(utc_day("transaction_date").alias("traded_on"), "region_id")
        .agg(count("*").alias("trades"), sketch.alias("securities"))
    )
    is_same_day = col("days_later") == 0

    def estimate_distinct_count(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_BITS))

    return (
        lookup_join(daily_sketches, regions, ["region_id"])
        .withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("traded_on", "days_later").alias("date"), "region_name")
        .agg(
            F.sum(when(is_same_day, col("trades"))).alias("trade_count"),
            estimate_distinct_count(when(is_same_day, col("securities"))).alias(
                "day_securities"
            ),
            estimate_distinct_count(col("securities")).alias("week_securities"),
        )
        .filter(isnotnull("trade_count"))
    )


def estimate_recording_delays(history: DataFrame) -> DataFrame:
    """Summarize the delay in seconds between a trade's execution and its first version, per trade date."""
    delay = seconds_between("first.transaction_date", "first.transaction_from")
    return (
        history.filter(
            all_not_null("transaction_id", "transaction_date", "transaction_from")
        )
        .groupBy("transaction_id")
        .agg(F.min(struct("transaction_from", "transaction_date")).alias("first"))
        .groupBy(utc_day("first.transaction_date").alias("date"))
        .agg(
            count("*").alias("trade_count"),
            count_if(delay > SECONDS_PER_DAY).alias("over_one_day"),
            F.max(delay).alias("max_delay"),
            *_approx_quantiles(delay, _DELAY_QUANTILES),
        )
    )


def _approx_quantiles(column: Column, quantiles: dict[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
