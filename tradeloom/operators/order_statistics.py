"""Exact quantiles and top-fraction selection for data too large to sort in a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from tradeloom.operators.joins import lookup_join
from tradeloom.scratch import materialize

# Relative rank error for quantile sketches. Their bounds are widened by four times this error.
_SKETCH_ERROR = 1e-4
_QUANTILE_MARGIN = 4 * _SKETCH_ERROR


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float]
) -> DataFrame:
    """Compute the exact lower and upper quantile values of a non-null column, per key and ``quantile``.

    ``lower`` is the first value whose cumulative fraction reaches the quantile and ``upper`` the first to exceed
    it. Spark's built-in exact percentile holds an entire group in one task's memory. Instead, a sketch first
    bounds each quantile. Values below the bounds are only counted, leaving about 0.1% of a large group to sort.
    """

    def estimate_bounds(quantile: float) -> Column:
        quantile_range = [
            max(0.0, quantile - _QUANTILE_MARGIN),
            min(1.0, quantile + _QUANTILE_MARGIN),
        ]
        low, high = (
            percentile_approx(double_value, quantile_range, round(1 / _SKETCH_ERROR))[
                index
            ]
            for index in (0, 1)
        )
        return struct(
            lit(quantile).alias("quantile"), low.alias("low"), high.alias("high")
        )

    double_value = col(column).cast("double")
    value = col("value")
    group_bounds = df.groupBy(*keys).agg(
        array(*map(estimate_bounds, quantiles)).alias("brackets"),
        count("*").alias("size"),
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "quantile").orderBy(value.asc_nulls_first())
    )
    return (
        lookup_join(df, group_bounds, keys)
        .select(*keys, column, "size", inline("brackets"))
        .filter(double_value <= col("high"))
        .groupBy(
            *keys,
            "quantile",
            "size",
            when(double_value >= col("low"), col(column)).alias("value"),
        )
        .agg(count("*").alias("copies"))
        .withColumn("excess", cumulative_count - col("quantile") * col("size"))
        .filter(col("excess") >= 0)
        .groupBy(*keys, "quantile")
        .agg(
            F.min(value).alias("lower"),
            F.min(when(col("excess") > 0, value)).alias("upper"),
        )
    )


def compute_exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of a non-null column per key, averaging the two middle values for an even count."""
    middle_values = compute_exact_quantiles(df, keys, column, [0.5])
    return middle_values.select(
        *keys, ((col("lower") + col("upper")) / 2).alias("median")
    )


def flag_top_fraction(
    scored_df: DataFrame, keys: Sequence[str], fraction: Fraction, total_rows: int
) -> DataFrame:
    """Add a ``flagged`` column that is true for exactly the top ``fraction`` of ``total_rows`` by ``score``."""
    if total_rows == 0:
        return scored_df.withColumn("flagged", lit(False))
    sort_key = struct(-col("score"), *keys)
    cutoff = (
        find_top_fraction_cutoff(scored_df, keys, fraction, total_rows)
        .select(sort_key)
        .scalar()
    )
    return scored_df.withColumn("flagged", sort_key <= cutoff)


def find_top_fraction_cutoff(
    scored_df: DataFrame, keys: Sequence[str], fraction: Fraction, total_rows: int
) -> DataFrame:
    """Return the lowest-ranked row in the top ``fraction`` by ``score``.

    The row count is rounded up, and ties are broken by ascending keys. A fraction of a large table can still
    be large, so rows are prefiltered with a quantile sketch and then sorted across the cluster. The sizes of
    the sorted partitions give the cutoff row's partition and offset.
    """
    rank = math.ceil(fraction * total_rows)
    sort_order = [desc("score"), *keys]
    scored_df = scored_df.select("score", *keys)
    (min_score,) = scored_df.approxQuantile(
        "score", [max(0.0, 1 - rank / total_rows - _QUANTILE_MARGIN)], _SKETCH_ERROR
    )
    position_columns = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    ranked_df = materialize(
        scored_df.filter(col("score") >= min_score)
        .orderBy(*sort_order)
        .withColumns(position_columns),
        "ranked",
    )
    partition_stats = ranked_df.groupBy("part").agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    for _, start, size in sorted(partition_stats.collect()):
        if rank <= size:
            return ranked_df.filter(col("position") == start + rank - 1).drop(
                *position_columns
            )
        rank -= size
    raise ValueError(f"There are fewer rows than the stated total of {total_rows}.")
