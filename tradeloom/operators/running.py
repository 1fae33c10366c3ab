"""Running aggregates over time series too large for a single task.

``Window.partitionBy(key)`` sorts all rows for a key in a single task. That is fine for daily series, which
have at most one row per day, but not for trade versions or topic partition samples. This module splits each
series into time buckets. One window runs within each bucket, a second runs over one partial aggregate per
bucket, and the two results are combined. Each window partition holds only one bucket of a key, or that
key's partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    unix_seconds,
    zeroifnull,
)

_BUCKET_COLUMN = "time_slice"
_MIN_BUCKET_SENTINEL = -(2**62)


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.min, least)


def running_count() -> RunningAggregate:
    """Define a running row count."""
    return RunningAggregate(
        lit(1), F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def over_earlier_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    slice_length: timedelta,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate all earlier rows with the same key.

    Keys must be non-null and have at most one row per timestamp. Null timestamps sort first.
    """
    return _compute_running_aggregates(rows, keys, time, slice_length, columns, asc)


def over_later_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    slice_length: timedelta,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate all later rows with the same key. See :func:`over_earlier_rows` for constraints."""
    return _compute_running_aggregates(rows, keys, time, slice_length, columns, desc)


def _compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    slice_length: timedelta,
    columns: Mapping[str, RunningAggregate],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    bucket_id = floor(unix_seconds(time) / slice_length.total_seconds())
    bucketed_rows = rows.withColumn(
        _BUCKET_COLUMN, coalesce(bucket_id, lit(_MIN_BUCKET_SENTINEL))
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_bucket_window = preceding_frame.partitionBy(*keys, _BUCKET_COLUMN).orderBy(
        sort_order(time)
    )
    cross_bucket_window = preceding_frame.partitionBy(*keys).orderBy(
        sort_order(_BUCKET_COLUMN)
    )

    partial_aggs = []
    prefix_cols = {}
    in_bucket_cols = {}
    output_cols = []
    for name, spec in columns.items():
        prefix_col = f"{name}_carried"
        partial_aggs.append(spec.aggregate(spec.value).alias(prefix_col))
        prefix_cols[prefix_col] = spec.aggregate(col(prefix_col)).over(
            cross_bucket_window
        )
        in_bucket_cols[name] = spec.aggregate(spec.value).over(in_bucket_window)
        output_cols.append(spec.combine(col(name), col(prefix_col)).alias(name))

    prefix_aggregates = (
        bucketed_rows.groupBy(*keys, _BUCKET_COLUMN)
        .agg(*partial_aggs)
        .withColumns(prefix_cols)
    )
    return (
        bucketed_rows.withColumns(in_bucket_cols)
        # Most keys have a single bucket, so their prefix aggregates are null and can be dropped before the join.
        .join(
            prefix_aggregates.dropna(how="all", subset=list(prefix_cols)),
            [*keys, _BUCKET_COLUMN],
            "left",
        ).select(*rows.columns, *output_cols)
    )
