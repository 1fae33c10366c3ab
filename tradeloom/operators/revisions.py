"""Convert the results of successive runs into system-versioned rows (SCD Type 2)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    equal_null,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tradeloom.functions.conditions import is_true


@dataclass(frozen=True)
class VersioningConfig:
    """Configuration for tracking row changes in a derived table across runs.

    ``key`` identifies a row. ``unchanged`` compares the non-key columns of two consecutive runs, passed as
    structs, and returns whether the current version stays open. A version keeps the values from its first run,
    except for the ``following`` columns, which are updated in place from its latest run.
    """

    key: Sequence[str]
    unchanged: Callable[[Column, Column], Column] = equal_null
    following: Sequence[str] = ()


def compute_version_changes(
    open_versions: DataFrame,
    results: DataFrame,
    runs: Sequence[datetime],
    config: VersioningConfig,
) -> DataFrame:
    """Return the versions inserted, closed or updated by a series of runs, omitting unchanged open versions.

    ``results`` must have at most one row per key and ``run_at``, and ``runs`` lists the run timestamps in order.
    A version is closed by the first run in which its values change (``end_reason`` is ``rescored``) or its key
    is missing (``withdrawn``). Any number of runs needs only one shuffle, with one row per key and run.
    """
    key_cols = list(config.key)
    value_cols = [name for name in results.columns if name not in (*key_cols, "run_at")]
    run_timestamps = array(*map(lit, runs))
    values = struct(*value_cols).alias("values")
    run_index = col("run")
    # Treat the existing open versions as run 0.
    timeline = open_versions.select(
        *key_cols, lit(0).alias("run"), "transaction_from", values
    ).union(
        results.filter(col("run_at").isin(*runs)).select(
            *key_cols,
            array_position(run_timestamps, col("run_at")).cast("int"),
            "run_at",
            values,
        )
    )

    key_window = Window.partitionBy(*key_cols).orderBy(run_index)
    is_same_version = (
        lag(run_index).over(key_window) == run_index - 1
    ) & config.unchanged(lag("values").over(key_window), col("values"))
    versions = (
        timeline.withColumns(
            {
                "starts": ~is_true(is_same_version),
                "next_run": lead(run_index).over(key_window),
            }
        )
        .withColumn("version", count_if("starts").over(key_window))
        .groupBy(*key_cols, "version")
        .agg(
            min_by(struct("run", "transaction_from", "values"), run_index).alias(
                "first"
            ),
            max_by(struct("run", "next_run", "values"), run_index).alias("last"),
        )
        .withColumn("transaction_to", get(run_timestamps, col("last.run")))
    )

    is_closed = isnotnull("transaction_to")
    is_changed = is_closed | (col("first.run") > 0)
    for name in config.following:
        is_changed |= ~equal_null(f"first.values.{name}", f"last.values.{name}")
    end_reason = when(col("last.next_run") == col("last.run") + 1, "rescored").when(
        is_closed, "withdrawn"
    )
    return versions.filter(is_changed).select(
        *key_cols,
        *(
            f"{'last' if name in config.following else 'first'}.values.{name}"
            for name in value_cols
        ),
        "first.transaction_from",
        "transaction_to",
        end_reason.alias("end_reason"),
    )
