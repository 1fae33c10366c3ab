"""Null-safe helpers for many-to-one lookup joins, semi joins and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Null keys match each other.

    There is no broadcast hint, because most lookup tables grow with the data. Spark broadcasts one only
    while it is below ``spark.sql.autoBroadcastJoinThreshold``; above that it shuffles, and adaptive query
    execution (AQE) splits skewed partitions. AQE can do so only if both sides are shuffled for the join itself.
    The null-safe comparison ensures that, even when ``lookup_df`` has just been grouped by ``join_keys``.
    """
    aliases = {key: f"looked_up_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, joining on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_anti")
