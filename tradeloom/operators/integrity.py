"""Integrity checks that report violations of constraints that file-based tables cannot enforce."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tradeloom.functions.amounts import exact_product, exact_sum
from tradeloom.functions.conditions import all_not_null, is_true, concat_matching_names
from tradeloom.functions.dates import utc_day
from tradeloom.operators.deduplication import VERSION_KEY
from tradeloom.operators.dimensions import enrich_with_securities
from tradeloom.operators.parsing import drop_missing_ids
from tradeloom.schemas import TRADE_FACTS

VALUE_TOLERANCE = Decimal("0.01")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total, distinct and current row counts.

    A distinct count of 1 means the rows are exact duplicates. If the table has no system-time period,
    every row counts as current.
    """
    is_current = (
        isnull("transaction_to") if "transaction_to" in df.columns else lit(True)
    )
    return (
        df.filter(isnotnull(key))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(when(is_current, col("copies")).otherwise(0)).alias("current_rows"),
        )
        .filter(col("row_count") > 1)
    )


def orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return each non-null foreign key value that has no parent row, with its row count and ``aggregates``.

    Child rows are aggregated first, so the join sees one row per key regardless of skew.
    """
    return (
        child_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("row_count"), *aggregates)
        .join(parent_df.select(key), key, "left_anti")
        .withColumnRenamed(key, "key_value")
        .select(lit(key).alias("column_name"), "*")
    )


def find_orphan_keys(
    trades: DataFrame, securities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return security and region IDs missing from their dimensions, with trade time range and total value."""
    aggregates = (
        F.min("transaction_date").alias("first_trade"),
        F.max("transaction_date").alias("last_trade"),
        exact_sum("trade_value").alias("total_trade_value"),
    )
    return orphans(trades, securities, "security_id", *aggregates).unionByName(
        orphans(trades, regions, "region_id", *aggregates)
    )


def find_inconsistent_trades(trades: DataFrame, securities: DataFrame) -> DataFrame:
    """Return trades that fail consistency checks, listing every failed check in ``faults``.

    ``value``: the value differs from volume times price by more than a cent. ``type``: the security type differs
    from the dimension's. ``amount``: volume or price is not positive. ``period``: the valid-time period is empty.
    """
    value = col("trade_value")
    volume = col("trade_volume")
    price = col("price_per_unit")
    is_within_tolerance = exact_product(volume, price).between(
        value - VALUE_TOLERANCE, value + VALUE_TOLERANCE
    )
    violations = {
        "value": all_not_null("trade_value", "trade_volume", "price_per_unit")
        & ~is_true(is_within_tolerance),
        "type": col("security_type") != col("listed_security_type"),
        "amount": (volume <= 0) | (price <= 0),
        "period": col("valid_to") <= col("valid_from"),
    }
    return (
        enrich_with_securities(trades, securities)
        .select(
            *VERSION_KEY,
            "security_id",
            concat_matching_names(violations).alias("faults")
        )
        .filter(col("faults") != "")
    )


def reconcile_versions(
    topic_trades: DataFrame, warehouse_trades: DataFrame
) -> DataFrame:
    """Assign each trade version a ``status``: ``topic_only``, ``warehouse_only``, ``matched`` or ``different``.

    A version matches if all its rows in both sources agree on every column except ``transaction_to``, which
    only the warehouse maintains. This is equivalent to the minimum row equaling the maximum, so a single
    aggregation is enough and avoids a many-to-many join between duplicates.
    """
    facts = struct(*TRADE_FACTS.names[1:]).alias("facts")
    combined_trades = topic_trades.select(
        *VERSION_KEY, facts, lit(True).alias("on_topic")
    ).unionByName(
        warehouse_trades.select(*VERSION_KEY, facts, lit(False).alias("on_topic"))
    )
    status = (
        when(bool_and("on_topic"), "topic_only")
        .when(~bool_or("on_topic"), "warehouse_only")
        .when(F.min("facts") == F.max("facts"), "matched")
        .otherwise("different")
    )
    versions = drop_missing_ids(combined_trades).filter(isnotnull("transaction_from"))
    return versions.groupBy(*VERSION_KEY).agg(status.alias("status"))


def summarize_daily_reconciliation(
    topic_trades: DataFrame, warehouse_trades: DataFrame
) -> DataFrame:
    """Count the versions from :func:`reconcile_versions` by recorded date and status."""
    return (
        reconcile_versions(topic_trades, warehouse_trades)
        .groupBy(utc_day("transaction_from").alias("recorded_date"), "status")
        .agg(count("*").alias("versions"))
    )
