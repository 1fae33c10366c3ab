"""Propagate late-arriving trade corrections to daily closes and rolling ROI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tradeloom.functions.rows import get_struct_fields, max_row
from tradeloom.operators.joins import lookup_join, semi_join, anti_join
from tradeloom.operators.performance import rolling_roi
from tradeloom.operators.prices import (
    BAR_KEY,
    compute_daily_closes,
    filter_priced_trades,
)
from tradeloom.schemas import AMOUNT, DATE, DOUBLE, STRING, schema
from tradeloom.scratch import materialize

ROLLING_CLOSES_SCHEMA = schema(
    security_id=STRING,
    date=DATE,
    closing_price=AMOUNT,
    base_price=AMOUNT,
    rolling_roi=DOUBLE,
)

_PRICE_COLUMNS = ("transaction_date", "security_id", "price_per_unit")


def compute_rolling_closes(trades: DataFrame) -> DataFrame:
    """Compute daily closes with their rolling ROI and its base price."""
    return rolling_roi(compute_daily_closes(trades)).select(
        *ROLLING_CLOSES_SCHEMA.names
    )


def compute_rolling_close_changes(
    stored_closes: DataFrame, trades: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the rows of ``stored_closes = compute_rolling_closes(trades)`` that a change log adds, changes or removes.

    Each ID's latest change replaces its trades, unless one of them was recorded later. Closes are recomputed
    only for the old and new dates of those trades, and ROI only for the affected securities.
    """
    deltas = materialize(_compute_trade_deltas(trades, changes), "moved-trades")
    affected_keys = filter_priced_trades(deltas).select(*BAR_KEY)
    unchanged = anti_join(
        semi_join(filter_priced_trades(trades), affected_keys),
        deltas.select("transaction_id"),
    )
    corrected = unchanged.select("transaction_id", *_PRICE_COLUMNS).unionByName(
        deltas.filter("enters").drop("enters")
    )

    old_closes = semi_join(stored_closes, affected_keys.select("security_id"))
    closes = (
        anti_join(old_closes, affected_keys)
        .select(*BAR_KEY, "closing_price")
        .unionByName(compute_daily_closes(corrected))
    )
    prices = struct("closing_price", "base_price")
    action = (
        when(isnull("old_prices"), "added")
        .when(isnull("closing_price"), "removed")
        .when(col("old_prices") != prices, "changed")
    )
    return (
        rolling_roi(closes)
        .join(
            old_closes.select(*BAR_KEY, prices.alias("old_prices")),
            list(BAR_KEY),
            "full",
        )
        .select(
            *BAR_KEY,
            action.alias("action"),
            "closing_price",
            "base_price",
            "rolling_roi"
        )
        .filter(isnotnull("action"))
    )


def _compute_trade_deltas(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the before-images (``enters`` is false) and after-images (``enters`` is true) of changed trades."""
    affected = semi_join(trades, changes.select("transaction_id"))
    last_recorded = affected.groupBy("transaction_id").agg(
        F.max("transaction_from").alias("last_recorded")
    )
    effective_changes = (
        changes.groupBy("transaction_id")
        .agg(
            max_row(["recorded_at", "change_id", "change_type", *_PRICE_COLUMNS]).alias(
                "change"
            )
        )
        .join(last_recorded, "transaction_id", "left")
        .filter(
            isnull("last_recorded")
            | (col("last_recorded") <= col("change.recorded_at"))
        )
    )
    after_images = effective_changes.filter(
        col("change.change_type") != "delete"
    ).select(
        "transaction_id",
        *get_struct_fields("change", _PRICE_COLUMNS),
        lit(True).alias("enters")
    )
    before_images = lookup_join(
        trades, effective_changes, ["transaction_id"], "left_semi"
    )
    return after_images.union(
        before_images.select("transaction_id", *_PRICE_COLUMNS, lit(False))
    )
