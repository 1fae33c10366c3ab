"""Incrementally maintain the current state of every trade from a change log.

The state table has one row per ID. ``last_recorded`` is the timestamp of the latest known event for that ID,
and IDs that are no longer ``live`` are retained as tombstones. A late-arriving change can therefore be
identified as stale without reading the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, struct, when

from tradeloom.functions.rows import get_struct_fields, max_row
from tradeloom.operators.bitemporal import CHANGE_TYPES
from tradeloom.schemas import BOOLEAN, LONG, TIMESTAMP, TRADE_FACTS, schema

TRADE_STATE_SCHEMA = schema(
    *TRADE_FACTS,
    transaction_from=TIMESTAMP,
    live=BOOLEAN,
    last_recorded=TIMESTAMP,
    change_id=LONG,
)

_FACT_COLUMNS = TRADE_FACTS.names[1:]


def build_state_from_history(history: DataFrame) -> DataFrame:
    """Build the current state of each ID from its history. If several versions are open, the latest wins."""
    open_version = when(
        isnull("transaction_to"), struct("transaction_from", *_FACT_COLUMNS)
    )
    return (
        history.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.max(open_version).alias("version"),
            F.max(greatest("transaction_from", "transaction_to")).alias(
                "last_recorded"
            ),
        )
        .select(
            "transaction_id",
            *get_struct_fields("version", [*_FACT_COLUMNS, "transaction_from"]),
            isnotnull("version").alias("live"),
            "last_recorded",
            lit(None).cast(LONG).alias("change_id"),
        )
    )


def state_updates(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the row to upsert for each ID that is new or whose latest change is newer than its stored state."""
    latest_changes = (
        changes.filter(col("change_type").isin(*CHANGE_TYPES))
        .groupBy("transaction_id")
        .agg(
            max_row(["recorded_at", "change_id", "change_type", *_FACT_COLUMNS]).alias(
                "change"
            )
        )
    )
    change = col("change")
    last_recorded = col("last_recorded")
    is_newer = (
        last_recorded.isNull()
        | (change["recorded_at"] > last_recorded)
        | (
            (change["recorded_at"] == last_recorded)
            & (change["change_id"] > col("change_id"))
        )
    )
    return (
        latest_changes.join(
            state.select("transaction_id", "last_recorded", "change_id"),
            "transaction_id",
            "left",
        )
        .filter(is_newer)
        .select(
            "transaction_id",
            *get_struct_fields("change", _FACT_COLUMNS),
            change["recorded_at"].alias("transaction_from"),
            (change["change_type"] != "delete").alias("live"),
            change["recorded_at"].alias("last_recorded"),
            change["change_id"].alias("change_id"),
        )
    )


def get_live_trades(state: DataFrame) -> DataFrame:
    """Return the trades that have not been deleted. ``changed`` marks those that came from the change log."""
    return state.filter("live").select(
        *TRADE_FACTS.names, "transaction_from", isnotnull("change_id").alias("changed")
    )
