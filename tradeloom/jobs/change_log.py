"""Jobs that apply the change log to warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from tradeloom.functions.dates import filing_day
from tradeloom.operators.corrections import (
    ROLLING_CLOSES_SCHEMA,
    compute_rolling_close_changes,
    compute_rolling_closes,
)
from tradeloom.operators.current_state import (
    TRADE_STATE_SCHEMA,
    get_live_trades,
    build_state_from_history,
    state_updates,
)
from tradeloom.operators.prices import BAR_KEY
from tradeloom.scratch import materialize
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.warehouse import Warehouse

# Partitioned by last-modified date: most changes affect recent trades, so they touch few partitions.
CURRENT_TRADES = TableSpec(
    "current_trades",
    TRADE_STATE_SCHEMA,
    "recorded_date",
    lambda: filing_day("last_recorded"),
)
ROLLING_ROI = TableSpec(
    "rolling_roi", ROLLING_CLOSES_SCHEMA, "month", lambda: trunc("date", "month")
)


def seed_current_trades(warehouse: Warehouse, history: DataFrame) -> None:
    """Initialize the current trades table from a trade history."""
    warehouse.table(CURRENT_TRADES).replace(build_state_from_history(history))


def merge_current_trades(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge inserts, updates and deletes into the current trades table, ignoring stale and duplicate changes."""
    table = warehouse.table(CURRENT_TRADES)
    table.recover()
    updates = materialize(state_updates(table.read(), changes), "state-updates")
    table.merge(updates, updates.select("transaction_id"))


def read_current_trades(warehouse: Warehouse) -> DataFrame:
    """Return the current row for each trade, excluding deleted trades."""
    return get_live_trades(warehouse.table(CURRENT_TRADES).read())


def write_rolling_roi(warehouse: Warehouse, trades: DataFrame) -> None:
    """Overwrite the rolling ROI table with the closing prices and rolling ROI of the given trades."""
    warehouse.table(ROLLING_ROI).replace(compute_rolling_closes(trades))


def update_rolling_roi(
    warehouse: Warehouse, trades: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply a change log to the table written by :func:`write_rolling_roi` and return the changed rows."""
    table = warehouse.table(ROLLING_ROI)
    table.recover()
    updates = materialize(
        compute_rolling_close_changes(table.read(), trades, changes), "altered-closes"
    )
    table.merge(updates.filter(col("action") != "removed"), updates.select(*BAR_KEY))
    return updates
