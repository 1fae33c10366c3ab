"""Plans that maintain and query the bitemporal history of trades and their derived metrics."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tradeloom.jobs import change_log, derived_tables, versioned
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators import bitemporal, history_audit, summaries
from tradeloom.schemas import VALID_PERIOD
from tradeloom.session import run_concurrently
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.warehouse import (
    ANOMALIES,
    PERFORMANCE_METRICS,
    TRANSACTIONS,
    Warehouse,
)

VALID_AT = datetime(2025, 2, 12, 21, tzinfo=UTC)
KNOWN_AT = datetime(2025, 2, 15, tzinfo=UTC)
RUNS = tuple(
    datetime(2025, month, day, tzinfo=UTC) for month in (2, 3) for day in (1, 15)
)
ASKED_AT = (datetime(2025, 2, 20, 12, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


def bitemporal_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log's inserts with their valid-time and system-time periods."""
    return bitemporal.build_insert_versions(
        DataFolder(spark, data_dir).table("trade_changes")
    )


def bitemporal_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trade history with the change log's updates applied."""
    data = DataFolder(spark, data_dir)
    updated_history = bitemporal.apply_updates(
        data.table("trades"), data.table("trade_changes")
    )
    return Warehouse.in_scratch(spark).store(TRANSACTIONS, updated_history)


def bitemporal_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trade history with the change log's deletions applied."""
    data = DataFolder(spark, data_dir)
    updated_history = bitemporal.apply_deletions(
        data.table("trades"), data.table("trade_changes")
    )
    return Warehouse.in_scratch(spark).store(TRANSACTIONS, updated_history)


def amend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trades, apply the full change log without rewriting them, and return the history."""
    data = DataFolder(spark, data_dir)
    history = TradeHistory(Warehouse.in_scratch(spark))
    history.warehouse.table(TRANSACTIONS).replace(data.table("trades"))
    history.amend(data.table("trade_changes"))
    return history.read()


def valid_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = VALID_AT
) -> DataFrame:
    """Return trade versions as of valid time ``instant``, flagging those that are still current."""
    versions = bitemporal.valid_as_of(
        DataFolder(spark, data_dir).table("trades"), instant
    )
    return versions.withColumn("is_current", isnull("transaction_to"))


def known_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = KNOWN_AT
) -> DataFrame:
    """Return trade versions as of system time ``instant``, flagging those that were also valid at that time."""
    versions = bitemporal.known_as_of(
        DataFolder(spark, data_dir).table("trades"), instant
    )
    return versions.withColumn("valid_then", bitemporal.is_valid_at(instant))


def upsert_current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current trades table, merge the change log into it and return the result."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    change_log.seed_current_trades(warehouse, data.table("trades"))
    change_log.merge_current_trades(warehouse, data.table("trade_changes"))
    return change_log.read_current_trades(warehouse)


def version_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade versions whose system-time periods overlap, leave gaps or are invalid."""
    return history_audit.find_invalid_periods(
        DataFolder(spark, data_dir).table("trades")
    )


def trade_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade correction with its system time and changed columns."""
    return history_audit.build_audit_trail(DataFolder(spark, data_dir).table("trades"))


def summary_restatement(
    spark: SparkSession,
    data_dir: str,
    reported_at: datetime = RUNS[0],
    restated_at: datetime = RUNS[-1],
) -> DataFrame:
    """Return previously reported daily totals restated by late-arriving trades, corrections and deletions."""
    data = DataFolder(spark, data_dir)
    history = data.table("trades")
    regions = data.table("regions")
    return summaries.find_restated_totals(history, regions, reported_at, restated_at)


def late_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write closing prices and rolling ROI, refresh them from the change log and return the changed rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    change_log.write_rolling_roi(warehouse, data.current_trades())
    return change_log.update_rolling_roi(
        warehouse, data.current_trades(), data.table("trade_changes")
    )


def performance_history(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = RUNS
) -> DataFrame:
    """Return monthly performance across runs, showing when each version was recorded and superseded."""
    warehouse = Warehouse.in_scratch(spark)
    versioned.record_performance_history(
        warehouse, DataFolder(spark, data_dir).table("trades"), runs
    )
    return (
        warehouse.table(versioned.PERFORMANCE_HISTORY)
        .read()
        .drop(*VALID_PERIOD, "closes_digest")
    )


def anomaly_history(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = RUNS
) -> DataFrame:
    """Return volume anomalies across runs, showing when each was first detected, rescored or withdrawn."""
    warehouse = Warehouse.in_scratch(spark)
    versioned.record_anomaly_history(
        warehouse, DataFolder(spark, data_dir).table("trades"), runs
    )
    return (
        warehouse.table(versioned.ANOMALY_HISTORY)
        .read()
        .drop(*VALID_PERIOD, "latest_score")
    )


def derived_tables_as_of(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = ASKED_AT,
    valid_at: datetime = VALID_AT,
) -> DataFrame:
    """Backfill versioned performance metrics and anomalies, then read them as of each system time in ``instants``."""
    history = DataFolder(spark, data_dir).table("trades")
    warehouse = Warehouse.in_scratch(spark)
    backfill = partial(
        derived_tables.backfill_versions, warehouse, history=history, runs=RUNS[1:]
    )
    run_concurrently(
        spark, partial(backfill, PERFORMANCE_METRICS), partial(backfill, ANOMALIES)
    )
    snapshots = (
        derived_tables.read_reports_as_of(warehouse, known_at, valid_at)
        for known_at in instants
    )
    return reduce(DataFrame.union, snapshots)
