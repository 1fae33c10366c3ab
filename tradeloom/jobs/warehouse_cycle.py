"""Incrementally refresh a warehouse's derived tables from its transactions, including late-arriving data.

A trade's system time does not indicate when it was loaded, but every write creates new file names. Each refresh
therefore records a digest of the file names in every trade date partition, and the next recomputes those that changed.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_seconds

from tradeloom.functions.amounts import exact_sum
from tradeloom.functions.dates import end_of_day, is_in_dates, utc_day
from tradeloom.jobs import derived_tables
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators.bitemporal import changed_between, current, known_as_of
from tradeloom.schemas import SYSTEM_PERIOD
from tradeloom.sources.tables import collect_distinct_dates
from tradeloom.sources.topics import Topic
from tradeloom.sources.warehouse import (
    ANOMALIES,
    PERFORMANCE_METRICS,
    REGIONS,
    PROCESSED_DAYS,
    TRANSACTIONS,
    Warehouse,
)
from tradeloom.streaming.runner import Runner
from tradeloom.streaming.warehouse_load import start_warehouse_load


def rebuild(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild all derived tables from the trades known at ``as_of``, for example after the regions change."""
    derived_tables.check_last_run_time(warehouse, as_of)
    TradeHistory(warehouse).fold()
    warehouse.table(PROCESSED_DAYS).create()
    history = warehouse.table(TRANSACTIONS).scan()
    derived_tables.rebuild(warehouse, history, warehouse.table(REGIONS).read(), as_of)
    _remember(warehouse, history, _file_digests(history, "known"), {})


def close_business_day(warehouse: Warehouse, day: date) -> list[date]:
    """Refresh the derived tables from the trades known at the end of a UTC day, and return the recomputed dates.

    Late trades, corrections and deletions are applied to earlier trade dates. A run is marked complete only in its
    last step, so a failed run is safe to retry. Missed business days are backfilled.
    """
    return _refresh_changed_days(
        warehouse,
        end_of_day(day),
        lambda history: known_as_of(history, end_of_day(day)),
        "known",
    )


def refresh_current(warehouse: Warehouse, run_time: datetime) -> list[date]:
    """Refresh the derived tables from the current trades, recorded at ``run_time``, and return the recomputed dates."""
    return _refresh_changed_days(warehouse, run_time, current, "current")


def ingest_and_refresh(
    warehouse: Warehouse, topic: Topic, checkpoint: str, run_time: datetime
) -> list[date]:
    """Ingest new records from the topic, then run :func:`refresh_current`. Safe to retry after a failure at any step."""
    start_warehouse_load(
        topic, warehouse, Runner(warehouse.spark, checkpoint)
    ).awaitTermination()
    return refresh_current(warehouse, run_time)


def compute_warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Extend ``compute_control_totals`` to all trade versions and the current performance metrics and anomalies."""
    row_count = count("*").alias("row_count")
    trades_by_day = (
        warehouse.table(TRANSACTIONS)
        .read()
        .groupBy(lit(TRANSACTIONS.name), utc_day("transaction_date"))
    )
    totals = derived_tables.compute_control_totals(warehouse).union(
        trades_by_day.agg(row_count, exact_sum("trade_value"))
    )
    for spec, date_column in ((PERFORMANCE_METRICS, "end_date"), (ANOMALIES, "date")):
        rows_by_day = current(warehouse.table(spec).read()).groupBy(
            lit(spec.name), date_column
        )
        totals = totals.union(rows_by_day.agg(row_count, lit(None)))
    return totals


def _refresh_changed_days(
    warehouse: Warehouse,
    run_time: datetime,
    select_versions: Callable[[DataFrame], DataFrame],
    view: str,
) -> list[date]:
    """Refresh changed dates using ``select_versions``. Dates last processed under another ``view`` are also recomputed."""
    last_run_time = derived_tables.check_last_run_time(warehouse, run_time)
    TradeHistory(warehouse).fold()
    history = warehouse.table(TRANSACTIONS).scan()
    digests = _file_digests(history, view)
    processed = {
        date.fromisoformat(row.day): row
        for row in warehouse.table(PROCESSED_DAYS).read().collect()
    }
    cached_change_times = {
        day: row.last_change
        for day, row in processed.items()
        if digests.get(day) == row.files
    }
    changed_days = (digests.keys() | processed.keys()) - cached_change_times.keys()
    if last_run_time:
        # Unchanged files can still contain system times later than the previous run.
        pending_days = [
            day
            for day, seconds in cached_change_times.items()
            if seconds is not None and seconds + 1 > last_run_time.timestamp()
        ]
        newly_visible = changed_between(
            history.filter(is_in_dates(col("trade_date"), pending_days)),
            last_run_time,
            run_time,
        )
        changed_days.update(collect_distinct_dates(newly_visible, "trade_date"))
    derived_tables.refresh_days(
        warehouse,
        select_versions(history),
        warehouse.table(REGIONS).read(),
        sorted(changed_days),
        run_time,
    )
    _remember(warehouse, history, digests, cached_change_times)
    return sorted(changed_days)


def _remember(
    warehouse: Warehouse,
    history: DataFrame,
    digests: dict[date, str],
    cached_change_times: dict[date, int],
) -> None:
    """Save each date's file digest and latest system time in epoch seconds, querying only the times not cached."""
    uncached_days = history.filter(
        is_in_dates(col("trade_date"), digests.keys() - cached_change_times.keys())
    ).groupBy("trade_date")
    change_times = cached_change_times | dict(
        uncached_days.agg(unix_seconds(F.max(greatest(*SYSTEM_PERIOD)))).collect()
    )
    rows = [
        (str(day), digest, change_times.get(day)) for day, digest in digests.items()
    ]
    warehouse.table(PROCESSED_DAYS).replace(
        warehouse.spark.createDataFrame(rows, PROCESSED_DAYS.schema)
    )


def _file_digests(history: DataFrame, view: str) -> dict[date, str]:
    """Hash each partition's file names. Uses exactly the files ``history`` reads, so a concurrent append is not missed."""
    digests = defaultdict(lambda: sha256(view.encode()))
    for path in sorted(history.inputFiles()):
        day, file_name = re.search(r"/trade_date=([^/]+)/([^/]+)$", path).groups()
        digests[date.fromisoformat(day)].update(file_name.encode())
    return {day: digest.hexdigest() for day, digest in digests.items()}
