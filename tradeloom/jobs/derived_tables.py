"""Full rebuilds and incremental refreshes of the tables derived from trades."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from tradeloom.functions.amounts import exact_sum
from tradeloom.functions.dates import day_literal, is_in_dates
from tradeloom.jobs.versioned import Scope, record_runs, whole_table
from tradeloom.operators.bitemporal import is_valid_at, known_as_of
from tradeloom.operators.detectors import (
    STATISTICAL_ANOMALY_TYPES,
    build_anomaly_records,
)
from tradeloom.operators.joins import semi_join
from tradeloom.operators.performance import (
    build_performance_records,
    build_rolling_performance_records,
)
from tradeloom.operators.prices import BAR_KEY, compute_daily_closes, price_bars
from tradeloom.operators.revisions import VersioningConfig
from tradeloom.operators.summaries import transaction_summary
from tradeloom.operators.volumes import METRIC_KEY, compute_volume_metrics
from tradeloom.schemas import VALID_PERIOD
from tradeloom.scratch import materialize
from tradeloom.session import run_concurrently
from tradeloom.sources.tables import (
    TableSpec,
    collect_distinct_dates,
    get_max_timestamp,
)
from tradeloom.sources.warehouse import (
    ANOMALIES,
    CHANGED_METRIC_KEYS,
    HISTORICAL_PRICES,
    PERFORMANCE_METRICS,
    REFRESHES,
    ROLLING_PERFORMANCE,
    TRANSACTION_METRICS,
    TRANSACTION_SUMMARY,
    UNROUNDED_METRICS,
    Warehouse,
)

_VERSIONINGS = {
    PERFORMANCE_METRICS: VersioningConfig(["performance_id"]),
    ANOMALIES: VersioningConfig(["anomaly_id"]),
    ROLLING_PERFORMANCE: VersioningConfig(["security_id", "end_date"]),
}
_FROM_TRADES: dict[TableSpec, Callable[[DataFrame], DataFrame]] = {
    PERFORMANCE_METRICS: lambda trades: build_performance_records(
        compute_daily_closes(trades)
    ),
    ANOMALIES: lambda trades: build_anomaly_records(
        compute_volume_metrics(trades), compute_daily_closes(trades)
    ),
    ROLLING_PERFORMANCE: lambda trades: build_rolling_performance_records(
        compute_daily_closes(trades)
    ),
}
# Columns of the daily tables that the versioned tables depend on.
_BASES = {
    HISTORICAL_PRICES: (*BAR_KEY, "closing_price"),
    UNROUNDED_METRICS: (*METRIC_KEY, "average_trade_volume"),
}

_log = logging.getLogger(__name__)


def record_performance(
    warehouse: Warehouse, records: DataFrame, at: datetime, scope: Scope = whole_table
) -> None:
    """Write the output of ``build_performance_records`` as of ``at``, adding versions only for changed metrics."""
    _record(warehouse, PERFORMANCE_METRICS, records, at, scope)


def record_anomalies(
    warehouse: Warehouse,
    records: DataFrame,
    at: datetime,
    scope: Scope = whole_table,
    anomaly_types: Sequence[str] = STATISTICAL_ANOMALY_TYPES,
) -> None:
    """Write anomalies of the given types as of ``at``, closing versions that changed or are no longer detected."""

    def filter_to_scope(existing_df: DataFrame) -> DataFrame:
        return scope(existing_df.filter(col("anomaly_type").isin(*anomaly_types)))

    _record(warehouse, ANOMALIES, records, at, filter_to_scope)


def backfill_versions(
    warehouse: Warehouse, spec: TableSpec, history: DataFrame, runs: Sequence[datetime]
) -> None:
    """Backfill an empty versioned table with the results as of each timestamp in ``runs``."""
    if not warehouse.table(spec).read().isEmpty():
        raise ValueError(f"{spec.name} already has versions.")
    results = (
        _FROM_TRADES[spec](known_as_of(history, run)).withColumn("run_at", lit(run))
        for run in runs
    )
    record_runs(
        warehouse.table(spec),
        reduce(DataFrame.union, results),
        runs,
        _VERSIONINGS[spec],
    )


def read_reports_as_of(
    warehouse: Warehouse, known_at: datetime, valid_at: datetime
) -> DataFrame:
    """Return performance metrics and anomalies as of system time ``known_at``, flagging rows valid at ``valid_at``."""
    performance, anomalies = (
        known_as_of(warehouse.table(spec).read(), known_at).withColumn(
            "table_name", lit(spec.name)
        )
        for spec in (PERFORMANCE_METRICS, ANOMALIES)
    )
    return performance.unionByName(anomalies, allowMissingColumns=True).select(
        lit(known_at).alias("known_at"),
        *("table_name", "security_id", "region_id", "anomaly_type", *VALID_PERIOD),
        *(
            col(name).cast("double")
            for name in ("roi", "volatility", "sharpe_ratio", "anomaly_score")
        ),
        is_valid_at(valid_at).alias("valid_then"),
    )


def rebuild(
    warehouse: Warehouse, history: DataFrame, regions: DataFrame, as_of: datetime
) -> None:
    """Rebuild all derived tables from the trades known at ``as_of``."""
    daily_dfs = _build_daily_tables(known_as_of(history, as_of), regions)
    closes = daily_dfs[HISTORICAL_PRICES]
    metrics = daily_dfs[UNROUNDED_METRICS]
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.table(spec).replace, df, from_files=True)
            for spec, df in daily_dfs.items()
        ),
        lambda: record_performance(warehouse, build_performance_records(closes), as_of),
        lambda: record_anomalies(
            warehouse, build_anomaly_records(metrics, closes), as_of
        ),
        lambda: _record(
            warehouse,
            ROLLING_PERFORMANCE,
            build_rolling_performance_records(closes),
            as_of,
            whole_table,
        ),
    )
    warehouse.table(REFRESHES).append_row(as_of=as_of)
    _log.info("Rebuilt the derived tables as of %s", as_of)


def refresh_days(
    warehouse: Warehouse,
    trades: DataFrame,
    regions: DataFrame,
    days: Sequence[date],
    at: datetime,
) -> None:
    """Recompute the given trade dates, then each security's versioned metrics from its earliest changed date onward.

    ``trades`` must come from a scan of the transactions table, so that ``trade_date`` enables partition pruning.
    The earliest change per security and month is persisted before any partition is overwritten, so it survives a retry.
    """
    changed_keys_table = warehouse.table(CHANGED_METRIC_KEYS)
    if days:
        _refresh_daily_tables(warehouse, trades, regions, days)
    changed = changed_keys_table.read()
    if months := collect_distinct_dates(changed, trunc("date", "month")):
        first_days = changed.groupBy("security_id").agg(
            F.min("date").alias("first_changed")
        )
        first_days = materialize(first_days, "first-changed-days")
        run_concurrently(
            warehouse.spark,
            partial(_refresh_performance, warehouse, changed, months, at),
            partial(_refresh_anomalies, warehouse, first_days, months[0], at),
            partial(_refresh_rolling, warehouse, first_days, months[0], at),
        )
        changed_keys_table.create()
    warehouse.table(REFRESHES).append_row(as_of=at)
    _log.info(
        "Refreshed the derived tables to %s: %d trade days affected", at, len(days)
    )


def check_last_run_time(warehouse: Warehouse, as_of: datetime) -> datetime | None:
    """Return the last completed run's time. Raise if it is after ``as_of``, since versions cannot be rolled back."""
    last_run_at = get_max_timestamp(warehouse.table(REFRESHES).read(), "as_of")
    if last_run_at and last_run_at > as_of:
        raise ValueError(
            f"The derived tables already stand as of {last_run_at}, which is after {as_of}."
        )
    return last_run_at


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and a control total per date for each of the three daily tables."""

    def compute_totals(spec: TableSpec, column: str) -> DataFrame:
        return (
            warehouse.table(spec)
            .read()
            .groupBy(lit(spec.name).alias("table_name"), spec.partition().alias("date"))
            .agg(
                count("*").alias("row_count"), exact_sum(column).alias("control_total")
            )
        )

    return (
        compute_totals(TRANSACTION_SUMMARY, "total_trade_value")
        .union(compute_totals(HISTORICAL_PRICES, "closing_price"))
        .union(compute_totals(TRANSACTION_METRICS, "max_trade_volume"))
    )


def _record(
    warehouse: Warehouse,
    spec: TableSpec,
    records: DataFrame,
    at: datetime,
    scope: Scope,
) -> None:
    record_runs(
        warehouse.table(spec),
        records.withColumn("run_at", lit(at)),
        [at],
        _VERSIONINGS[spec],
        scope,
    )


def _build_daily_tables(
    trades: DataFrame, regions: DataFrame
) -> dict[TableSpec, DataFrame]:
    summary, bars, metrics = run_concurrently(
        trades.sparkSession,
        lambda: materialize(transaction_summary(trades, regions), "summary"),
        lambda: materialize(price_bars(trades), "bars"),
        lambda: materialize(compute_volume_metrics(trades), "metrics"),
    )
    return {
        TRANSACTION_SUMMARY: summary,
        HISTORICAL_PRICES: bars,
        TRANSACTION_METRICS: metrics,
        UNROUNDED_METRICS: metrics,
    }


def _refresh_daily_tables(
    warehouse: Warehouse, trades: DataFrame, regions: DataFrame, days: Sequence[date]
) -> None:
    def overwrite_daily_partitions(spec: TableSpec, df: DataFrame) -> None:
        empty_partitions = set(days).difference(
            collect_distinct_dates(df, spec.partition())
        )
        warehouse.table(spec).overwrite_partitions(
            df, empty_partitions, from_files=True
        )

    def find_changed_keys(spec: TableSpec) -> DataFrame:
        new_df, existing_df = (
            df.select(*_BASES[spec])
            for df in (daily_dfs[spec], warehouse.table(spec).read(days))
        )
        is_existing_date = is_in_dates(
            col("date"), collect_distinct_dates(existing_df, "date")
        )
        diff_df = (
            new_df.filter(is_existing_date)
            .union(existing_df)
            .groupBy(*new_df.columns)
            .count()
            .filter("count = 1")
        )
        return diff_df.select(*BAR_KEY).union(
            new_df.filter(~is_existing_date).select(*BAR_KEY)
        )

    daily_dfs = _build_daily_tables(
        trades.filter(is_in_dates(col("trade_date"), days)), regions
    )
    by_month = reduce(DataFrame.union, map(find_changed_keys, _BASES)).groupBy(
        "security_id", trunc("date", "month")
    )
    warehouse.table(CHANGED_METRIC_KEYS).append(
        by_month.agg(F.min("date").alias("date"))
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(overwrite_daily_partitions, spec, df)
            for spec, df in daily_dfs.items()
        ),
    )


def _refresh_performance(
    warehouse: Warehouse, changed: DataFrame, months: Sequence[date], at: datetime
) -> None:
    def truncate_to_month(day: str) -> Column:
        return trunc(day, "month").alias("month")

    def filter_to_scope(df: DataFrame, day: str = "start_date") -> DataFrame:
        df = df.select("*", truncate_to_month(day)).filter(
            is_in_dates(col("month"), months)
        )
        return semi_join(
            df, changed.select("security_id", truncate_to_month("date"))
        ).drop("month")

    closes = filter_to_scope(warehouse.table(HISTORICAL_PRICES).read(), "date")
    record_performance(
        warehouse, build_performance_records(closes), at, filter_to_scope
    )


def _refresh_anomalies(
    warehouse: Warehouse, first_days: DataFrame, earliest: date, at: datetime
) -> None:
    metrics, closes = (
        _read_full_series(warehouse, spec, first_days)
        for spec in (UNROUNDED_METRICS, HISTORICAL_PRICES)
    )
    scope = _build_refresh_scope(first_days, earliest, "date")
    record_anomalies(
        warehouse, scope(build_anomaly_records(metrics, closes)), at, scope
    )


def _refresh_rolling(
    warehouse: Warehouse, first_days: DataFrame, earliest: date, at: datetime
) -> None:
    records = build_rolling_performance_records(
        _read_full_series(warehouse, HISTORICAL_PRICES, first_days)
    )
    scope = _build_refresh_scope(first_days, earliest, "end_date")
    _record(warehouse, ROLLING_PERFORMANCE, scope(records), at, scope)


def _read_full_series(
    warehouse: Warehouse, spec: TableSpec, first_days: DataFrame
) -> DataFrame:
    """Read the full time series of each security in ``first_days``.

    Windows are row-based, so the lookback for a rarely traded security can span any number of days.

    ``security_id`` is never null or skewed in the daily tables, so plain joins are safe. Unlike
    ``lookup_join``, they share their shuffle with the window functions.
    """
    return warehouse.table(spec).read().join(first_days, "security_id", "left_semi")


def _build_refresh_scope(first_days: DataFrame, earliest: date, day: str) -> Scope:
    def filter_to_scope(df: DataFrame) -> DataFrame:
        recent_df = df.filter(col(day) >= day_literal(earliest)).join(
            first_days, "security_id"
        )
        return recent_df.filter(col(day) >= col("first_changed")).drop("first_changed")

    return filter_to_scope
