"""Plans that build the derived warehouse tables from current trades and run their end-of-day refresh."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.dates import end_of_day, start_of_day
from tradeloom.jobs import derived_tables, warehouse_cycle
from tradeloom.operators import summaries
from tradeloom.operators.bitemporal import with_system_period
from tradeloom.operators.detectors import build_anomaly_records
from tradeloom.operators.performance import build_performance_records
from tradeloom.operators.prices import compute_daily_closes, price_bars
from tradeloom.operators.volumes import compute_volume_metrics
from tradeloom.scratch import materialize
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.warehouse import (
    HISTORICAL_PRICES,
    REGIONS,
    ROLLING_PERFORMANCE,
    TRANSACTION_METRICS,
    TRANSACTION_SUMMARY,
    TRANSACTIONS,
    Warehouse,
)

BUSINESS_DAY = date(2025, 3, 14)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the total volume and value per day, security type and region name."""
    data = DataFolder(spark, data_dir)
    summary = summaries.transaction_summary(
        data.current_trades(), data.table("regions")
    )
    return Warehouse.in_scratch(spark).store(TRANSACTION_SUMMARY, summary)


def historical_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the open, high, low and close (OHLC) prices per security and day."""
    bars = price_bars(DataFolder(spark, data_dir).current_trades())
    return Warehouse.in_scratch(spark).store(HISTORICAL_PRICES, bars)


def transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume metrics per security, region and day, and return the unrounded values."""
    metrics = materialize(
        compute_volume_metrics(DataFolder(spark, data_dir).current_trades()), "metrics"
    )
    Warehouse.in_scratch(spark).table(TRANSACTION_METRICS).replace(metrics)
    return metrics


def performance_metrics(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Record monthly ROI, volatility and Sharpe ratios at the end of ``day``, and return the unrounded values."""
    closes = compute_daily_closes(DataFolder(spark, data_dir).current_trades())
    records = materialize(build_performance_records(closes), "performance")
    derived_tables.record_performance(
        Warehouse.in_scratch(spark), records, end_of_day(day)
    )
    return with_system_period(records, end_of_day(day))


def record_anomalies(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Record statistical anomalies at the end of ``day``, and return them with unrounded scores."""
    trades = DataFolder(spark, data_dir).current_trades()
    records = materialize(
        build_anomaly_records(
            compute_volume_metrics(trades), compute_daily_closes(trades)
        ),
        "anomalies",
    )
    derived_tables.record_anomalies(
        Warehouse.in_scratch(spark), records, end_of_day(day)
    )
    return with_system_period(records, end_of_day(day))


def end_of_day_refresh(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Build derived tables as of the start of ``day``, run the end-of-day refresh and return daily control totals."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.table(TRANSACTIONS).replace(data.table("trades"), from_files=True)
    warehouse.table(REGIONS).replace(data.table("regions"))
    warehouse_cycle.rebuild(warehouse, start_of_day(day))
    warehouse_cycle.close_business_day(warehouse, day)
    return derived_tables.compute_control_totals(warehouse)


def store_rolling_performance(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Return the stored versions of rolling ROI and volatility after three end-of-day runs ending with ``day``."""
    warehouse = Warehouse.in_scratch(spark)
    previous_day = day - timedelta(days=1)
    warehouse.table(TRANSACTIONS).replace(
        DataFolder(spark, data_dir).table("trades"), from_files=True
    )
    warehouse_cycle.rebuild(warehouse, start_of_day(previous_day))
    for business_day in (previous_day, day):
        warehouse_cycle.close_business_day(warehouse, business_day)
    versions = warehouse.table(ROLLING_PERFORMANCE).read().drop("closes_digest")
    return versions.withColumns(
        {name: col(name).cast("double") for name in ("roi", "volatility")}
    )
