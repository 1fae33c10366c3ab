"""Plans that compute security performance metrics from the daily closing prices of current trades."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import performance
from tradeloom.operators.prices import compute_daily_closes
from tradeloom.scratch import materialize
from tradeloom.sources.data_folder import DataFolder


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close daily returns per security."""
    return performance.compute_daily_returns(_load_daily_closes(spark, data_dir))


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly closing prices and week-over-week returns per security."""
    return performance.compute_weekly_returns(_load_daily_closes(spark, data_dir))


def period_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on investment (ROI) per security and week from the week's first and last closing prices."""
    return performance.compute_period_performance(
        _load_daily_closes(spark, data_dir), "week"
    ).select(
        "security_id",
        "week_start",
        "start_date",
        "end_date",
        "start_price",
        "end_price",
        "roi",
    )


def trade_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI per security and month from the mean buy and sell prices."""
    return performance.compute_trade_roi(DataFolder(spark, data_dir).current_trades())


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of daily and weekly returns over each security's full history."""
    return performance.compute_volatility_by_frequency(
        _load_daily_closes(spark, data_dir)
    )


def sharpe_ratio(
    spark: SparkSession, data_dir: str, risk_free_rate: float = 0.0001
) -> DataFrame:
    """Compute each security's Sharpe ratio (excess return per unit of volatility)."""
    return performance.compute_sharpe_ratios(
        _load_daily_closes(spark, data_dir), risk_free_rate
    )


def rolling_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling ROI per security and day with a lookback of seven daily closes."""
    return performance.rolling_roi(_load_daily_closes(spark, data_dir)).drop(
        "base_price"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility per security and day over the last seven daily returns."""
    return performance.rolling_volatility(_load_daily_closes(spark, data_dir))


def cumulative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's cumulative ROI since its first close and its drawdown, on a gap-filled calendar."""
    return performance.compute_cumulative_performance(
        _load_daily_closes(spark, data_dir)
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median monthly ROI and the top-performing security per sector."""
    securities = DataFolder(spark, data_dir).table("securities")
    returns = performance.sector_returns(
        _load_daily_closes(spark, data_dir), securities
    )
    return performance.compare_sectors(materialize(returns, "sector-returns"))


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_closes(DataFolder(spark, data_dir).current_trades())
