"""Reports on trading volume, regional activity and recording latency."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import estimates, summaries
from tradeloom.sources.data_folder import DataFolder


def market_day_summary(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Aggregate trades by security type and date, using the market's time zone instead of UTC."""
    return summaries.summarize_by_market_day(
        DataFolder(spark, data_dir).current_trades(), zone
    )


def sector_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals by region and sector, with subtotals for each and a grand total per month."""
    data = DataFolder(spark, data_dir)
    securities = data.table("securities")
    regions = data.table("regions")
    return summaries.roll_up_by_sector_and_region(
        data.current_trades(), securities, regions
    )


def top_traded_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten securities by traded value per region and week, with their share of the total."""
    data = DataFolder(spark, data_dir)
    securities = data.table("securities")
    regions = data.table("regions")
    return summaries.get_top_traded_securities(
        data.current_trades(), securities, regions
    )


def valid_exposure_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of trades valid as of each midnight, by security type and region."""
    data = DataFolder(spark, data_dir)
    return summaries.compute_daily_exposure(
        data.current_trades(), data.table("regions")
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade volume per security, for use as outlier thresholds."""
    return estimates.estimate_volume_quantiles(
        DataFolder(spark, data_dir).current_trades()
    )


def approx_active_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities traded in each region, per day and over the trailing week."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_active_securities(
        data.current_trades(), data.table("regions")
    )


def approx_recording_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recording delays per trade date, to help choose a cutoff for late-arriving data."""
    return estimates.estimate_recording_delays(
        DataFolder(spark, data_dir).table("trades")
    )
