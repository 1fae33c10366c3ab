"""Daily volume metrics used as input to anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.amounts import deviation, mean_amount
from tradeloom.functions.conditions import all_not_null
from tradeloom.functions.dates import utc_day

SERIES_KEY = ("security_id", "region_id")
METRIC_KEY = (*SERIES_KEY, "date")


def filter_metric_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null security, region, timestamp and volume, and add their UTC ``date``."""
    valid_trades = trades.filter(
        all_not_null(*SERIES_KEY, "transaction_date", "trade_volume")
    )
    return valid_trades.withColumn("date", utc_day("transaction_date"))


def compute_volume_metrics(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded mean, max and sample standard deviation of volume per security, region and UTC day."""
    return (
        filter_metric_trades(trades)
        .groupBy(*METRIC_KEY, *by)
        .agg(
            mean_amount("trade_volume").alias("average_trade_volume"),
            F.max("trade_volume").alias("max_trade_volume"),
            deviation("trade_volume").alias("trade_volume_std_dev"),
        )
    )
