"""Plans that monitor ingestion health: message delivery, consumer lag and scheduled job runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import delivery, job_runs, lag
from tradeloom.sources.data_folder import DataFolder

TRADE_CONSUMER = "transactiongroup"


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, offset range, offset gaps and total bytes per topic partition."""
    return delivery.delivery_report(DataFolder(spark, data_dir).table("topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag over time per consumer group and topic partition."""
    data = DataFolder(spark, data_dir)
    return lag.compute_consumer_lag(
        data.table("consumer_offsets"), data.table("broker_offsets")
    )


def sustained_lag_alerts(
    spark: SparkSession, data_dir: str, group: str = TRADE_CONSUMER
) -> DataFrame:
    """Return a critical alert for each period in which the consumer group's lag stayed above 1000 for five minutes."""
    data = DataFolder(spark, data_dir)
    committed_offsets = data.table("consumer_offsets").filter(
        col("consumer_group") == group
    )
    return lag.detect_sustained_alerts(
        lag.compute_consumer_lag(committed_offsets, data.table("broker_offsets"))
    )


def run_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each scheduled run, flagging breaches of the ten-minute SLA."""
    return job_runs.build_sla_report(DataFolder(spark, data_dir).table("job_attempts"))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between a job's successful runs that exceed its five-minute schedule interval."""
    return job_runs.find_outages(DataFolder(spark, data_dir).table("job_attempts"))
