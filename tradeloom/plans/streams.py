"""Plans that run each streaming job to completion over stored tables and return its output."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators.bitemporal import current
from tradeloom.schemas import TRADES
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.files import read_output
from tradeloom.sources.tables import Table
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming import followers
from tradeloom.streaming.daily_cutoff import DailyCutoff
from tradeloom.streaming.deduplication import DEDUPLICATED_MESSAGES
from tradeloom.streaming.enrichment import VOLUME_ALERTS, Enrichment
from tradeloom.streaming.lag_alerts import LagAlerts
from tradeloom.streaming.live_tables import LIVE_BARS, LIVE_SUMMARY
from tradeloom.streaming.runner import Runner
from tradeloom.streaming.validation import StreamValidation


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream by trade id, restarting the query between micro-batches."""
    arrivals = DataFolder(spark, data_dir).replay(
        ["trades"], "transaction_from", min_steps=3
    )
    return read_output(
        spark,
        _run_stream_per_arrival(spark, followers.first_arrivals, arrivals),
        TRADES,
    )


def stream_deduplicate_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate trade messages resent within an hour, keeping state only for recent messages."""
    arrivals = DataFolder(spark, data_dir).replay(["topic_messages"], "msg_timestamp")
    return read_output(
        spark,
        _run_stream_per_arrival(spark, followers.fresh_messages, arrivals),
        DEDUPLICATED_MESSAGES,
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each micro-batch of the trade topic and return daily failure counts per quality check."""
    job = StreamValidation(spark, new_scratch_path(spark, "validation"))
    job.start(
        DataFolder(spark, data_dir).topic(), Runner.in_scratch(spark)
    ).awaitTermination()
    return job.daily_failures()


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trades with security and region attributes, marking those with unmatched ids as orphans."""
    output_path = _run_stream_per_arrival(
        spark, followers.enrichment, [DataFolder(spark, data_dir)]
    )
    trade_cols = (
        "transaction_id",
        "transaction_from",
        "security_id",
        "region_id",
        "trade_value",
    )
    dimension_cols = ("security_name", "sector", "region_name", "country")
    return (
        Enrichment(spark, output_path)
        .trades.read()
        .select("destination", *trade_cols, *dimension_cols)
    )


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the trade stream into hourly totals by security type and region."""
    output_path = _run_stream_per_arrival(
        spark, followers.summary, [DataFolder(spark, data_dir)]
    )
    return Table(spark, output_path, LIVE_SUMMARY).read()


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily price bars from a stream of out-of-order trades."""
    output_path = _run_stream_per_arrival(
        spark, followers.price_bars, [DataFolder(spark, data_dir)]
    )
    return Table(spark, output_path, LIVE_BARS).read().drop("first_trade", "last_trade")


def stream_daily_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals as published two hours after midnight, alongside totals for late-arriving trades."""
    job = DailyCutoff(new_scratch_path(spark, "daily-cutoff"), Runner.in_scratch(spark))
    for source in DataFolder(spark, data_dir).replay(["trades"], "transaction_from"):
        job.start(current(source.stream("trades"))).awaitTermination()
    job.publish_open_days()
    return job.report()


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade messages whose volume is at least three standard deviations from the security's historical mean."""
    output_path = _run_stream_per_arrival(
        spark, followers.volume_alerts, [DataFolder(spark, data_dir)]
    )
    return read_output(spark, output_path, VOLUME_ALERTS)


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a consumer lag alert fires or resolves."""
    arrivals = DataFolder(spark, data_dir).replay(
        ["consumer_offsets", "broker_offsets"], "sample_ts"
    )
    return (
        LagAlerts(spark, _run_stream_per_arrival(spark, followers.lag_alerts, arrivals))
        .events.read()
        .drop("batch_id")
    )


def stream_bitemporal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of inserts, corrections and deletions into the trade history and return the result."""
    output_path = _run_stream_per_arrival(
        spark, followers.history, [DataFolder(spark, data_dir)]
    )
    return TradeHistory(Warehouse(spark, output_path)).read()


def _run_stream_per_arrival(
    spark: SparkSession,
    start: Callable[[DataFolder, str, Runner], StreamingQuery],
    arrivals: Iterable[DataFolder],
) -> str:
    """Start or resume a job after each arrival, process all available data, and return the output path."""
    output_path = new_scratch_path(spark, start.__name__)
    runner = Runner.in_scratch(spark)
    for source in arrivals:
        start(source, output_path, runner).awaitTermination()
    return output_path
