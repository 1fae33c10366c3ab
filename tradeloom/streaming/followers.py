"""Registry of streaming analytics jobs, each of which incrementally reads the tables in a data folder."""

from pyspark.sql.streaming import StreamingQuery

from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators.bitemporal import current
from tradeloom.operators.detectors import compute_volume_baselines
from tradeloom.scratch import materialize
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.tables import Table
from tradeloom.sources.warehouse import TRANSACTIONS, Warehouse
from tradeloom.streaming import live_tables
from tradeloom.streaming.daily_cutoff import DailyCutoff
from tradeloom.streaming.deduplication import (
    start_message_deduplication,
    start_trade_deduplication,
)
from tradeloom.streaming.enrichment import Enrichment, start_volume_alerts
from tradeloom.streaming.lag_alerts import LagAlerts
from tradeloom.streaming.runner import Runner


def first_arrivals(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Deduplicate trades by id."""
    return start_trade_deduplication(data.stream("trades"), output, runner)


def fresh_messages(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Deduplicate trade messages within a time window."""
    return start_message_deduplication(data.topic(), output, runner)


def enrichment(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Enrich trades with security and region attributes."""
    securities = data.table("securities")
    regions = data.table("regions")
    return Enrichment(data.spark, output).start(
        data.stream("trades"), securities, regions, runner
    )


def volume_alerts(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Alert on volume outliers in trade messages, using baselines computed at startup."""
    baselines = materialize(
        compute_volume_baselines(data.current_trades()),
        "baselines",
        runner.folder("inputs"),
    )
    return start_volume_alerts(data.topic(), baselines, output, runner)


def summary(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Maintain hourly totals of the current trades."""
    table = Table(data.spark, output, live_tables.LIVE_SUMMARY)
    return live_tables.start_live_summary(
        current(data.stream("trades")), data.table("regions"), table, runner
    )


def price_bars(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Maintain daily price bars for the current trades."""
    table = Table(data.spark, output, live_tables.LIVE_BARS)
    return live_tables.start_live_bars(current(data.stream("trades")), table, runner)


def history(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Merge the change log into a trade history initialized from the trades table."""
    warehouse = Warehouse(data.spark, output)
    if not runner.has_started(live_tables.HISTORY_QUERY):
        if not warehouse.table(TRANSACTIONS).read().isEmpty():
            raise FileExistsError(f"{output} already holds transactions.")
        warehouse.table(TRANSACTIONS).replace(data.table("trades"))
    return live_tables.start_live_history(
        data.stream("trade_changes"), TradeHistory(warehouse), runner
    )


def daily_cutoff(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Publish each day's totals of the current trades once."""
    return DailyCutoff(output, runner).start(current(data.stream("trades")))


def lag_alerts(data: DataFolder, output: str, runner: Runner) -> StreamingQuery:
    """Report when consumer lag alerts fire and resolve."""
    return LagAlerts(data.spark, output).start(
        data.stream("consumer_offsets"), data.stream("broker_offsets"), runner
    )


STREAMING_JOBS = {
    "first-arrivals": first_arrivals,
    "fresh-messages": fresh_messages,
    "enrichment": enrichment,
    "volume-alerts": volume_alerts,
    "summary": summary,
    "price-bars": price_bars,
    "history": history,
    "daily-cutoff": daily_cutoff,
    "lag-alerts": lag_alerts,
}
