"""Tables updated incrementally from a stream, regardless of row arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.dates import interval_start, utc_day
from tradeloom.jobs.trade_history import TradeHistory
from tradeloom.operators.prices import (
    MERGEABLE_BARS_SCHEMA,
    merge_bars,
    build_single_trade_bars,
)
from tradeloom.operators.summaries import (
    merge_interval_summaries,
    summarize_by_interval,
)
from tradeloom.schemas import LONG, STRING, TIMESTAMP, TOTAL, schema
from tradeloom.sources.tables import Table, TableSpec, collect_distinct_dates
from tradeloom.streaming.outputs import start_incremental_merge
from tradeloom.streaming.runner import Runner

_SUMMARY_SCHEMA = schema(
    window_start=TIMESTAMP,
    security_type=STRING,
    region_name=STRING,
    trade_count=LONG,
    total_trade_volume=TOTAL,
    total_trade_value=TOTAL,
)
LIVE_SUMMARY = TableSpec(
    "live_summary", _SUMMARY_SCHEMA, "date", lambda: utc_day("window_start")
)
LIVE_BARS = TableSpec("live_price_bars", MERGEABLE_BARS_SCHEMA, "date")
HISTORY_QUERY = "history"


def start_live_summary(
    trades: DataFrame,
    regions: DataFrame,
    table: Table,
    runner: Runner,
    interval: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain a ``LIVE_SUMMARY`` table of totals per interval, security type and region name."""

    def merge_batch(batch: DataFrame, _: int) -> DataFrame:
        dates = collect_distinct_dates(
            batch, utc_day(interval_start("transaction_date", interval))
        )
        return merge_interval_summaries(
            table.read(dates).unionByName(
                summarize_by_interval(batch, regions, interval)
            )
        )

    return start_incremental_merge(trades, table, merge_batch, runner)


def start_live_bars(trades: DataFrame, table: Table, runner: Runner) -> StreamingQuery:
    """Maintain a ``LIVE_BARS`` table. Bars track their first and last trade, so late trades merge correctly."""

    def merge_batch(batch: DataFrame, _: int) -> DataFrame:
        bars = build_single_trade_bars(batch)
        return merge_bars(
            table.read(collect_distinct_dates(bars, "date")).unionByName(bars)
        )

    return start_incremental_merge(trades, table, merge_batch, runner)


def start_live_history(
    changes: DataFrame, history: TradeHistory, runner: Runner, fold_every: int = 1000
) -> StreamingQuery:
    """Merge a stream of inserts, corrections and deletions into ``history``, in any arrival order.

    The cost of a batch depends only on its own size, and replays are idempotent. Every ``fold_every`` batches, the
    changes are compacted into the transactions table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history.amend(batch)
        if (batch_id + 1) % fold_every == 0:
            history.fold()

    return runner.for_each_batch(HISTORY_QUERY, changes, process_batch)
