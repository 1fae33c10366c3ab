"""Load the trade topic into the warehouse's transactions table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, lit, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.dates import filing_day
from tradeloom.operators.joins import semi_join
from tradeloom.operators.parsing import parse_trade_messages
from tradeloom.schemas import TRADE_COLUMNS
from tradeloom.scratch import cached
from tradeloom.sources.tables import MANY_FILES, ConnectorTable
from tradeloom.sources.topics import Topic
from tradeloom.sources.warehouse import CLOSED_ORIGINALS, TRANSACTIONS, Warehouse
from tradeloom.streaming.runner import Runner

LOAD_INTERVAL = timedelta(seconds=2)


def start_warehouse_load(
    topic: Topic, target: Warehouse | ConnectorTable, runner: Runner
) -> StreamingQuery:
    """Append the topic's parsed trades to ``target``, keeping all corrections and deduplicating resent messages."""
    trades = parse_trade_messages(topic.subscribe()).select(*TRADE_COLUMNS)
    return runner.for_each_batch(
        "warehouse", trades, lambda batch, _: append_new_trades(batch, target)
    )


def append_new_trades(
    trades: DataFrame, target: Warehouse | ConnectorTable, many_files: int = MANY_FILES
) -> None:
    """Append the distinct rows that have not already been loaded into ``target``.

    Deduplicating against the target itself handles resent messages, replayed batches and partial appends alike.
    In a warehouse, a date partition is compacted once it reaches ``many_files`` small files.
    """
    with cached(trades):
        dates, time_filter = _get_trade_dates_and_time_filter(trades)
        if isinstance(target, ConnectorTable):
            target.append(
                _exclude_stored_trades(trades, target.read().filter(time_filter))
            )
            return
        transactions = target.table(TRANSACTIONS)
        transactions.recover()
        # A resent message must not reopen a version that a later change has closed.
        stored_trades = transactions.read(dates).union(
            target.table(CLOSED_ORIGINALS).read(dates)
        )
        transactions.append(
            _exclude_stored_trades(trades, stored_trades.filter(time_filter))
        )
    transactions.merge_small_files(dates, many_files)


def _exclude_stored_trades(trades: DataFrame, stored_trades: DataFrame) -> DataFrame:
    """Return new trades. Prefilter stored rows by id hash, then compare full rows and deduplicate in one shuffle."""
    id_hash = xxhash64("transaction_id").alias("id_hash")
    matching_hashes = semi_join(stored_trades.select(id_hash), trades.select(id_hash))
    candidates = semi_join(
        stored_trades.select(*TRADE_COLUMNS, id_hash), matching_hashes
    ).select(*TRADE_COLUMNS, lit(False))
    combined = trades.select(*TRADE_COLUMNS, lit(True).alias("is_new")).union(
        candidates
    )
    return (
        combined.groupBy(*TRADE_COLUMNS)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _get_trade_dates_and_time_filter(trades: DataFrame) -> tuple[set[date], str]:
    """Return the partition dates of ``trades`` and a SQL predicate covering each date's range of trade times.

    Any duplicates fall within these ranges. The predicate uses plain comparisons, so Parquet can skip row groups
    and a database can use an index.
    """
    micros = unix_micros("transaction_date")
    time_ranges = (
        trades.groupBy(
            filing_day("transaction_date").alias("day"),
            micros.isNull().alias("undated"),
        )
        .agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
        .collect()
    )
    range_template = "transaction_date BETWEEN timestamp_micros({0.first}) AND timestamp_micros({0.last})"
    conditions = [
        "transaction_date IS NULL" if row.undated else range_template.format(row)
        for row in time_ranges
    ]
    return {row.day for row in time_ranges}, " OR ".join(conditions) or "false"
