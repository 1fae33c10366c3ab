"""Batch jobs that process a topic's retained messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, min_by, struct

from tradeloom.operators.deduplication import MESSAGE_POSITION, Feed, merge_feeds
from tradeloom.operators.parsing import (
    parse_trade_messages,
    parse_file_lines,
    parse_json_messages,
    split_messages,
)
from tradeloom.operators.quality import filter_rejected, with_rejection_reasons
from tradeloom.operators.summaries import transaction_summary
from tradeloom.schemas import INT, REJECTED_MESSAGES, STRING, TRADES, schema
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.topics import Topic
from tradeloom.sources.warehouse import TRANSACTION_SUMMARY, Warehouse

MERGED_TRADES = TableSpec(
    "merged_trades", schema(*TRADES, source=STRING, source_count=INT)
)
QUARANTINE = TableSpec("quarantine", REJECTED_MESSAGES)

_SUMMARY_INPUT_COLUMNS = (
    "transaction_date",
    "security_type",
    "region_id",
    "trade_volume",
    "trade_value",
)


def summarize_topic(
    warehouse: Warehouse, topic: Topic, regions: DataFrame
) -> DataFrame:
    """Write and return a topic's daily summary, deduplicating by trade ID and keeping the earliest record."""
    sort_key = struct(isnull("transaction_from"), "transaction_from", *MESSAGE_POSITION)
    dated_df = parse_trade_messages(topic.read()).filter(isnotnull("transaction_date"))
    trades = dated_df.groupBy("transaction_id").agg(
        min_by(struct(*_SUMMARY_INPUT_COLUMNS), sort_key).alias("first")
    )
    return warehouse.store(
        TRANSACTION_SUMMARY, transaction_summary(trades.select("first.*"), regions)
    )


def quarantine_topic(warehouse: Warehouse, topic: Topic) -> DataFrame:
    """Write and return a topic's invalid messages, each with its raw value and all rejection reasons."""
    return warehouse.store(
        QUARANTINE,
        filter_rejected(with_rejection_reasons(split_messages(topic.read()))),
    )


def merge_trade_feeds(
    warehouse: Warehouse, topic: Topic, lines: DataFrame, provider: Topic
) -> DataFrame:
    """Write and return one row per trade version. Source priority is the topic, then file lines, then the provider."""
    feeds = [
        Feed("topic", parse_trade_messages(topic.read()), MESSAGE_POSITION),
        Feed("files", parse_file_lines(lines), ("file_name", "line_no")),
        Feed("provider", parse_json_messages(provider.read()), MESSAGE_POSITION),
    ]
    return warehouse.store(MERGED_TRADES, merge_feeds(feeds))
