"""Stream deduplication across micro-batches and restarts.

Spark's streaming deduplication shuffles all rows for a key to one task with no map-side combine, so rows are
deduplicated locally first to limit skew from heavily duplicated keys.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, octet_length, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators.parsing import decode_messages, drop_missing_ids
from tradeloom.schemas import LONG, STRING, TIMESTAMP, schema
from tradeloom.sources.topics import Topic
from tradeloom.streaming.runner import Runner

DEDUPLICATED_MESSAGES = schema(
    partition_id=LONG, msg_offset=LONG, msg_timestamp=TIMESTAMP, msg_value=STRING
)


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, from the first batch containing it. State stores only the keys and never expires."""
    return _deduplicate_arrow_batches(stream, key).dropDuplicates([key])


def deduplicate_within_watermark(
    messages: DataFrame, dedup_window: timedelta, clock: Column | None = None
) -> DataFrame:
    """Drop empty messages and messages whose value was already seen within ``dedup_window``.

    State stores only a digest of each value, until the watermark evicts it. Spark drops rows older than the watermark,
    so the watermark uses the job's ``clock`` (the batch processing time by default) rather than producer timestamps.
    Values are therefore dropped only as duplicates, never as late data. A digest is retained for twice the window,
    and for two more batches after downtime of any length.
    """
    non_empty_df = messages.filter(octet_length("msg_value") > 0)
    return (
        _deduplicate_arrow_batches(
            non_empty_df.withColumn("digest", unhex(sha2("msg_value", 256))), "digest"
        )
        .withColumn("arrived", current_timestamp() if clock is None else clock)
        .withWatermark("arrived", f"{dedup_window.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["digest"])
        .drop("digest", "arrived")
    )


def start_trade_deduplication(
    trades: DataFrame, output: str, runner: Runner
) -> StreamingQuery:
    """Deduplicate trades by id and append the first occurrence of each to a table."""
    return runner.append(
        "first_arrivals",
        first_arrivals(drop_missing_ids(trades), "transaction_id"),
        output,
    )


def start_message_deduplication(
    topic: Topic,
    output: str,
    runner: Runner,
    dedup_window: timedelta = timedelta(hours=1),
    clock: Column | None = None,
) -> StreamingQuery:
    """Append a topic's decoded messages to a table, dropping duplicates within ``dedup_window``."""
    deduplicated_df = decode_messages(
        deduplicate_within_watermark(topic.subscribe(), dedup_window, clock)
    )
    return runner.append(
        "fresh_messages", deduplicated_df.select(*DEDUPLICATED_MESSAGES.names), output
    )


def _deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each Arrow batch. Salting would also limit skew, but double the shuffle and state."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(keep_first_per_key, stream.schema)
