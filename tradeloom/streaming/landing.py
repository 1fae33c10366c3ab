"""Stream the trade topic, without validation, to CSV directories, tables and the console."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.dates import utc_day
from tradeloom.functions.text import iso_time_or_epoch
from tradeloom.operators.parsing import decode_messages, split_messages
from tradeloom.schemas import LONG, SPLIT_MESSAGES, STRING, TRADE_COLUMNS, schema
from tradeloom.session import default_settings
from tradeloom.sources.files import PARTITIONED_WRITE_SETTINGS
from tradeloom.sources.landing import LOSSLESS_CSV, LandingFolder
from tradeloom.sources.topics import Topic
from tradeloom.streaming.runner import Runner

LANDING_INTERVAL = timedelta(seconds=10)

RAW_MESSAGES = schema(msg_key=STRING, msg_value=STRING)
TAILED_MESSAGES = schema(partition_id=LONG, msg_offset=LONG, msg_value=STRING)

_SINK_FORMATS = {"csv": "csv", "table": "parquet"}


def to_landing_rows(messages: DataFrame) -> DataFrame:
    """Split each message into 13 string fields and add ``trade_date``. Unparseable trade times default to the epoch."""
    return (
        split_messages(messages)
        .withColumn("transaction_date", iso_time_or_epoch(col("transaction_date")))
        .select(*TRADE_COLUMNS, utc_day("transaction_date").alias("trade_date"))
    )


def start_csv_landing(
    topic: Topic, output_path: str, runner: Runner, console: bool = True
) -> list[StreamingQuery]:
    """Write all messages, valid or not, to a :class:`LandingFolder`, and optionally print batches to the console."""
    df = to_landing_rows(topic.subscribe())
    with default_settings(runner.spark, PARTITIONED_WRITE_SETTINGS):
        landing_query = runner.start(
            "landing", LandingFolder(runner.spark, output_path).stream_writer(df)
        )
    return (
        [landing_query, runner.show(df, optional=True)] if console else [landing_query]
    )


def start_raw_archive(
    topic: Topic, table_path: str, runner: Runner, table_format: str = "parquet"
) -> StreamingQuery:
    """Append each message's raw key and value to a table. The ``delta`` format requires Delta Lake."""
    df = decode_messages(topic.subscribe()).select(*RAW_MESSAGES.names)
    return runner.append("archive", df, table_path, table_format)


def start_tail(
    topic: Topic, since: datetime, runner: Runner, transcript_path: str | None = None
) -> list[StreamingQuery]:
    """Print each batch's first raw messages, starting at ``since``. Write all to ``transcript_path`` if set."""
    df = decode_messages(topic.subscribe(since)).select(*TAILED_MESSAGES.names)
    console_query = runner.show(df)
    return (
        [console_query, runner.append("transcript", df, transcript_path)]
        if transcript_path
        else [console_query]
    )


@dataclass(frozen=True)
class FanOut:
    """Streaming job that writes parsed messages to two sinks under ``output``: ``csv`` and a Parquet ``table``.

    Each sink is a separate query with its own checkpoint, so either can stop and catch up independently.
    """

    spark: SparkSession
    output: str

    def start(
        self,
        topic: Topic,
        runner: Runner,
        sinks: Collection[str] = tuple(_SINK_FORMATS),
    ) -> list[StreamingQuery]:
        """Start a query for each of ``sinks`` (both by default)."""
        df = split_messages(topic.subscribe()).select(*SPLIT_MESSAGES.names)
        return [
            runner.start(
                sink,
                df.writeStream.format(_SINK_FORMATS[sink]).options(
                    **self._options(sink)
                ),
            )
            for sink in sinks
        ]

    def read(self, sink: str) -> DataFrame:
        """Read the rows written to a sink."""
        return self.spark.read.load(
            format=_SINK_FORMATS[sink], schema=SPLIT_MESSAGES, **self._options(sink)
        )

    def progress(self) -> DataFrame:
        """Return message counts and offset ranges per sink and topic partition, based on the rows written."""
        sink_dfs = (
            self.read(sink).withColumn("sink", lit(sink)) for sink in _SINK_FORMATS
        )
        return (
            reduce(DataFrame.unionByName, sink_dfs)
            .groupBy("sink", "partition_id")
            .agg(
                count("*").alias("message_count"),
                count("transaction_id").alias("with_id"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )

    def _options(self, sink: str) -> dict[str, str]:
        return {
            "path": f"{self.output}/{sink}",
            **(LOSSLESS_CSV if sink == "csv" else {}),
        }
