"""Message topics backed by Kafka or a folder. Both return rows with the ``schemas.MESSAGES`` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import MESSAGES
from tradeloom.scratch import materialize
from tradeloom.session import get_core_count
from tradeloom.sources.files import (
    MAX_BATCH_BYTES,
    read_output,
    stream_parquet,
    write_files,
)

TRADE_TOPIC = "transactionlog"
PROVIDER_TOPIC = "providerlog"

_KAFKA_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "key",
    "value",
)

# Rate limit for backlogs: each micro-batch runs one task of this size per core and defers the remaining messages.
_MESSAGES_PER_TASK = 1_000_000
# Allowance for overhead in a producer request, and the producer's default maximum request size.
_ENVELOPE_BYTES = 1024
_DEFAULT_REQUEST_BYTES = 2**20


class Topic(Protocol):
    """A named topic. ``max_message_bytes`` is the maximum size of a message value, if there is a limit."""

    name: str
    max_message_bytes: int | None

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch."""

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        """Stream all messages, or start each partition at its first message sent at or after ``since``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the binary ``msg_key`` and ``msg_value`` of each row."""


def open_topic(
    spark: SparkSession, location: str, max_message_bytes: int | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port][/topic][?option=value]`` or at a folder path.

    Defaults to the trade topic unless the location specifies another.
    """
    url = urlsplit(location)
    if url.scheme == "kafka":
        name = url.path.strip("/") or TRADE_TOPIC
        return KafkaTopic(
            spark, url.netloc, name, dict(parse_qsl(url.query)), max_message_bytes
        )
    return FolderTopic(spark, location, max_message_bytes=max_message_bytes)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str = TRADE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_message_bytes: int | None = None

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(since))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.sink_options()).save()

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options, with a request size large enough for any value the topic accepts."""
        request_bytes = max(
            _DEFAULT_REQUEST_BYTES, (self.max_message_bytes or 0) + _ENVELOPE_BYTES
        )
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {
            **connection_options,
            "kafka.max.request.size": str(request_bytes),
            **self.options,
        }

    def source_options(self, since: datetime | None = None) -> dict[str, str]:
        """Return the Kafka source options.

        The connector's defaults would skip messages sent before the query first starts, and read each topic
        partition's entire backlog in a single task.
        """
        cores = get_core_count(self.spark)
        batch_options = {
            "minPartitions": str(cores),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            "maxOffsetsPerTrigger": str(cores * _MESSAGES_PER_TASK),
        }
        start_options = {"startingOffsets": "earliest"}
        if since:
            start_options = {
                "startingTimestamp": str(int(since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **start_options,
            **batch_options,
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``schemas.MESSAGES``."""
    column_pairs = zip(_KAFKA_COLUMNS, MESSAGES, strict=True)
    return records.select(
        *(
            col(name).cast(column.dataType).alias(column.name)
            for name, column in column_pairs
        )
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored in Parquet files, which may also contain other topics. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    name: str = TRADE_TOPIC
    max_message_bytes: int | None = None
    batch_bytes: int | None = MAX_BATCH_BYTES

    def read(self) -> DataFrame:
        return self._own(self.spark.read.schema(MESSAGES).parquet(self.path))

    def subscribe(self, since: datetime | None = None) -> DataFrame:
        messages = self._own(
            stream_parquet(self.spark, self.path, MESSAGES, self.batch_bytes)
        )
        if since is None:
            return messages
        first_offset = F.min(when(col("msg_timestamp") >= since, col("msg_offset")))
        # Inline one offset per topic partition in the query plan, so the stream does not depend on a scratch file.
        start_offsets = (
            self.read()
            .groupBy("partition_id")
            .agg(coalesce(first_offset, F.max("msg_offset") + 1))
            .collect()
        )
        offset_map = create_map(
            *(lit(value) for row in start_offsets for value in row)
        ).cast("map<long, long>")
        start_offset = offset_map[col("partition_id")]
        return messages.filter(
            start_offset.isNull() | (col("msg_offset") >= start_offset)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append each Spark partition to the topic partition with the same id, starting at its end offset."""
        existing_df = self._own(read_output(self.spark, self.path, MESSAGES))
        end_offsets = existing_df.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("end_offset")
        )
        # The lower 33 bits of the generated id are the row number within the Spark partition.
        indexed_df = messages.withColumns(
            {
                "partition_id": spark_partition_id().cast("long"),
                "position": monotonically_increasing_id() % 2**33,
            }
        )
        metadata_cols = {
            "topic": lit(self.name),
            "msg_offset": zeroifnull("end_offset") + col("position"),
            "msg_timestamp": current_timestamp(),
            "msg_timestamp_type": lit(0),
        }
        output_df = lookup_join(
            indexed_df, materialize(end_offsets, "end-offsets"), ["partition_id"]
        ).withColumns(metadata_cols)
        write_files(output_df.select(*MESSAGES.names), self.path, "append")

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("topic") == self.name)
