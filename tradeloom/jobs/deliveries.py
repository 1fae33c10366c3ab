"""Jobs that publish trade file lines to a topic and record rejected messages so they can be resent."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    octet_length,
    sha2,
    zeroifnull,
)

from tradeloom.operators.joins import lookup_join, semi_join
from tradeloom.operators.parsing import encode_file_lines
from tradeloom.schemas import BINARY, BOOLEAN, INT, LONG, STRING, schema
from tradeloom.sources.tables import Table, TableSpec
from tradeloom.sources.topics import Topic

LINE_KEY = ("file_name", "line_no")

_FAILURES_SCHEMA = schema(
    file_name=STRING,
    line_no=LONG,
    attempt=INT,
    msg_key=BINARY,
    msg_value=BINARY,
    error=STRING,
)
_ATTEMPTS_SCHEMA = schema(attempt=INT, is_resend=BOOLEAN, delivered=LONG, failed=LONG)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryResult:
    """Delivered and failed message counts for one publish attempt."""

    delivered: int
    failed: int


class TopicPublisher:
    """Publishes to a single topic and maintains ``attempts`` and ``failures`` tables in a folder.

    Messages over the topic's size limit are recorded as failures without blocking the rest. Any other error is
    raised and the attempt is not recorded, so a retry duplicates any messages that were already delivered.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.failures = Table(spark, folder, TableSpec("failures", _FAILURES_SCHEMA))
        self.attempts = Table(spark, folder, TableSpec("attempts", _ATTEMPTS_SCHEMA))

    def publish(self, lines: DataFrame, topic: Topic) -> DeliveryResult:
        """Publish each ``line_text`` as a keyless message. Failures are identified by ``file_name`` and ``line_no``."""
        return self._attempt(encode_file_lines(lines), topic, is_resend=False)

    def resend(self, topic: Topic) -> DeliveryResult:
        """Republish only the messages returned by :meth:`open_failures`."""
        return self._attempt(self.open_failures(), topic, is_resend=True)

    def open_failures(self) -> DataFrame:
        """Return failures from the latest resend onward. That resend already retried all earlier failures."""
        attempts = self.attempts.read()
        (last_resend,) = (
            attempts.filter("is_resend").select(zeroifnull(F.max("attempt"))).first()
        )
        return semi_join(
            self.failures.read().filter(col("attempt") >= last_resend),
            attempts.select("attempt"),
        )

    def trace(self, lines: DataFrame, topic: Topic) -> DataFrame:
        """Return each line's message size, recorded failures and number of matching messages in the topic."""
        failures = (
            self.failures.read()
            .groupBy(*LINE_KEY)
            .agg(
                count("*").cast("int").alias("failed_attempts"),
                max_by(col("msg_value").cast("string"), "attempt").alias(
                    "failed_value"
                ),
                max_by("error", "attempt").alias("last_error"),
            )
        )
        digest = sha2("msg_value", 256).alias("digest")
        topic_counts = (
            topic.read().groupBy(digest).agg(count("*").alias("topic_copies"))
        )
        size = octet_length("msg_value").cast("long").alias("value_bytes")
        messages = encode_file_lines(lines).select(*LINE_KEY, size, digest)
        joined_df = lookup_join(
            lookup_join(messages, failures, LINE_KEY), topic_counts, ["digest"]
        )
        return joined_df.drop("digest").fillna(0, ["failed_attempts", "topic_copies"])

    def _attempt(
        self, messages: DataFrame, topic: Topic, is_resend: bool
    ) -> DeliveryResult:
        attempt_numbers = (
            self.attempts.read()
            .select("attempt")
            .union(self.failures.read().select("attempt"))
        )
        (attempt,) = attempt_numbers.select(zeroifnull(F.max("attempt")) + 1).first()
        size = octet_length("msg_value")
        max_bytes = topic.max_message_bytes
        too_large = lit(False) if max_bytes is None else size > max_bytes

        metrics = Observation()
        aggs = (
            count_if(~too_large).alias("delivered"),
            count_if(too_large).alias("failed"),
        )
        topic.publish(messages.observe(metrics, *aggs).filter(~too_large))
        result = DeliveryResult(**metrics.get)
        if result.failed:
            error = format_string(
                "The value has %d bytes, but the topic accepts %d.",
                size,
                lit(max_bytes),
            )
            self.failures.append(
                messages.filter(too_large).withColumns(
                    {"attempt": lit(attempt), "error": error}
                )
            )
        self.attempts.append_row(attempt=attempt, is_resend=is_resend, **vars(result))

        level = logging.ERROR if result.failed else logging.INFO
        _log.log(
            level,
            "Attempt %d on %s: %d delivered, %d failed",
            attempt,
            topic.name,
            *vars(result).values()
        )
        return result
