"""Streaming data quality validation for the trade topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.dates import is_in_dates, utc_day
from tradeloom.functions.text import parse_time
from tradeloom.operators.deduplication import MESSAGE_POSITION
from tradeloom.operators.joins import lookup_join, anti_join
from tradeloom.operators.parsing import split_messages
from tradeloom.operators.quality import (
    TRADE_SUITE,
    ValueCheck,
    filter_accepted,
    filter_rejected,
    run_suite,
    with_rejection_reasons,
)
from tradeloom.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    REJECTED_MESSAGES,
    SPLIT_MESSAGES,
    STRING,
    TIMESTAMP,
    schema,
)
from tradeloom.scratch import cached
from tradeloom.session import run_concurrently
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.tables import collect_distinct_dates
from tradeloom.sources.topics import Topic
from tradeloom.streaming.deduplication import first_arrivals
from tradeloom.streaming.outputs import BatchLog, Snapshots
from tradeloom.streaming.runner import Runner

_CHECKED_MESSAGES_SCHEMA = schema(
    *SPLIT_MESSAGES,
    msg_timestamp=TIMESTAMP,
    msg_value=STRING,
    reasons=STRING,
    new_id=BOOLEAN,
)
_DUPLICATES_SCHEMA = schema(partition_id=LONG, msg_offset=LONG, transaction_id=STRING)
_REPORTS_SCHEMA = schema(
    date=DATE,
    check_name=STRING,
    column_name=STRING,
    checked=LONG,
    failed=LONG,
    success=BOOLEAN,
    suite_success=BOOLEAN,
)


class ValidatedLanding:
    """Streaming job that writes the first valid message for each trade id to partitioned CSV.

    Every message is routed to exactly one output: ``landed``, ``quarantine`` (invalid) or ``repeats`` (duplicate).
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.landed = LandingFolder(spark, f"{output}/trades")
        self.quarantine = BatchLog(spark, f"{output}/quarantine", REJECTED_MESSAGES)
        self.repeats = BatchLog(spark, f"{output}/repeats", _DUPLICATES_SCHEMA)

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start the streaming query.

        Streaming deduplication keeps an arbitrary row of a batch, not the earliest. It is therefore only used to
        detect new ids; the earliest message for each new id is then selected within the batch.
        """
        checked_messages = with_rejection_reasons(split_messages(topic.subscribe()))
        new_ids = first_arrivals(
            filter_accepted(checked_messages).select("transaction_id"), "transaction_id"
        )
        # Only the quarantine needs the raw value.
        df = checked_messages.withColumn(
            "msg_value", when(col("reasons") != "", col("msg_value"))
        )
        df = df.unionByName(
            new_ids.withColumn("new_id", lit(True)), allowMissingColumns=True
        )
        snapshots = Snapshots(
            runner.spark, runner.folder("batches"), _CHECKED_MESSAGES_SCHEMA
        )
        may_be_replay = runner.has_started("validated_landing")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            self._distribute(snapshots.save(batch, batch_id), batch_id, may_be_replay)
            may_be_replay = False

        output_paths = [self.landed.path, self.quarantine.path, self.repeats.path]
        return runner.for_each_batch(
            "validated_landing",
            df.select(*_CHECKED_MESSAGES_SCHEMA.names),
            process_batch,
            output_paths,
        )

    def _distribute(self, batch: DataFrame, batch_id: int, may_be_replay: bool) -> None:
        arrival_order = struct("msg_timestamp", *MESSAGE_POSITION)
        first_arrival = F.min(when(col("reasons") == "", arrival_order))
        first_by_id = batch.groupBy("transaction_id").agg(
            when(bool_or("new_id"), first_arrival).alias("first")
        )
        valid_messages = lookup_join(
            filter_accepted(batch), first_by_id, ["transaction_id"]
        )
        is_first = arrival_order.eqNullSafe(col("first"))
        trade_date = utc_day(parse_time(col("transaction_date")))
        new_trades = valid_messages.filter(is_first).withColumn(
            "trade_date", trade_date
        )
        if may_be_replay:
            # Each id is written once, so any match in the output comes from a previous attempt at this batch.
            date_filter = is_in_dates(
                col("trade_date"),
                collect_distinct_dates(filter_accepted(batch), trade_date),
            )
            new_trades = anti_join(
                new_trades,
                self.landed.read().filter(date_filter).select("transaction_id"),
            )
        run_concurrently(
            batch.sparkSession,
            lambda: self.landed.append(new_trades),
            lambda: self.repeats.write(valid_messages.filter(~is_first), batch_id),
            lambda: self.quarantine.write(filter_rejected(batch), batch_id),
        )


class StreamValidation:
    """Streaming job that runs the quality suite on every batch and routes messages to ``passed`` or ``rejects``.

    ``reports`` holds the suite's results per batch and message date.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.reports = BatchLog(spark, f"{output}/reports", _REPORTS_SCHEMA)
        self.rejects = BatchLog(spark, f"{output}/rejects", REJECTED_MESSAGES)
        self.passed = BatchLog(spark, f"{output}/passed", SPLIT_MESSAGES)

    def start(self, topic: Topic, runner: Runner) -> StreamingQuery:
        """Start the streaming query."""
        checked_messages = with_rejection_reasons(split_messages(topic.subscribe()))
        output_paths = [self.reports.path, self.rejects.path, self.passed.path]
        return runner.for_each_batch(
            "validation", checked_messages, self._validate, output_paths
        )

    def daily_failures(self) -> DataFrame:
        """Return daily totals for each value check. Uniqueness is excluded as it is not additive across batches."""
        additive_checks = [
            check.name for check in TRADE_SUITE if isinstance(check, ValueCheck)
        ]
        return (
            self.reports.read()
            .filter(col("check_name").isin(additive_checks))
            .groupBy("date", "check_name")
            .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
        )

    def _validate(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            report = run_suite(
                batch.withColumn("date", utc_day("msg_timestamp")), by=["date"]
            )
            self.reports.write(report, batch_id)
            self.rejects.write(filter_rejected(batch), batch_id)
            self.passed.write(filter_accepted(batch), batch_id)
