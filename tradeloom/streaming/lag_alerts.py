"""Monitor streams of offset samples and emit events when a lag alert fires or resolves."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.conditions import is_true
from tradeloom.functions.dates import seconds_between
from tradeloom.operators import lag
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import CONSUMER_OFFSETS, LONG, schema
from tradeloom.streaming.outputs import BatchLog, Snapshots
from tradeloom.streaming.runner import Runner

_OFFSETS_SCHEMA = schema(*CONSUMER_OFFSETS, end_offset=LONG)


class LagAlerts:
    """Streaming job that appends ``firing`` and ``resolved`` alerts to ``events`` from consumer and broker offsets.

    There is no shared watermark: either stream, and any partition or consumer, may run ahead of the others. An
    unmatched offset is buffered until its own partition's event time has advanced by ``retention``. Events are never
    retracted, so a sample older than one already evaluated for its consumer is written to ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: lag.LagRule = lag.CRITICAL_LAG,
        retention: timedelta = timedelta(days=1),
    ) -> None:
        self.events = BatchLog(spark, f"{output}/events", lag.ALERT_EVENTS_SCHEMA)
        self.late = BatchLog(spark, f"{output}/late", CONSUMER_OFFSETS)
        self._rule = rule
        self._patience = retention

    def start(
        self, consumer_offsets: DataFrame, broker_offsets: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start the streaming query."""
        offset_state = Snapshots(
            runner.spark, runner.folder("offsets"), _OFFSETS_SCHEMA
        )
        run_state = Snapshots(
            runner.spark, runner.folder("runs"), lag.MARKED_SAMPLES_SCHEMA
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            previous_samples = lag.get_latest_samples(run_state.load(batch_id - 1))
            watermarks = previous_samples.select(
                *lag.CONSUMER_KEY, col("sample_ts").alias("judged_until")
            )
            offsets = offset_state.save(
                self._waiting(offset_state.load(batch_id - 1), watermarks).unionByName(
                    batch
                ),
                batch_id,
            )
            lags = lookup_join(lag.pair_offsets(offsets), watermarks, lag.CONSUMER_KEY)
            new_samples = lags.filter(
                isnull("judged_until") | (col("sample_ts") > col("judged_until"))
            )
            marked_samples = run_state.save(
                lag.mark_runs(new_samples, self._rule, previous_samples), batch_id
            )
            self.events.write(
                lag.build_alert_events(marked_samples, self._rule), batch_id
            )
            self.late.write(
                lags.filter(col("sample_ts") < col("judged_until")), batch_id
            )

        all_offsets = consumer_offsets.unionByName(
            broker_offsets, allowMissingColumns=True
        )
        return runner.for_each_batch(
            "lag_alerts", all_offsets, process_batch, [self.events.path, self.late.path]
        )

    def _waiting(self, offsets: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Return unevaluated commits and end offsets that a consumer still needs, excluding expired rows."""
        partition_progress = (
            offsets.unionByName(watermarks, allowMissingColumns=True)
            .groupBy(*lag.PARTITION_KEY)
            .agg(
                F.min("judged_until").alias("slowest"),
                coalesce(F.max("judged_until"), F.max("sample_ts")).alias("fastest"),
            )
        )
        ts = col("sample_ts")
        is_processed = when(isnull("consumer_group"), ts < col("slowest")).otherwise(
            ts <= col("judged_until")
        )
        return (
            lookup_join(
                lookup_join(offsets, watermarks, lag.CONSUMER_KEY),
                partition_progress,
                lag.PARTITION_KEY,
            )
            .filter(
                ~is_true(is_processed)
                & (seconds_between(ts, "fastest") <= self._patience.total_seconds())
            )
            .select(*_OFFSETS_SCHEMA.names)
        )
