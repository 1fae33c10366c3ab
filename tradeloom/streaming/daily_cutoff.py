"""Publish each day's totals once, at a fixed cutoff after midnight.

A watermark is unsuitable: it would drop late trades instead of retaining them, make lateness depend on
micro-batch boundaries, and never emit the final days.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, unix_seconds, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.amounts import exact_sum
from tradeloom.functions.conditions import all_not_null, is_true
from tradeloom.functions.dates import is_in_dates, midnight, utc_day
from tradeloom.schemas import DATE, LONG, STRING, TOTAL, TRADES, schema
from tradeloom.sources.tables import collect_distinct_dates
from tradeloom.streaming.outputs import BatchLog, Snapshots
from tradeloom.streaming.runner import Runner

_GROUP_KEYS = ("date", "security_type")
_TOTALS_SCHEMA = schema(
    date=DATE, security_type=STRING, trade_count=LONG, trade_value=TOTAL
)


class DailyCutoff:
    """Aggregates trades by trade date and security type, expecting them in the order they were recorded.

    A day is written to ``published`` once a trade recorded at or after its cutoff arrives. Only the totals of
    open days are kept as state between batches. A trade is routed to ``late`` instead if it was recorded at
    or after its day's cutoff, or arrives out of order after that day was published.
    """

    def __init__(
        self, output: str, runner: Runner, grace_period: timedelta = timedelta(hours=2)
    ) -> None:
        self.published = BatchLog(runner.spark, f"{output}/published", _TOTALS_SCHEMA)
        self.late = BatchLog(runner.spark, f"{output}/late", TRADES)
        self.open_days = Snapshots(
            runner.spark, runner.folder("open_days"), _TOTALS_SCHEMA
        )
        self._runner = runner
        self._grace = grace_period

    def start(self, trades: DataFrame) -> StreamingQuery:
        """Start the streaming query."""
        valid_df = trades.filter(all_not_null("transaction_date", "transaction_from"))
        return self._runner.for_each_batch(
            "daily_cutoff",
            valid_df,
            self._advance,
            [self.published.path, self.late.path],
        )

    def publish_open_days(self) -> None:
        """Publish the days that are still open. Call this after the input has ended and been fully processed."""
        batch_id = self.open_days.last_batch_with_rows()
        if batch_id is None:
            return
        # Use a negative id to avoid colliding with real batch ids if the stream is resumed.
        flush_batch_id = -1 - batch_id
        totals = self.open_days.load(batch_id)
        self.published.write(
            totals.filter(~self._is_published(other_than=flush_batch_id)),
            flush_batch_id,
        )
        self.open_days.save(totals.limit(0), batch_id)

    def report(self) -> DataFrame:
        """Return the published and late trade counts and values by date and security type."""

        def metric_for_status(status: str, metric: str) -> Column:
            return when(col("side") == status, col(metric)).otherwise(0)

        on_time_df = self.published.read().select(
            *_TOTALS_SCHEMA.names, lit("on_time").alias("side")
        )
        late_df = _to_totals_rows(self.late.read()).withColumn("side", lit("late"))
        return (
            on_time_df.unionByName(late_df)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum(metric_for_status("on_time", "trade_count")).alias(
                    "on_time_count"
                ),
                exact_sum(metric_for_status("on_time", "trade_value")).alias(
                    "on_time_value"
                ),
                F.sum(metric_for_status("late", "trade_count")).alias("late_count"),
                exact_sum(metric_for_status("late", "trade_value")).alias("late_value"),
            )
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        trades = batch_df.withColumn("date", utc_day("transaction_date"))
        cutoff = unix_seconds(midnight(date_add("date", 1))) + int(
            self._grace.total_seconds()
        )
        recorded_at = unix_seconds("transaction_from")
        is_published = self._is_published(other_than=batch_id)
        is_late = is_published | (recorded_at >= cutoff)
        self.late.write(trades.filter(is_late), batch_id)

        totals = (
            self.open_days.load(batch_id - 1)
            .filter(~is_published)
            .unionByName(_to_totals_rows(trades.filter(~is_late)))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.sum("trade_count").alias("trade_count"),
                exact_sum("trade_value").alias("trade_value"),
            )
        )
        (max_recorded_at,) = trades.select(F.max(recorded_at)).first()
        is_due = is_true(cutoff <= lit(max_recorded_at))
        self.published.write(totals.filter(is_due), batch_id)
        self.open_days.save(totals.filter(~is_due), batch_id)

    def _is_published(self, other_than: int) -> Column:
        published_df = self.published.read().filter(col("batch_id") != other_than)
        return is_in_dates(col("date"), collect_distinct_dates(published_df, "date"))


def _to_totals_rows(trades: DataFrame) -> DataFrame:
    return trades.select(
        utc_day("transaction_date").alias("date"),
        "security_type",
        lit(1).alias("trade_count"),
        zeroifnull("trade_value").alias("trade_value"),
    )
