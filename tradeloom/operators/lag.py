"""Consumer lag calculation and alerting.

A *run* is a maximal sequence of a consumer's samples that all exceed the lag threshold, with no sampling gap
longer than ``max_silence``. Its alert fires once the run has lasted the rule's ``duration`` and resolves at
the first sample after the run.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from tradeloom.functions.conditions import is_true
from tradeloom.functions.dates import seconds_between
from tradeloom.operators.running import over_earlier_rows, running_max
from tradeloom.schemas import LONG, STRING, TIMESTAMP, schema

CONSUMER_KEY = ("consumer_group", "topic", "partition_id")
PARTITION_KEY = ("topic", "partition_id")
SAMPLE_KEY = (*PARTITION_KEY, "sample_ts")

_SAMPLE_SCHEMA = schema(
    consumer_group=STRING, topic=STRING, partition_id=LONG, sample_ts=TIMESTAMP
)
LAG_SCHEMA = schema(*_SAMPLE_SCHEMA, lag=LONG)
MARKED_SAMPLES_SCHEMA = schema(
    *LAG_SCHEMA,
    run_start=TIMESTAMP,
    previous_ts=TIMESTAMP,
    previous_run_start=TIMESTAMP,
)
ALERT_EVENTS_SCHEMA = schema(*_SAMPLE_SCHEMA, event=STRING, lag=LONG)

_SAMPLE_BUCKET_SIZE = timedelta(hours=1)


@dataclass(frozen=True)
class LagRule:
    """Alert when lag stays above ``threshold`` for ``duration``, with samples at most ``max_silence`` apart."""

    threshold: int = 1000
    duration: timedelta = timedelta(minutes=5)
    max_silence: timedelta = timedelta(seconds=60)
    severity: str = "critical"

    def is_firing(self, run_start: Column | str, sample_ts: Column | str) -> Column:
        """Return whether the sample belongs to a run that has lasted at least ``duration`` by ``sample_ts``."""
        return is_true(
            seconds_between(run_start, sample_ts) >= self.duration.total_seconds()
        )

    def is_unbroken(self, previous_ts: Column | str, sample_ts: Column | str) -> Column:
        """Return whether the gap since the previous sample is at most ``max_silence``."""
        return (
            seconds_between(previous_ts, sample_ts) <= self.max_silence.total_seconds()
        )


CRITICAL_LAG = LagRule()


def offset_lag() -> Column:
    """Return ``end_offset`` minus ``committed_offset``, or null if either is null or negative."""
    end_offset = col("end_offset")
    committed_offset = col("committed_offset")
    return when(
        (end_offset >= 0) & (committed_offset >= 0), end_offset - committed_offset
    )


def compute_consumer_lag(
    consumer_offsets: DataFrame, broker_offsets: DataFrame
) -> DataFrame:
    """Match each consumer sample to the broker's end offset at the same timestamp and compute its ``lag``."""
    return pair_offsets(
        consumer_offsets.unionByName(broker_offsets, allowMissingColumns=True)
    )


def pair_offsets(offsets: DataFrame) -> DataFrame:
    """Compute lag as in :func:`compute_consumer_lag`, from one table of both consumer and broker offsets.

    A single aggregation deduplicates and pairs the rows.
    """
    commit = when(
        isnotnull("consumer_group"), struct("consumer_group", "committed_offset")
    )
    return (
        offsets.groupBy(*SAMPLE_KEY)
        .agg(
            F.max("end_offset").alias("end_offset"),
            collect_set(commit).alias("commits"),
        )
        .select(*SAMPLE_KEY, "end_offset", inline("commits"))
        .select(
            *_SAMPLE_SCHEMA.names,
            "committed_offset",
            "end_offset",
            offset_lag().alias("lag"),
        )
    )


def mark_runs(
    lag_samples: DataFrame, rule: LagRule, previous_state: DataFrame | None = None
) -> DataFrame:
    """Annotate each sample that has a non-null lag with its run start, if any, and that of the previous sample.

    ``previous_state`` is the :func:`get_latest_samples` output for earlier data, so runs continue across batches.
    """
    samples = lag_samples.filter(isnotnull("lag")).select(*LAG_SCHEMA.names)
    samples = samples.withColumn("run_start", lit(None).cast(TIMESTAMP))
    if previous_state is not None:
        samples = samples.unionByName(previous_state)

    def with_preceding_max(df: DataFrame, name: str, value: Column) -> DataFrame:
        return over_earlier_rows(
            df,
            CONSUMER_KEY,
            "sample_ts",
            _SAMPLE_BUCKET_SIZE,
            **{name: running_max(value)},
        )

    # Detect run starts by comparing with the previous sample, then forward-fill each start through its run.
    samples = with_preceding_max(samples, "previous", struct("sample_ts", "lag"))
    is_lagging = col("lag") > rule.threshold
    was_lagging = col("previous.lag") > rule.threshold
    continues_run = was_lagging & rule.is_unbroken("previous.sample_ts", "sample_ts")
    start_marker = coalesce(
        "run_start", when(is_lagging & ~is_true(continues_run), col("sample_ts"))
    )
    return with_preceding_max(samples, "last_start", start_marker).select(
        *LAG_SCHEMA.names,
        when(is_lagging, coalesce(start_marker, "last_start")).alias("run_start"),
        col("previous.sample_ts").alias("previous_ts"),
        when(was_lagging, col("last_start")).alias("previous_run_start"),
    )


def detect_sustained_alerts(
    lag_samples: DataFrame, rule: LagRule = CRITICAL_LAG
) -> DataFrame:
    """Return one row per run that fired an alert, with its start, fired and last-seen times and maximum lag.

    Runs are detected within time buckets, and only their summaries are merged across buckets.
    """
    consumer_window = Window.partitionBy(*CONSUMER_KEY).orderBy(
        "time_slice", "first_ts"
    )
    is_adjacent = col("opens_slice") & lag("closes_slice").over(consumer_window)
    continues_run = is_true(
        is_adjacent & rule.is_unbroken(lag("last_ts").over(consumer_window), "first_ts")
    )
    fired_at = array_min(
        F.filter("early_times", lambda ts: rule.is_firing("started_at", ts))
    )
    return (
        _summarize_runs_per_bucket(lag_samples, rule)
        .withColumn("own_start", when(~continues_run, col("first_ts")))
        .withColumn("started_at", F.max("own_start").over(consumer_window))
        .groupBy(*CONSUMER_KEY, "started_at")
        .agg(
            F.min(fired_at).alias("fired_at"),
            F.max("last_ts").alias("last_seen_at"),
            F.max("max_lag").alias("max_lag"),
            lit(rule.severity).alias("severity"),
        )
        .filter(isnotnull("fired_at"))
    )


def build_alert_events(marked_samples: DataFrame, rule: LagRule) -> DataFrame:
    """Return the samples from :func:`mark_runs` where an alert transitions to ``firing`` or ``resolved``."""
    is_firing = rule.is_firing("run_start", "sample_ts")
    state_changed = isnotnull("previous_ts") & (
        is_firing != rule.is_firing("previous_run_start", "previous_ts")
    )
    event = when(is_firing, "firing").otherwise("resolved")
    return marked_samples.filter(state_changed).select(
        *_SAMPLE_SCHEMA.names, event.alias("event"), "lag"
    )


def get_latest_samples(marked_samples: DataFrame) -> DataFrame:
    """Return each consumer's latest sample from :func:`mark_runs`, the only state the next batch needs."""
    latest = F.max(struct("sample_ts", "lag", "run_start")).alias("latest")
    return (
        marked_samples.groupBy(*CONSUMER_KEY)
        .agg(latest)
        .select(*CONSUMER_KEY, "latest.*")
    )


def _summarize_runs_per_bucket(lag_samples: DataFrame, rule: LagRule) -> DataFrame:
    """Summarize each run segment that fires on its own or includes its time bucket's first or last sample.

    ``early_times`` holds the sample timestamps up to the one at which the segment would fire on its own. If the
    full run fires within this segment, it does so at one of these timestamps, regardless of when it started.
    """
    bucket_seconds = max(_SAMPLE_BUCKET_SIZE, rule.max_silence).total_seconds()
    bucket_window = Window.partitionBy(*CONSUMER_KEY, "time_slice").orderBy("sample_ts")
    is_lagging = col("lag") > rule.threshold
    continues_run = is_true(
        lag(is_lagging).over(bucket_window)
        & rule.is_unbroken("previous_ts", "sample_ts")
    )
    return (
        lag_samples.filter(isnotnull("lag"))
        .withColumn("time_slice", floor(unix_seconds("sample_ts") / bucket_seconds))
        .withColumns(
            {
                "previous_ts": lag("sample_ts").over(bucket_window),
                "next_ts": lead("sample_ts").over(bucket_window),
            }
        )
        .withColumn("own_start", when(~continues_run, col("sample_ts")))
        .withColumn("first_ts", F.max("own_start").over(bucket_window))
        .filter(is_lagging)
        .groupBy(*CONSUMER_KEY, "time_slice", "first_ts")
        .agg(
            F.max("sample_ts").alias("last_ts"),
            F.max("lag").alias("max_lag"),
            bool_or(isnull("previous_ts")).alias("opens_slice"),
            bool_or(isnull("next_ts")).alias("closes_slice"),
            collect_list(
                when(~rule.is_firing("first_ts", "previous_ts"), col("sample_ts"))
            ).alias("early_times"),
        )
        .filter(
            col("opens_slice")
            | col("closes_slice")
            | rule.is_firing("first_ts", "last_ts")
        )
    )
