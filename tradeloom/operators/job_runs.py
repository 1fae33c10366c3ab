"""SLA and outage reports from the job attempt log, which has one row per attempt of a scheduled run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, max_by, when

from tradeloom.functions.dates import seconds_between
from tradeloom.operators.running import over_earlier_rows, running_max

SLA_DURATION = timedelta(minutes=10)
RUN_INTERVAL = timedelta(minutes=5)


def build_sla_report(
    attempts: DataFrame, sla_duration: timedelta = SLA_DURATION
) -> DataFrame:
    """Report each run's final attempt status and whether the time across all attempts exceeded the SLA."""
    error_attempt_no = when(isnotnull("error_text"), col("attempt_no"))
    started_at = F.min("started_at")
    ended_at = max_by("ended_at", "attempt_no")
    elapsed_seconds = seconds_between(started_at, ended_at)
    return attempts.groupBy("job_name", "run_id").agg(
        count("*").alias("attempts"),
        max_by("attempt_status", "attempt_no").alias("outcome"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        elapsed_seconds.alias("elapsed_seconds"),
        (elapsed_seconds > sla_duration.total_seconds()).alias("sla_missed"),
        max_by("error_text", error_attempt_no).alias("last_error"),
    )


def find_outages(attempts: DataFrame, interval: timedelta = RUN_INTERVAL) -> DataFrame:
    """Find gaps longer than ``interval`` between the scheduled times of a job's consecutive successful runs."""
    runs = attempts.groupBy("job_name", "run_id").agg(
        max_by("scheduled_at", "attempt_no").alias("due"),
        max_by(col("attempt_status").eqNullSafe("succeeded"), "attempt_no").alias(
            "succeeded"
        ),
    )
    schedule_slots = runs.groupBy("job_name", "due").agg(
        bool_or("succeeded").alias("succeeded"), count("*").alias("runs")
    )
    succeeded = col("succeeded")
    success_ts = when(succeeded, col("due"))
    # All slots after one success, up to and including the next, have the same last_success.
    return (
        over_earlier_rows(
            schedule_slots,
            ["job_name"],
            "due",
            timedelta(hours=6),
            last_success=running_max(success_ts),
        )
        .groupBy("job_name", "last_success")
        .agg(
            F.max(success_ts).alias("next_success"),
            seconds_between("last_success", F.max(success_ts)).alias("outage_seconds"),
            F.sum(when(succeeded, 0).otherwise(col("runs"))).alias("unsuccessful_runs"),
        )
        .filter(col("outage_seconds") > interval.total_seconds())
    )
