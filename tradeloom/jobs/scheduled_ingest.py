"""Incremental topic ingestion in bounded runs that any scheduler can trigger."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.operators.job_runs import SLA_DURATION
from tradeloom.operators.parsing import split_messages
from tradeloom.schemas import INT, JOB_ATTEMPTS, SPLIT_MESSAGES, schema
from tradeloom.sources.files import read_output
from tradeloom.sources.tables import Table, TableSpec
from tradeloom.sources.topics import Topic
from tradeloom.streaming.runner import Runner

JOB_NAME = "scheduled_ingest"

_LANDED_SCHEMA = schema(*SPLIT_MESSAGES, run_no=INT)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunPolicy:
    """Retry, SLA and notification settings for a run.

    ``notify`` is called with a ``logging`` level and a message after every attempt, and when a run exceeds its SLA.
    """

    retries: int = 1
    service_level: timedelta = SLA_DURATION
    notify: Callable[[int, str], None] = _log.log


RETRY_ONCE = RunPolicy()


class ScheduledIngest:
    """Ingests the messages that arrived since the previous run, then terminates.

    Attempts are recorded in the ``attempts`` table, which ``operators.job_runs`` reports on.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        policy: RunPolicy = RETRY_ONCE,
    ) -> None:
        self.attempts = Table(spark, output, TableSpec("job_attempts", JOB_ATTEMPTS))
        self._landed = f"{output}/messages"
        self._runner = Runner(spark, checkpoint)
        self._policy = policy

    def run(
        self, topic: Topic, run_no: int, scheduled_at: datetime | None = None
    ) -> None:
        """Run the ingest, raising the last error if all attempts fail. ``scheduled_at`` defaults to now."""
        scheduled_at = scheduled_at or datetime.now(UTC)
        sla = self._policy.service_level
        sla_alert = (
            logging.WARNING,
            f"{JOB_NAME} run {run_no} has taken longer than {sla}",
        )
        # Use a timer so the SLA alert fires even if the run hangs.
        sla_timer = threading.Timer(sla.total_seconds(), self._policy.notify, sla_alert)
        sla_timer.start()
        try:
            for attempt_no in range(1, self._policy.retries + 2):
                error = self._attempt(topic, run_no, attempt_no, scheduled_at)
                if error is None:
                    return
            raise error
        finally:
            sla_timer.cancel()

    def read(self) -> DataFrame:
        """Return all ingested messages, split into fields, with the ``run_no`` that ingested them."""
        return read_output(self._runner.spark, self._landed, _LANDED_SCHEMA)

    def _attempt(
        self, topic: Topic, run_no: int, attempt_no: int, scheduled_at: datetime
    ) -> Exception | None:
        started_at, error = datetime.now(UTC), None
        try:
            messages = split_messages(topic.subscribe()).withColumn(
                "run_no", lit(run_no)
            )
            self._runner.append(
                "ingest", messages.select(*_LANDED_SCHEMA.names), self._landed
            ).awaitTermination()
        except Exception as exc:
            error = exc

        status, level = (
            ("failed", logging.ERROR) if error else ("succeeded", logging.INFO)
        )
        self._policy.notify(
            level, f"{JOB_NAME} run {run_no}, attempt {attempt_no} {status}"
        )
        self.attempts.append_row(
            run_id=run_no,
            job_name=JOB_NAME,
            attempt_no=attempt_no,
            scheduled_at=scheduled_at,
            started_at=started_at,
            ended_at=datetime.now(UTC),
            attempt_status=status,
            error_text=str(error) if error else None,
        )
        return error
