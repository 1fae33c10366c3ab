import logging
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows
from tests.support.rows import message
from tests.support.streams import FlakyTopic
from tradeloom.jobs.scheduled_ingest import RunPolicy, ScheduledIngest
from tradeloom.operators.job_runs import build_sla_report


def send_messages(inbox, *offsets):
    return inbox.deliver(
        "topic_messages", [message(offset, "id,time") for offset in offsets]
    ).topic()


def test_runs_resume_from_checkpoint_and_retry_on_failure(spark, inbox, output, runner):
    log_levels = []
    job = ScheduledIngest(
        spark,
        output,
        runner.checkpoint,
        RunPolicy(notify=lambda level, _: log_levels.append(level)),
    )
    job.run(send_messages(inbox, 0), 1)
    job.run(FlakyTopic(send_messages(inbox, 1, 2), failures=1), 2)
    job.run(inbox.data.topic(), 3)

    assert_same_rows(
        job.read().select("msg_offset", "run_no"), [(0, 1), (1, 2), (2, 2)]
    )
    assert log_levels == [logging.INFO, logging.ERROR, logging.INFO, logging.INFO]
    report = build_sla_report(job.attempts.read()).select(
        "run_id", "attempts", "outcome", "sla_missed"
    )
    assert_same_rows(
        report,
        [(run_id, 1 + (run_id == 2), "succeeded", False) for run_id in (1, 2, 3)],
    )


def test_exhausted_retries_raise_and_next_run_ingests_pending_messages(
    spark, inbox, output, runner
):
    job = ScheduledIngest(spark, output, runner.checkpoint)
    topic = FlakyTopic(send_messages(inbox, 1, 2), failures=2)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.run(topic, 1)
    assert job.read().isEmpty()
    job.run(topic, 2)
    assert_same_rows(job.read().select("msg_offset", "run_no"), [(1, 2), (2, 2)])


def test_sla_miss_is_reported_before_run_completes(spark, inbox, output, runner):
    log_levels = []
    policy = RunPolicy(
        service_level=timedelta(milliseconds=1),
        notify=lambda level, _: log_levels.append(level),
    )
    ScheduledIngest(spark, output, runner.checkpoint, policy).run(
        send_messages(inbox, 0), 1
    )
    assert log_levels == [logging.WARNING, logging.INFO]
