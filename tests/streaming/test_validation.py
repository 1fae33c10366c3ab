import re

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.rows import line, message
from tests.support.streams import drain, run_with_crash_recovery
from tradeloom.plans import ingest_sql, quality_sql, streams_sql
from tradeloom.streaming.runner import Runner
from tradeloom.streaming.validation import StreamValidation, ValidatedLanding


def test_every_message_is_landed_quarantined_or_marked_duplicate(
    spark, inbox, runner, output, awkward
):
    job = ValidatedLanding(spark, output)
    deliveries = inbox.in_thirds(
        awkward.path, "topic_messages", "msg_timestamp partition_id msg_offset"
    )
    run_with_crash_recovery(
        deliveries, runner, lambda data: job.start(data.topic(), runner)
    )

    assert_matches_sql(
        job.landed.read(), ingest_sql.TOPIC_TO_VALIDATED_CSV, awkward.path
    )
    assert_matches_sql(
        job.quarantine.read().drop("batch_id"),
        quality_sql.QUARANTINE_MESSAGES,
        awkward.path,
    )
    sinks = (job.landed, job.quarantine, job.repeats)
    assert sum(sink.read().count() for sink in sinks) == awkward.topic().read().count()
    partition_layouts = {
        re.sub(r"=[^/]*|[^/]*$", "", file.split("/trades/")[1])
        for file in job.landed.read().inputFiles()
    }
    assert partition_layouts == {"trade_date/region_id/"}


def test_new_checkpoint_cannot_overwrite_existing_batches(spark, inbox, runner, output):
    job = ValidatedLanding(spark, output)
    topic = inbox.deliver("topic_messages", [message(0, line())]).topic()
    drain(job.start(topic, runner))
    with pytest.raises(FileExistsError):
        job.start(topic, Runner(spark, f"{runner.checkpoint}-new"))
    assert job.landed.read().count() == 1


def test_each_batch_is_reported_once_and_split_into_passed_and_rejected(
    spark, inbox, runner, output, awkward
):
    job = StreamValidation(spark, output)
    deliveries = inbox.in_thirds(awkward.path, "topic_messages")
    run_with_crash_recovery(
        deliveries, runner, lambda data: job.start(data.topic(), runner)
    )

    assert_matches_sql(
        job.daily_failures(), streams_sql.STREAM_VALIDATION, awkward.path
    )
    assert_matches_sql(
        job.rejects.read().drop("batch_id"),
        quality_sql.QUARANTINE_MESSAGES,
        awkward.path,
    )
    checks_per_report = (
        job.reports.read().groupBy("batch_id", "date").count().drop("date")
    )
    assert set(collect_rows(checks_per_report)) == {(0, 9), (1, 9), (2, 9)}
    key_columns = ("partition_id", "msg_offset")
    processed_df = (
        job.passed.read()
        .select(*key_columns)
        .union(job.rejects.read().select(*key_columns))
    )
    assert_same_rows(processed_df, awkward.topic().read().select(*key_columns))
