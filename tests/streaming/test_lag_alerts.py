from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import at
from tests.support.streams import drain, run_with_crash_recovery
from tradeloom.plans import streams_sql
from tradeloom.streaming.lag_alerts import LagAlerts


def start(job, data, runner):
    return job.start(
        data.stream("consumer_offsets"), data.stream("broker_offsets"), runner
    )


def test_alerts_match_reference_sql_when_either_stream_is_ahead(
    spark, inbox, runner, output, awkward_dir
):
    consumer_batches = inbox.in_thirds(awkward_dir, "consumer_offsets", "sample_ts")
    broker_batches = inbox.in_thirds(awkward_dir, "broker_offsets", "sample_ts")

    def interleave_batches():
        for sources in (
            [consumer_batches, consumer_batches, broker_batches],
            [broker_batches, broker_batches],
            [consumer_batches],
        ):
            for source in sources:
                next(source)
            yield inbox.data

    job = LagAlerts(spark, output)
    run_with_crash_recovery(
        interleave_batches(), runner, lambda data: start(job, data, runner)
    )
    assert_matches_sql(
        job.events.read().drop("batch_id"), streams_sql.STREAM_LAG_ALERTS, awkward_dir
    )


def test_pending_and_firing_alerts_persist_across_restarts(
    spark, inbox, runner, output
):
    job = LagAlerts(spark, output)
    for minutes in ([0, 1, 2, 3], [3, 4, 5], [], [500]):
        samples = [
            {"topic": "t", "partition_id": 0, "sample_ts": at(minutes=minute)}
            for minute in minutes
        ]
        inbox.deliver(
            "broker_offsets", [sample | {"end_offset": 2000} for sample in samples]
        )
        commits = [
            sample | {"consumer_group": "g", "committed_offset": 0}
            for sample in samples
        ]
        drain(start(job, inbox.deliver("consumer_offsets", commits), runner))
    events = job.events.read().select("sample_ts", "event", "batch_id")
    assert_same_rows(
        events, [(at(minutes=5), "firing", 1), (at(minutes=500), "resolved", 3)]
    )


def test_lateness_is_tracked_per_partition_and_late_samples_are_retained(
    spark, inbox, runner, output
):
    job = LagAlerts(spark, output)
    for partition, minutes in [(1, [60]), (1, [61]), (0, range(7)), (1, [30])]:
        samples = [
            {"topic": "t", "partition_id": partition, "sample_ts": at(minutes=minute)}
            for minute in minutes
        ]
        inbox.deliver(
            "broker_offsets", [sample | {"end_offset": 2000} for sample in samples]
        )
        commits = [
            sample | {"consumer_group": "g", "committed_offset": 0}
            for sample in samples
        ]
        drain(start(job, inbox.deliver("consumer_offsets", commits), runner))
    assert_same_rows(
        job.events.read().select("partition_id", "sample_ts", "event"),
        [(0, at(minutes=5), "firing")],
    )
    assert_same_rows(
        job.late.read().select("partition_id", "sample_ts"), [(1, at(minutes=30))]
    )
