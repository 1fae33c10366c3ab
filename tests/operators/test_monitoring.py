import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_df, message
from tradeloom.operators import delivery, job_runs, lag
from tradeloom.schemas import JOB_ATTEMPTS, MESSAGES


@pytest.mark.parametrize(
    ("lag_by_second", "expected"),
    [
        (dict.fromkeys(range(0, 301, 15), 1001), [(0, 300, 300, 1001)]),
        (dict.fromkeys(range(0, 300, 15), 1001), []),
        (dict.fromkeys(range(0, 301, 15), 1001) | {150: 1000}, []),
        (
            dict.fromkeys(range(0, 361, 30), 1001) | {30: 7000, 300: None},
            [(0, 330, 360, 7000)],
        ),
        (dict.fromkeys([0, 60, 120, 181, 240, 300], 1001), []),
        (dict.fromkeys(range(0, 9001, 60), 1001), [(0, 300, 9000, 1001)]),
    ],
    ids=[
        "just long enough",
        "too short",
        "dips to the threshold",
        "unknown sample",
        "silence",
        "hours long",
    ],
)
def test_alert_requires_five_minutes_of_sustained_lag(spark, lag_by_second, expected):
    consumer = {"consumer_group": "g", "topic": "t", "partition_id": 0}
    rows = [
        consumer | {"sample_ts": at(seconds=second), "lag": value}
        for second, value in lag_by_second.items()
    ]
    alerts = lag.detect_sustained_alerts(make_df(spark, rows, lag.LAG_SCHEMA))
    assert_same_rows(
        alerts.select("started_at", "fired_at", "last_seen_at", "max_lag"),
        [
            (*(at(seconds=second) for second in times), max_lag)
            for *times, max_lag in expected
        ],
    )


@pytest.mark.parametrize(
    ("offsets", "gaps"),
    [
        ([5], 0),
        (range(60, 200), 0),
        ([63, 65], 1),
        ([62, 64], 1),
        ([0, 63, 128, 129, 2**40], 3),
    ],
)
def test_counts_offset_gaps_across_bitmask_word_boundaries(spark, offsets, gaps):
    messages = make_df(
        spark,
        [message(offset, "é", msg_timestamp=at(0)) for offset in offsets],
        MESSAGES,
    )
    report = delivery.delivery_report(messages).select(
        "message_count", "gap_count", "value_bytes"
    )
    assert collect_rows(report) == [(len(offsets), gaps, 2 * len(offsets))]


def attempt(run_id, status, attempt_no=1, **fields):
    key = {"job_name": "load", "run_id": run_id, "attempt_no": attempt_no}
    return (
        key
        | {"scheduled_at": at(minutes=5 * run_id), "attempt_status": status}
        | fields
    )


def test_sla_spans_all_attempts_of_a_run(spark):
    attempts = [
        attempt(1, "succeeded", started_at=at(0), ended_at=at(seconds=600)),
        attempt(
            2, "failed", started_at=at(0), ended_at=at(seconds=5), error_text="lost"
        ),
        attempt(
            2, "succeeded", 2, started_at=at(seconds=590), ended_at=at(seconds=600.5)
        ),
        attempt(3, "running", started_at=at(0)),
    ]
    report = job_runs.build_sla_report(make_df(spark, attempts, JOB_ATTEMPTS))
    assert_same_rows(
        report.select("run_id", "outcome", "sla_missed", "last_error"),
        [
            (1, "succeeded", False, None),
            (2, "succeeded", True, "lost"),
            (3, "running", None, None),
        ],
    )


def test_outages_are_measured_between_successful_runs(spark):
    statuses = {
        0: "failed",
        1: "succeeded",
        2: "succeeded",
        3: None,
        4: "succeeded",
        500: "succeeded",
        501: "failed",
    }
    outages = job_runs.find_outages(
        make_df(spark, [attempt(*run) for run in statuses.items()], JOB_ATTEMPTS)
    )
    assert_same_rows(
        outages.select("outage_seconds", "unsuccessful_runs"),
        [(600.0, 1), (496 * 300.0, 0)],
    )
