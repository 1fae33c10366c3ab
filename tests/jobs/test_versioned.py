import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.rows import at, make_df, day_at
from tradeloom.jobs import versioned
from tradeloom.operators.revisions import VersioningConfig
from tradeloom.plans import history, history_sql
from tradeloom.schemas import DATE, DOUBLE, SYSTEM_PERIOD, STRING, TIMESTAMP, schema
from tradeloom.sources.tables import TableSpec

METRICS_SCHEMA = schema(name=STRING, date=DATE, value=DOUBLE, latest=DOUBLE)
SPEC = TableSpec(
    "figures", schema(*METRICS_SCHEMA, **SYSTEM_PERIOD, end_reason=STRING), "date"
)
TOLERANCE_VERSIONING = VersioningConfig(
    ["name"], lambda old, new: F.abs(new["latest"] - old["latest"]) <= 1, ["latest"]
)


def record_daily_values(table, values_by_day):
    rows = [
        {
            "name": None,
            "date": day_at(0),
            "value": value,
            "latest": value,
            "run_at": at(day),
        }
        for day, value in values_by_day.items()
        if value is not None
    ]
    df = make_df(table.spark, rows, schema(*METRICS_SCHEMA, run_at=TIMESTAMP))
    versioned.record_runs(
        table, df, [at(day) for day in values_by_day], TOLERANCE_VERSIONING
    )
    return table.read().select("value", *SYSTEM_PERIOD, "end_reason")


@pytest.mark.parametrize("runs_at_once", [1, 6])
def test_versioning_tolerates_drift_and_tracks_large_changes_and_withdrawals(
    warehouse, runs_at_once
):
    runs = list(enumerate([10.0, 11.0, 12.0, 20.0, None, 20.0]))
    for start in range(0, len(runs), runs_at_once):
        versions = record_daily_values(
            warehouse.table(SPEC), dict(runs[start : start + runs_at_once])
        )
    expected = [
        (10.0, at(0), at(3), "rescored"),
        (20.0, at(3), at(4), "withdrawn"),
        (20.0, at(5), None, None),
    ]
    assert_same_rows(versions, expected)


def test_rerun_with_different_input_overwrites_its_own_versions(warehouse):
    table = warehouse.table(SPEC)
    record_daily_values(table, {0: 10.0})
    assert collect_rows(record_daily_values(table, {0: 30.0})) == [
        (30.0, at(0), None, None)
    ]
    assert collect_rows(record_daily_values(table, {0: None})) == []


@pytest.mark.parametrize(
    ("job", "spec", "sql"),
    [
        (
            versioned.record_performance_history,
            versioned.PERFORMANCE_HISTORY,
            history_sql.PERFORMANCE_HISTORY,
        ),
        (
            versioned.record_anomaly_history,
            versioned.ANOMALY_HISTORY,
            history_sql.ANOMALY_HISTORY,
        ),
    ],
    ids=["performance", "anomalies"],
)
def test_history_jobs_are_idempotent_and_independent_of_batching(
    warehouse, awkward, job, spec, sql
):
    for runs in (history.RUNS[:2], history.RUNS[1:3], history.RUNS[:1], history.RUNS):
        job(warehouse, awkward.table("trades"), runs)
    actual = (
        warehouse.table(spec).read().select(*run_sql(sql, awkward.path).column_names)
    )
    assert_matches_sql(actual, sql, awkward.path)
