from datetime import date

import pytest

from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    collect_rows,
)
from tests.support.rows import at, make_daily_trades, make_df, day_at, make_trade
from tradeloom.functions.dates import end_of_day, start_of_day
from tradeloom.jobs import derived_tables
from tradeloom.jobs.warehouse_cycle import close_business_day, rebuild
from tradeloom.operators.bitemporal import known_as_of, with_system_period
from tradeloom.operators.detectors import build_anomaly_records
from tradeloom.operators.performance import (
    build_performance_records,
    build_rolling_performance_records,
)
from tradeloom.operators.prices import compute_daily_closes, price_bars
from tradeloom.operators.summaries import transaction_summary
from tradeloom.operators.volumes import compute_volume_metrics
from tradeloom.schemas import SYSTEM_PERIOD
from tradeloom.session import default_settings
from tradeloom.sources import warehouse as tables

DAILY_TABLES = (
    tables.TRANSACTION_SUMMARY,
    tables.HISTORICAL_PRICES,
    tables.TRANSACTION_METRICS,
)
VERSIONED_TABLES = (
    tables.PERFORMANCE_METRICS,
    tables.ANOMALIES,
    tables.ROLLING_PERFORMANCE,
)


def assert_versions_as_of(warehouse, history, as_of):
    trades = known_as_of(history, as_of)
    closes = compute_daily_closes(trades)
    expected_dfs = (
        build_performance_records(closes),
        build_anomaly_records(compute_volume_metrics(trades), closes),
        build_rolling_performance_records(closes),
    )
    for spec, expected in zip(VERSIONED_TABLES, expected_dfs, strict=True):
        actual = known_as_of(warehouse.table(spec).read(), as_of)
        assert_same_rows(
            actual.drop(*SYSTEM_PERIOD),
            spec.conform(with_system_period(expected, as_of)).drop(*SYSTEM_PERIOD),
        )


def test_refresh_retried_after_failure_matches_full_rebuild(
    warehouse, awkward, monkeypatch
):
    history = warehouse.store(tables.TRANSACTIONS, awkward.table("trades"))
    regions = warehouse.store(tables.REGIONS, awkward.table("regions"))
    day = date(2025, 3, 14)
    rebuild(warehouse, start_of_day(day))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(derived_tables, "record_anomalies", lambda *_: 1 / 0)
        close_business_day(warehouse, day)
    close_business_day(warehouse, day)

    trades = known_as_of(history, end_of_day(day))
    expected_dfs = (
        transaction_summary(trades, regions),
        price_bars(trades),
        compute_volume_metrics(trades),
    )
    for spec, expected in zip(DAILY_TABLES, expected_dfs, strict=True):
        assert_same_rows(warehouse.table(spec).read(), spec.conform(expected))
    assert_versions_as_of(warehouse, history, start_of_day(day))
    assert_versions_as_of(warehouse, history, end_of_day(day))
    for spec in VERSIONED_TABLES:
        periods = set(collect_rows(warehouse.table(spec).read().select(*SYSTEM_PERIOD)))
        assert periods == {
            (start_of_day(day), None),
            (start_of_day(day), end_of_day(day)),
            (end_of_day(day), None),
        }


def test_refresh_drops_empty_partitions_and_skips_unchanged_partitions(
    spark, warehouse
):
    deleted_trade = make_trade(transaction_date=at(1), transaction_to=at(5.5))
    late_trade = make_trade(transaction_date=at(2), transaction_from=at(6))
    warehouse.store(
        tables.TRANSACTIONS, make_df(spark, [make_trade(), deleted_trade, late_trade])
    )
    rebuild(warehouse, at(5))
    files_before = [
        list_data_files(warehouse.table(spec), day_at(0)) for spec in DAILY_TABLES
    ]

    assert close_business_day(warehouse, day_at(5)) == [day_at(1), day_at(2)]
    assert [
        list_data_files(warehouse.table(spec), day_at(0)) for spec in DAILY_TABLES
    ] == files_before
    days = derived_tables.compute_control_totals(warehouse).select("date")
    assert_same_rows(days, [(day_at(0),), (day_at(2),)] * len(DAILY_TABLES))

    assert close_business_day(warehouse, day_at(6)) == []
    with pytest.raises(ValueError, match="already stand"):
        close_business_day(warehouse, day_at(4))


def test_refresh_backfills_missed_days(spark, warehouse):
    history = warehouse.store(
        tables.TRANSACTIONS, make_daily_trades(spark, "price_per_unit", [1, 2, 3, 4])
    )
    rebuild(warehouse, at(0))
    assert close_business_day(warehouse, day_at(2)) == [day_at(1), day_at(2), day_at(3)]
    assert_same_rows(
        warehouse.table(tables.HISTORICAL_PRICES).read(), price_bars(history)
    )


def test_rolling_refresh_shuffles_closes_once_with_broadcast_disabled(
    spark, warehouse, monkeypatch
):
    warehouse.store(
        tables.HISTORICAL_PRICES,
        price_bars(make_daily_trades(spark, "price_per_unit", range(1, 11))),
    )
    first_changed_dates = spark.createDataFrame(
        [("s1", day_at(8))], "security_id string, first_changed date"
    )
    captured_dfs = []
    monkeypatch.setattr(
        derived_tables,
        "_record",
        lambda _, __, records, *___: captured_dfs.append(records),
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        derived_tables._refresh_rolling(
            warehouse, first_changed_dates, day_at(0), at(20)
        )
        plan = get_executed_plan(captured_dfs[0]).split("== Initial Plan ==")[0]
    # One shuffle for the closing prices, plus one for each join with the changed securities.
    assert plan.count("Exchange") == 3
    assert_same_rows(captured_dfs[0].select("end_date"), [(day_at(8),), (day_at(9),)])
