"""Test plans against empty tables and the sentinel min/max dates that other systems use."""

from datetime import UTC, datetime

import pytest

from tests.support.awkward_tables import write_tables
from tests.support.compare import assert_matches_sql, get_reference_sql
from tests.support.rows import at, change, line, message, make_trade, make_trade_id
from tradeloom.plans import daily_tables, history, ingest, streams

# Plans that iterate over dates or depend on the directories created by a write.
PLANS = [
    ingest.topic_to_partitioned_csv,
    ingest.topic_to_validated_csv,
    ingest.topic_to_warehouse,
    ingest.resend_failed_deliveries,
    daily_tables.end_of_day_refresh,
    history.upsert_current_trades,
    history.late_correction_refresh,
    history.performance_history,
    streams.stream_summary,
    streams.stream_daily_cutoff,
    streams.stream_lag_alerts,
    streams.stream_bitemporal_merge,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def remote_dates_dir(tmp_path_factory):
    sentinel_dates = [
        (1, 1, 2),
        (1582, 10, 10),
        (1900, 1, 1),
        (1969, 12, 31),
        (1970, 1, 1),
        (9999, 12, 30),
    ]
    trade_overrides = [
        {
            "transaction_id": make_trade_id(i),
            "transaction_date": datetime(*date_parts, 12, tzinfo=UTC),
        }
        for i, date_parts in enumerate(sentinel_dates)
    ]
    business_day_trades = [
        make_trade(**fields, transaction_from=at(67.5)) for fields in trade_overrides
    ]
    return write_tables(
        tmp_path_factory.mktemp("remote"),
        trades=[make_trade(**fields) for fields in trade_overrides]
        + business_day_trades,
        trade_changes=[
            change(i, "update", at(70), **fields, price_per_unit=3)
            for i, fields in enumerate(trade_overrides)
        ],
        topic_messages=[
            message(offset, line(**fields))
            for offset, fields in enumerate(trade_overrides)
        ],
    )


@pytest.fixture(scope="module", params=["empty_dir", "remote_dates_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("plan", PLANS)
def test_plan_matches_reference_sql(results, data_dir, plan):
    assert_matches_sql(results[plan].result(), get_reference_sql(plan), data_dir)
