import pytest

from tests.support.compare import assert_same_rows, list_data_files
from tests.support.rows import at, make_df, line, message, day_at, make_trade
from tradeloom.jobs import derived_tables, warehouse_cycle
from tradeloom.schemas import SYSTEM_PERIOD
from tradeloom.sources.warehouse import (
    HISTORICAL_PRICES,
    PERFORMANCE_METRICS,
    TRANSACTIONS,
)


def test_late_and_future_dated_trades_are_processed_by_correct_refresh(
    spark, warehouse
):
    transactions = warehouse.table(TRANSACTIONS)
    prices = warehouse.table(HISTORICAL_PRICES)
    transactions.replace(
        make_df(
            spark,
            [
                make_trade(),
                make_trade(transaction_date=at(2), transaction_from=at(6.5)),
            ],
        )
    )
    warehouse_cycle.close_business_day(warehouse, day_at(5))
    files_before = list_data_files(prices, day_at(0))
    assert_same_rows(prices.read().select("date"), [(day_at(0),)])

    transactions.append(make_df(spark, [make_trade(transaction_date=at(1))]))
    assert warehouse_cycle.close_business_day(warehouse, day_at(6)) == [
        day_at(1),
        day_at(2),
    ]
    assert warehouse_cycle.close_business_day(warehouse, day_at(7)) == []
    assert_same_rows(prices.read().select("date"), [(day_at(day),) for day in range(3)])
    assert list_data_files(prices, day_at(0)) == files_before


def test_retry_completes_cycle_that_failed_after_ingest(
    spark, warehouse, inbox, runner, monkeypatch
):
    warehouse.store(
        TRANSACTIONS, make_df(spark, [make_trade(), make_trade(security_id="quiet")])
    )
    warehouse_cycle.refresh_current(warehouse, at(5))
    topic = inbox.deliver(
        "topic_messages", [message(0, line(transaction_date=at(1), price_per_unit=3))]
    ).topic()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(derived_tables, "refresh_days", lambda *_: 1 / 0)
        warehouse_cycle.ingest_and_refresh(warehouse, topic, runner.checkpoint, at(6))
    assert warehouse_cycle.ingest_and_refresh(
        warehouse, topic, runner.checkpoint, at(6)
    ) == [day_at(1)]

    versions = (
        warehouse.table(PERFORMANCE_METRICS)
        .read()
        .select("security_id", "end_date", *SYSTEM_PERIOD)
    )
    assert_same_rows(
        versions,
        [
            ("quiet", day_at(0), at(5), None),
            ("s1", day_at(0), at(5), at(6)),
            ("s1", day_at(1), at(6), None),
        ],
    )
