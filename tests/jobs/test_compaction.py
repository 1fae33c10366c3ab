import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, list_data_files, collect_rows
from tests.support.rows import (
    at,
    make_daily_trades,
    make_df,
    line,
    messages,
    day_at,
    make_trade,
    make_trade_id,
)
from tradeloom.functions.dates import filing_day
from tradeloom.jobs.compaction import (
    LANDED_TRADES,
    CompactionError,
    compact,
    get_partition_stats,
    load_landed,
)
from tradeloom.sources.landing import LandingFolder
from tradeloom.sources.warehouse import TRANSACTIONS
from tradeloom.streaming.landing import to_landing_rows


def with_trade_date(trades):
    return trades.withColumn("trade_date", filing_day("transaction_date"))


@pytest.fixture
def landing(spark, output):
    return LandingFolder(spark, output)


def test_compaction_is_idempotent_and_preserves_values_in_one_file_per_partition(
    landing, warehouse, awkward
):
    trades = awkward.table("trades")
    landing.append(with_trade_date(trades))
    compact(landing, warehouse)
    compact(landing, warehouse)
    # CSV does not distinguish empty strings from nulls.
    assert_same_rows(warehouse.table(LANDED_TRADES).read(), trades.replace("", None))
    assert set(collect_rows(get_partition_stats(warehouse).select("file_count"))) == {
        (1,)
    }


def test_compaction_skips_partitions_before_since_date(spark, landing, warehouse):
    table = warehouse.table(LANDED_TRADES)
    landing.append(with_trade_date(make_daily_trades(spark, "trade_value", [1, 2])))
    compact(landing, warehouse)
    files_before = [list_data_files(table, day_at(day)) for day in (0, 1)]
    compact(landing, warehouse, since=day_at(1))
    assert [
        list_data_files(table, day_at(day)) == files
        for day, files in enumerate(files_before)
    ] == [True, False]


def test_rows_in_wrong_partition_fail_count_check_before_overwrite(
    spark, landing, warehouse
):
    existing_trades = make_daily_trades(spark, "trade_value", [7])
    warehouse.store(LANDED_TRADES, existing_trades)
    landing.append(
        make_daily_trades(spark, "trade_value", [1, 2]).withColumn(
            "trade_date", lit(day_at(0))
        )
    )
    with pytest.raises(CompactionError, match=str(day_at(0))):
        compact(landing, warehouse)
    assert_same_rows(warehouse.table(LANDED_TRADES).read(), existing_trades)


def test_loading_late_trades_preserves_existing_versions_and_null_timestamps(
    spark, landing, warehouse
):
    existing_rows = [
        make_trade(transaction_id=make_trade_id(i), transaction_to=at(1))
        for i in range(100)
    ]
    existing_rows += [
        make_trade(transaction_id=make_trade_id(i), transaction_from=at(1))
        for i in range(100)
    ]
    late_rows = [
        {"transaction_id": make_trade_id(100)},
        {"transaction_id": make_trade_id(101), "transaction_date": None},
    ]
    warehouse.store(TRANSACTIONS, make_df(spark, existing_rows))
    landing.append(
        to_landing_rows(messages(spark, "", *(line(**fields) for fields in late_rows)))
    )
    for _ in range(2):
        load_landed(landing, warehouse)
    assert_same_rows(
        warehouse.table(TRANSACTIONS).read(),
        make_df(spark, existing_rows + [make_trade(**fields) for fields in late_rows]),
    )
