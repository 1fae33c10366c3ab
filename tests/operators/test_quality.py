"""Tests for data quality and integrity checks. The invalid records are synthetic."""

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df, line, messages, make_trade, make_trade_id
from tradeloom.operators import integrity, quality
from tradeloom.operators.parsing import split_messages
from tradeloom.schemas import SECURITIES


def failures(report):
    return {
        (row.check_name, row.column_name): row.failed
        for row in report.collect()
        if not row.success
    }


def test_valid_trades_pass_all_checks(spark):
    df = split_messages(
        messages(spark, line(), line(transaction_id=make_trade_id(1), trade_value=None))
    )
    assert (
        collect_rows(quality.run_suite(df).select("success", "suite_success"))
        == [(True, True)] * 9
    )


def test_every_failing_check_is_reported(spark):
    df = split_messages(
        messages(spark, line(), line(trade_type="Buy"), line(transaction_id="x"))
    )
    report = quality.run_suite(df)
    assert failures(report) == {
        ("uuid", "transaction_id"): 1,
        ("unique", "transaction_id"): 2,
        ("in_set", "trade_type"): 1,
    }
    assert report.filter("suite_success").isEmpty()


def test_missing_column_fails_checks_without_raising(spark):
    report = quality.run_suite(
        split_messages(messages(spark, line())).drop("transaction_id")
    )
    assert report.count() == 9
    assert failures(report) == {
        (name, "transaction_id"): 0 for name in ("exists", "uuid", "unique")
    }


def test_uniqueness_is_checked_across_report_groups(spark):
    df = make_df(
        spark,
        [
            make_trade(),
            make_trade(region_id="r2"),
            make_trade(region_id="r3", transaction_id="other"),
        ],
    )
    report = quality.run_suite(
        df, [quality.UniquenessCheck("transaction_id")], by=["region_id"]
    )
    expected = [("r1", 1, False), ("r2", 1, False), ("r3", 0, True)]
    assert_same_rows(report.select("region_id", "failed", "suite_success"), expected)


def test_rejected_message_lists_all_rejection_reasons(spark):
    values = [
        line(),
        None,
        line(transaction_id="x", transaction_date="?", trade_value="?", trade_type="?"),
    ]
    validated = quality.with_rejection_reasons(split_messages(messages(spark, *values)))
    assert collect_rows(quality.filter_rejected(validated)) == [
        (0, 1, "missing_id,bad_time", None),
        (0, 2, "bad_id,bad_time,bad_value,bad_side", values[2]),
    ]
    assert quality.filter_accepted(validated).count() == 1


def test_trade_value_is_checked_against_exact_volume_times_price(spark):
    amounts = {
        "one cent off": ("3", "7", "21.01"),
        "a hair more": ("1.00001", "1.00001", "0.99002"),
        "large factor": ("999999999999999", "0.5", "499999999999999.5"),
        "two large factors": ("999999999999999", "999999999999999", "1"),
    }
    trades = [
        make_trade(
            transaction_id=name,
            trade_volume=volume,
            price_per_unit=price,
            trade_value=value,
        )
        for name, (volume, price, value) in amounts.items()
    ]
    result = integrity.find_inconsistent_trades(
        make_df(spark, trades), make_df(spark, [], SECURITIES)
    )
    expected = [("a hair more", "value"), ("two large factors", "value")]
    assert_same_rows(result.select("transaction_id", "faults"), expected)


def test_finds_duplicate_dimension_keys(spark):
    rows = [{"security_id": "a", "sector": sector} for sector in ("x", "x", None)] + [
        {"security_id": "b"}
    ]
    assert collect_rows(
        integrity.find_duplicate_keys(make_df(spark, rows, SECURITIES), "security_id")
    ) == [("a", 3, 2, 3)]
