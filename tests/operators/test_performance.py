import math

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_daily_trades, make_df, day_at, make_trade
from tradeloom.operators import performance, prices


def closes(spark, *values):
    return prices.compute_daily_closes(
        make_daily_trades(spark, "price_per_unit", values)
    )


def test_price_bars_order_trades_by_time_then_id_then_price(spark):
    ordered = [
        (1, None, 10),
        (1, "a", 14),
        (2, "a", 13),
        (2, "b", 8),
        (2, "b", 12),
        (3, "c", None),
    ]
    trades = [
        make_trade(
            transaction_date=at(hours=hour),
            transaction_id=transaction_id,
            price_per_unit=price,
        )
        for hour, transaction_id, price in reversed(ordered)
    ]
    assert collect_rows(prices.price_bars(make_df(spark, trades))) == [
        ("s1", day_at(0), 12, 10, 14, 8)
    ]


def test_monthly_metrics_for_gain_followed_by_loss(spark):
    metrics = performance.build_performance_records(closes(spark, 100, 110, 99)).drop(
        "performance_id"
    )
    assert_same_rows(
        metrics,
        [("s1", day_at(0), day_at(2), -0.01, math.sqrt(0.02), 0.0, at(0), at(3))],
    )


def test_daily_return_is_null_when_previous_close_is_zero(spark):
    returns = performance.compute_daily_returns(closes(spark, 0, 5, None, 10)).select(
        "previous_date", "daily_return"
    )
    assert_same_rows(returns, [(None, None), (day_at(0), None), (day_at(1), 1.0)])


def test_sharpe_ratio_is_null_for_zero_volatility(spark):
    ratios = performance.compute_sharpe_ratios(
        closes(spark, 1000, 1100, 1210, 1331), risk_free_rate=0.01
    )
    assert_same_rows(ratios, [("s1", 3, 0.1, 0.0, None)])


def test_trade_roi_uses_volume_weighted_prices(spark):
    rows = [("buy", 1, 10), ("buy", 3, 60), ("sell", 2, 42), ("hold", 1, 1)]
    trades = [
        make_trade(trade_type=side, trade_volume=volume, trade_value=value)
        for side, volume, value in rows
    ]
    assert_same_rows(
        performance.compute_trade_roi(make_df(spark, trades)).drop("month_start"),
        [("s1", 17.5, 21.0, 0.2)],
    )


def test_cumulative_performance_forward_fills_gaps_and_skips_zero_closes(spark):
    result = performance.compute_cumulative_performance(
        closes(spark, 10, 20, 0, 15)
    ).drop("security_id")
    expected = [
        (day_at(0), 10, False, 0.0, 0.0),
        (day_at(1), 20, False, 1.0, 0.0),
        (day_at(2), 20, True, 1.0, 0.0),
        (day_at(3), 15, False, 0.5, -0.25),
    ]
    assert_same_rows(result, expected)


def test_off_market_threshold_is_inclusive(spark):
    later_trades = [
        make_trade(transaction_date=at(3), price_per_unit=price)
        for price in ("0.27", "0.27001", "0.33")
    ]
    result = prices.detect_off_market_trades(
        make_df(spark, [make_trade(price_per_unit="0.3"), *later_trades])
    )
    assert_same_rows(
        result.select("reference_date", "deviation"),
        [(day_at(0), -0.1), (day_at(0), 0.1)],
    )
