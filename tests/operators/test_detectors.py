import random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_daily_trades, make_df, day_at, make_trade
from tradeloom.operators import detectors
from tradeloom.operators.volumes import compute_volume_metrics


def metrics(spark, *volumes):
    return compute_volume_metrics(make_daily_trades(spark, "trade_volume", volumes))


def test_std_dev_is_null_for_single_trade_and_exactly_zero_for_equal_volumes(spark):
    trades = [make_trade(trade_volume="987654321.1")] * 49 + [
        make_trade(region_id="r2")
    ]
    rows = compute_volume_metrics(make_df(spark, trades).repartition(7)).collect()
    assert {row.region_id: row.trade_volume_std_dev for row in rows} == {
        "r1": 0.0,
        "r2": None,
    }


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ((8, 8, 10, 12, 12, 17), [("high_volume", 3.5)]),
        ((8, 8, 10, 12, 12, 2), [("low_volume", -4.0)]),
        ((8, 8, 10, 12, 12, 15), []),
        ((8, 8, 12, 12, 99), []),
        ((10, 10, 10, 10, 10, 99), []),
    ],
)
def test_zscore_requires_five_prior_days_with_nonzero_variance(
    spark, volumes, expected
):
    result = detectors.detect_zscore_anomalies(metrics(spark, *volumes))
    assert_same_rows(result.select("anomaly_type", "score"), expected)


def test_moving_average_uses_trailing_seven_day_window(spark):
    result = detectors.detect_moving_average_anomalies(
        metrics(spark, 12, 4, 4, 4, 4, 4, 4, 4, 7)
    )
    assert_same_rows(
        result.select("date", "moving_average", "score"), [(day_at(8), 4.0, 0.75)]
    )


@pytest.mark.parametrize("weight", [0.01, 0.25, 0.99])
def test_ema_matches_recurrence_over_long_history(spark, weight):
    rng = random.Random(5)
    volumes = [rng.choice([0, 1, 50, 10**12]) for _ in range(2600)]
    ema, expected = None, []
    for day, volume in enumerate(volumes):
        expected.append((day_at(day), ema))
        ema = float(volume) if ema is None else weight * volume + (1 - weight) * ema
    scored = detectors.compute_ema_scores(metrics(spark, *volumes), weight)
    assert_same_rows(scored.select("date", "expected"), expected)


def test_equal_large_means_have_zero_variance_regardless_of_trade_count(spark):
    days = [day for day in range(7) for _ in range(1 if day % 2 else 3)]
    trades = [
        make_trade(transaction_date=at(day), trade_volume="50000000.2") for day in days
    ]
    result = compute_volume_metrics(
        make_df(
            spark,
            [*trades, make_trade(transaction_date=at(7), trade_volume="50000001.2")],
        )
    )
    assert {row.average_trade_volume for row in result.collect()} == {
        50000000.2,
        50000001.2,
    }
    assert detectors.detect_zscore_anomalies(result).isEmpty()
