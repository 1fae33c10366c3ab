from datetime import UTC, date, datetime, timedelta

from tests.support.rows import at, evaluate, day_at
from tradeloom.functions import dates
from tradeloom.schemas import DATE, TIMESTAMP

AROUND_MIDNIGHT = [at(1, microseconds=-1), at(1), at(1, microseconds=1)]


def test_day_boundaries_use_utc(spark):
    timestamps = [*AROUND_MIDNIGHT, dates.EPOCH - timedelta(microseconds=1), None]
    assert evaluate(spark, dates.utc_day, timestamps, TIMESTAMP) == [
        day_at(0),
        day_at(1),
        day_at(1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, dates.midnight, [day_at(1), None], DATE) == [at(1), None]


def test_filing_day_defaults_to_epoch_for_null_timestamp(spark):
    assert evaluate(spark, dates.filing_day, [at(0.5), None], TIMESTAMP) == [
        day_at(0),
        date(1970, 1, 1),
    ]


def test_first_day_from_rounds_up_except_at_midnight(spark):
    assert evaluate(spark, dates.first_day_from, AROUND_MIDNIGHT, TIMESTAMP) == [
        day_at(1),
        day_at(1),
        day_at(2),
    ]


def test_market_date_respects_daylight_saving_time(spark):
    timestamps = [datetime(2025, 3, day, 4, 30, tzinfo=UTC) for day in (9, 10)]
    market_dates = evaluate(
        spark,
        lambda ts: dates.to_market_date(ts, "America/New_York"),
        timestamps,
        TIMESTAMP,
    )
    assert market_dates == [date(2025, 3, 8), date(2025, 3, 10)]


def test_intervals_are_aligned_in_utc(spark):
    starts = evaluate(
        spark,
        lambda ts: dates.interval_start(ts, timedelta(hours=1)),
        AROUND_MIDNIGHT,
        TIMESTAMP,
    )
    assert starts == [at(hours=23), at(1), at(1)]
