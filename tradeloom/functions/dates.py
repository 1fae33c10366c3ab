"""Date and timestamp helpers.

Spark's built-in conversions between timestamps and dates use the session time zone. These helpers use epoch
seconds instead, so a trade gets the same date in every session.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def filing_day(instant: Column | str) -> Column:
    """Return the UTC partition date for a timestamp, or 1970-01-01 if it is null."""
    return coalesce(utc_day(instant), lit(EPOCH.date()))


def to_market_date(instant: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone, accounting for daylight saving time."""
    return utc_day(from_utc_timestamp(instant, time_zone))


def midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def first_day_from(instant: Column | str) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return date_add(utc_day(timestamp_micros(unix_micros(instant) - 1)), 1)


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this handles sentinel dates in the data, such as 0001-01-01."""
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``dates``."""
    return day.isin([day_literal(value) for value in dates])


def interval_start(instant: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    seconds = int(duration.total_seconds())
    return timestamp_seconds(floor(unix_seconds(instant) / seconds) * seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def start_of_day(day: date) -> datetime:
    """Return the start of a UTC day as a Python datetime."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of a UTC day (the next midnight) as a Python datetime."""
    return start_of_day(day + timedelta(days=1))
