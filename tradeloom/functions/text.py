"""Column functions for validating and parsing strings.

Spark's casts are lenient: they accept ``2025`` as a timestamp and ``1e3`` as a decimal. The format is therefore
validated with a regex first, and the cast only checks that the value is valid and in range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, make_valid_utf8, trim, when

from tradeloom.functions.dates import EPOCH
from tradeloom.schemas import AMOUNT

_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_AMOUNT = r"-?\d++(?:\.\d++)?"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DAY + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_MINUTE = _DAY + r"[ T]\d\d:\d\d"
_ISO_TIME = _ISO_MINUTE + r":\d\d(?:\.\d++)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences instead of failing."""
    return make_valid_utf8(raw.cast("string"))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def is_uuid(text: Column) -> Column:
    """Check whether a string is a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    return _full_match(text, _UUID)


def parse_amount(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and fraction as an amount; null if malformed or out of range."""
    return when(_full_match(text, _AMOUNT), text.try_cast(AMOUNT))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as a UTC timestamp, returning null for any other input."""
    return when(_full_match(text, _TIME), concat(text, lit("Z")).try_cast("timestamp"))


def iso_time_or_epoch(text: Column) -> Column:
    """Parse an ISO date or timestamp (UTC unless it has an offset), falling back to the epoch for any other input."""
    suffix = (
        when(_full_match(text, _ISO_TIME), "Z")
        .when(_full_match(text, _ISO_TIME + _ISO_OFFSET), "")
        .when(_full_match(text, _ISO_MINUTE), ":00Z")
        .when(_full_match(text, _DAY), " 00:00:00Z")
    )
    return coalesce(concat(text, suffix).try_cast("timestamp"), lit(EPOCH))


def _full_match(text: Column, pattern: str) -> Column:
    # Anchor with \z because $ also matches before a trailing newline.
    return text.rlike(rf"\A{pattern}\z")
