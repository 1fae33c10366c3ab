"""The malformed values in these tests are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

from tests.support.rows import evaluate, make_trade_id
from tradeloom.functions.dates import EPOCH
from tradeloom.functions.text import (
    is_blank,
    is_uuid,
    iso_time_or_epoch,
    parse_amount,
    parse_time,
    utf8_text,
)
from tradeloom.schemas import BINARY


def assert_evaluates_to(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases)), strict=True)) == cases
    )


def test_parse_amount_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        "1.000005": Decimal("1.00001"),
        "-1.000005": Decimal("-1.00001"),
        "1.000004" + "9" * 60: Decimal(1),
        "0" * 60 + "7": Decimal(7),
        "999999999999999.999994": Decimal("999999999999999.99999"),
        "999999999999999.999995": None,
    }
    assert_evaluates_to(spark, parse_amount, cases)


def test_parse_amount_is_stricter_than_cast(spark):
    assert_evaluates_to(
        spark,
        parse_amount,
        dict.fromkeys(
            ["1e3", "+1", ".5", "5.", " 5", "5\n", "\uff15", "NaN", "", None]
        ),
    )


def test_parse_time_uses_utc_and_preserves_microseconds(spark):
    cases = {
        "2024-02-29 23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999999, UTC),
        "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000, UTC),
    }
    assert_evaluates_to(spark, parse_time, cases)


def test_parse_time_rejects_out_of_range_and_malformed_timestamps(spark):
    out_of_range = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2025",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.1234567",
        "now",
        None,
    ]
    assert_evaluates_to(spark, parse_time, dict.fromkeys(out_of_range + malformed))


def test_landing_timestamps_accept_iso_formats_and_fall_back_to_epoch(spark):
    cases = {
        "2025-03-14": datetime(2025, 3, 14, tzinfo=UTC),
        "2025-03-14 10:30": datetime(2025, 3, 14, 10, 30, tzinfo=UTC),
        "2025-03-14T10:00:00": datetime(2025, 3, 14, 10, tzinfo=UTC),
        "2025-03-14 23:00:00-05:00": datetime(2025, 3, 15, 4, tzinfo=UTC),
        "2025-03-14T10:00:00.123456789Z": datetime(2025, 3, 14, 10, 0, 0, 123456, UTC),
    }
    assert_evaluates_to(
        spark,
        iso_time_or_epoch,
        cases | dict.fromkeys(["10:00:00", "2025-02-30", "today", "", None], EPOCH),
    )


def test_is_uuid_ignores_case_and_rejects_padding(spark):
    valid_id = make_trade_id(1)
    assert_evaluates_to(
        spark,
        is_uuid,
        {
            valid_id: True,
            valid_id.upper(): True,
            f"{valid_id}\n": False,
            valid_id[1:]: False,
            None: None,
        },
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_evaluates_to(
        spark, is_blank, {None: True, "": True, "  ": True, "\t": False, " x ": False}
    )


def test_invalid_utf8_is_replaced(spark):
    assert evaluate(spark, utf8_text, ["é".encode(), b"a\xff", b"", None], BINARY) == [
        "é",
        "a\ufffd",
        "",
        None,
    ]
