"""Tests for message and file parsing. The corrupt messages are synthetic."""

from decimal import Decimal

from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.support.rows import make_df, line, messages, make_trade
from tradeloom.operators import parsing
from tradeloom.schemas import TRADE_COLUMNS, TRADE_FILE_LINES


def test_missing_fields_are_null_and_extra_fields_are_ignored(spark):
    result = parsing.split_messages(
        messages(spark, None, "", " a ,,c", ",".join("abcdefghijklmno"))
    )
    nulls = (None,) * 13
    assert collect_rows(result.select(*TRADE_COLUMNS)) == [
        nulls,
        nulls,
        (" a ", None, "c", *nulls[3:]),
        tuple("abcdefghijklm"),
    ]


def test_invalid_field_becomes_null_and_blank_id_drops_row(spark):
    values = [line(), line(trade_value="n/a"), line(transaction_id="  "), None]
    trades = parsing.parse_trade_messages(messages(spark, *values)).select(
        *TRADE_COLUMNS
    )
    assert_same_rows(
        trades, make_df(spark, [make_trade(), make_trade(trade_value=None)])
    )


def test_downstream_filters_do_not_duplicate_split_expression(awkward):
    trades = parsing.parse_trade_messages(awkward.topic().read()).filter(
        "trade_value > 0 AND region_id = 'r1'"
    )
    assert get_executed_plan(trades).count("split(") == 1


def test_file_lines_with_wrong_field_count_or_invalid_values_are_malformed(spark):
    cases = {
        line(): False,
        line(security_type='"stock, class ""B"""', trade_value='""'): False,
        line() + ",": True,
        line()[:-1]: True,
        line(valid_to="soon"): True,
    }
    lines = make_df(
        spark, [{"line_text": text} for text in ["", "  ", *cases]], TRADE_FILE_LINES
    )
    parsed = parsing.parse_file_lines(lines).collect()
    assert [row.malformed for row in parsed] == list(cases.values())
    assert (parsed[1].security_type, parsed[1].trade_value) == (
        'stock, class "B"',
        None,
    )


def test_json_amounts_preserve_decimal_precision(spark):
    value = '{"trade_value": 123456789012345.678905, "trade_volume": "0.00001", "price_per_unit": true}'
    (row,) = parsing.parse_json_messages(messages(spark, value)).collect()
    assert row.trade_value == Decimal("123456789012345.67891")
    assert (row.trade_volume, row.price_per_unit, row.corrupt) == (
        Decimal("0.00001"),
        None,
        False,
    )


def test_message_must_be_a_single_complete_json_object(spark):
    valid = '{"transaction_id": "a"}'
    corrupt = [
        None,
        "",
        "null",
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        valid[:-1],
        b"{\xff}",
    ]
    parsed = parsing.parse_json_messages(
        messages(spark, f" {valid}\n", '{"Transaction_ID": "a"}', *corrupt)
    )
    expected = [(False, "a"), (False, None)] + [(True, None)] * len(corrupt)
    assert collect_rows(parsed.select("corrupt", "transaction_id")) == expected


def test_parses_arbitrary_precision_json_numbers(spark):
    numbers = f'"trade_value": 12345678.{"1" * 35}, "trade_volume": -0.000004{"9" * 40}, "price_per_unit": 0.00000001'
    (row,) = parsing.parse_json_messages(
        messages(spark, f'{{"trade_type": "5\\" 6", {numbers}}}')
    ).collect()
    assert (row.trade_value, row.trade_volume, row.price_per_unit) == (
        Decimal("12345678.11111"),
        0,
        0,
    )
    assert row.trade_type == '5" 6'
