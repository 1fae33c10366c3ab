"""Parse raw messages and file lines into trades. Every step is a projection and also supports streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tradeloom.functions.conditions import is_true
from tradeloom.functions.csv_fields import minimal_quoting, split_csv
from tradeloom.functions.text import is_blank, parse_amount, parse_time, utf8_text
from tradeloom.schemas import AMOUNT, TIMESTAMP, TRADE_COLUMNS, TRADES

_PARSERS = {AMOUNT: parse_amount, TIMESTAMP: parse_time}
_TYPED_COLUMNS = {
    field.name: _PARSERS[field.dataType]
    for field in TRADES
    if field.dataType in _PARSERS
}
_AMOUNT_COLUMNS = [field.name for field in TRADES if field.dataType == AMOUNT]
_JSON_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*+)'


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary key and value of each message as UTF-8 strings."""
    return messages.withColumns(
        {name: utf8_text(col(name)) for name in ("msg_key", "msg_value")}
    )


def split_messages(messages: DataFrame) -> DataFrame:
    """Decode trade messages and add the 13 trade columns as strings.

    The trading system does not quote fields, so every comma is a delimiter. Empty and missing fields become
    null, and extra fields are ignored.
    """
    fields = split("msg_value", ",", len(TRADE_COLUMNS) + 1)
    return _with_trade_columns(
        _with_column_evaluated_once(decode_messages(messages), "fields", fields)
    ).drop("fields")


def cast_trade_columns(df: DataFrame) -> DataFrame:
    """Cast the timestamp and amount columns from strings to their schema types. Invalid values become null."""
    return df.withColumns(
        {name: parse(col(name)) for name, parse in _TYPED_COLUMNS.items()}
    )


def drop_missing_ids(trades: DataFrame) -> DataFrame:
    """Drop trades whose ID is null, empty or only spaces."""
    return trades.filter(~is_blank(col("transaction_id")))


def parse_trade_messages(messages: DataFrame) -> DataFrame:
    """Parse each message that has a trade ID into typed trade columns, keeping the message columns."""
    return cast_trade_columns(drop_missing_ids(split_messages(messages)))


def split_file_lines(lines: DataFrame) -> DataFrame:
    """Add each CSV line's ``fields`` array and the 13 trade columns as nullable strings. Blank lines are skipped."""
    line = col("line_text")
    return _with_trade_columns(
        _with_column_evaluated_once(
            lines.filter(~is_blank(line)), "fields", split_csv(line)
        )
    )


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with typed trade columns and a ``malformed`` flag. Blank lines are skipped.

    A line is malformed if it does not have exactly 13 fields or contains an invalid timestamp or amount.
    """
    raw_trades = split_file_lines(lines)
    is_malformed = size("fields") != len(TRADE_COLUMNS)
    for name in _TYPED_COLUMNS:
        is_malformed |= isnull(name) & _extract_field(name).isNotNull()
    return (
        cast_trade_columns(raw_trades)
        .withColumn("malformed", is_malformed)
        .drop("line_text", "fields")
    )


def parse_json_messages(messages: DataFrame) -> DataFrame:
    """Parse JSON messages, adding the typed trade columns and a ``corrupt`` flag.

    A payload is corrupt unless it is exactly one well-formed JSON object in UTF-8. It is parsed as a variant,
    because ``from_json`` converts numbers through doubles and would lose precision on large amounts.
    """
    payload = try_validate_utf8(col("msg_value").cast("string"))
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the payload as
    # [payload, sentinel] and check that the sentinel is parsed as the second element.
    sentinel = xxhash64("msg_value")
    wrapped_json = try_parse_json(
        concat(lit("["), payload, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_well_formed = payload.rlike(r"\A\s*+\{") & (
        try_variant_get("document", "$[1]", "bigint") == sentinel
    )
    fields = {
        name: when(
            ~col("corrupt"), try_variant_get("document", f"$[0].{name}", "string")
        )
        for name in TRADE_COLUMNS
    }
    # Even a variant stores numbers over 38 digits as doubles. Reparse those as quoted strings to keep precision.
    quoted_json = try_parse_json(
        regexp_replace(payload, _JSON_STRING_OR_NUMBER, '"$1$2"')
    )
    for name in _AMOUNT_COLUMNS:
        is_double = (
            schema_of_variant(try_variant_get("document", f"$[0].{name}", "variant"))
            == "DOUBLE"
        )
        needs_reparse = fields[name].isNotNull() & (
            is_double | fields[name].contains("E")
        )
        fields[name] = when(
            needs_reparse, try_variant_get(quoted_json, f"$.{name}", "string")
        ).otherwise(fields[name])
    parsed_messages = _with_column_evaluated_once(
        messages, "document", wrapped_json
    ).withColumn("corrupt", ~is_true(is_well_formed))
    return cast_trade_columns(parsed_messages.withColumns(fields)).drop("document")


def encode_file_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a message that has a null key and the comma-separated fields as its value.

    Quotes are kept only around fields that contain a comma or a quote, which preserves each record's meaning.
    """
    message_columns = {
        "msg_key": lit(None).cast("binary"),
        "msg_value": minimal_quoting(col("line_text")).cast("binary"),
    }
    return lines.withColumns(message_columns).drop("line_text")


def _extract_field(name: str) -> Column:
    value = get("fields", TRADE_COLUMNS.index(name))
    return when(value != "", value)


def _with_trade_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: _extract_field(name) for name in TRADE_COLUMNS})


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # The optimizer inlines a regular column's expression into every downstream filter that uses it, which
    # would parse each message several times. It cannot inline through a generator such as explode.
    return df.withColumn(name, explode(array(value)))
