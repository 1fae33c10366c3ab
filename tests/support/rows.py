"""Factories for small test datasets."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tradeloom.schemas import MESSAGES, STRING, TRADE_COLUMNS, TRADES
from tradeloom.sources.topics import TRADE_TOPIC

START = datetime(2025, 1, 6, tzinfo=UTC)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday 2025-01-06, midnight UTC."""
    return START + timedelta(days=days, **timedelta_kwargs)


def day_at(days: int) -> date:
    """Return the date at the given offset from Monday 2025-01-06."""
    return at(days).date()


def make_trade_id(number: int) -> str:
    """Build a valid, deterministic trade UUID from an integer."""
    return str(uuid.UUID(int=0xABC << 100 | number))


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null, and decimal columns accept any numeric type."""
    decimal_columns = {
        column.name for column in schema if isinstance(column.dataType, DecimalType)
    }

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = TRADES
) -> DataFrame:
    """Build a DataFrame from dicts using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_parquet_file(
    directory: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Write the rows to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), directory / f"{uuid.uuid4().hex}.parquet"
    )


def make_trade(**overrides) -> dict:
    """Build a valid, current trade record and apply ``overrides``."""
    transaction_date = overrides.get("transaction_date") or START
    defaults = {
        "transaction_id": make_trade_id(0),
        "transaction_date": transaction_date,
        "security_id": "s1",
        "region_id": "r1",
        "trade_volume": 10,
        "trade_value": 20,
        "security_type": "stock",
        "trade_type": "buy",
        "price_per_unit": 2,
        "valid_from": transaction_date,
        "transaction_from": transaction_date,
    }
    return defaults | overrides


def format_source_value(value) -> str:
    """Serialize a value in the source trading system's format."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(" ")
    return "" if value is None else str(value)


def line(**overrides) -> str:
    """Build a CSV line from a :func:`make_trade` record."""
    return ",".join(
        format_source_value(make_trade(**overrides).get(name)) for name in TRADE_COLUMNS
    )


def message(offset: int, value: str | bytes | None, **overrides) -> dict:
    """Build a trade topic message, timestamped ``offset`` seconds after ``START`` by default."""
    defaults = {
        "topic": TRADE_TOPIC,
        "partition_id": 0,
        "msg_offset": offset,
        "msg_timestamp": overrides.get("msg_timestamp") or at(seconds=offset),
        "msg_timestamp_type": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }
    return defaults | overrides


def messages(spark: SparkSession, *values: str | bytes | None) -> DataFrame:
    """Build a DataFrame with one :func:`message` per value, at consecutive offsets."""
    return make_df(
        spark, [message(offset, value) for offset, value in enumerate(values)], MESSAGES
    )


def change(
    change_id: int, change_type: str, recorded_at: datetime, **overrides
) -> dict:
    """Build a change log entry, using :func:`make_trade` for the new version of the trade."""
    return make_trade(**overrides) | {
        "change_id": change_id,
        "change_type": change_type,
        "recorded_at": recorded_at,
    }


def make_daily_trades(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Build a DataFrame with one trade per day, setting ``column`` to each value in turn."""
    return make_df(
        spark,
        [
            make_trade(transaction_date=at(day), **{column: value})
            for day, value in enumerate(values)
        ],
    )


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence,
    data_type=STRING,
) -> list:
    """Apply a column expression to each value and return the results."""
    df = make_df(
        spark,
        [{"value": value} for value in values],
        StructType().add("value", data_type),
    )
    return df.select(expression(df["value"])).toArrow().column(0).to_pylist()
