"""Deduplicate trades within a table and across feeds."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from tradeloom.functions.rows import get_struct_fields, min_row
from tradeloom.operators.parsing import drop_missing_ids
from tradeloom.schemas import TRADE_COLUMNS

VERSION_KEY = ("transaction_id", "transaction_from")
VERSION_VALUE_COLUMNS = tuple(name for name in TRADE_COLUMNS if name not in VERSION_KEY)
MESSAGE_POSITION = ("partition_id", "msg_offset")


@dataclass(frozen=True)
class Feed:
    """Typed trades from one source, and the columns that identify each row's position in that source."""

    name: str
    trades: DataFrame
    position: Sequence[str]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` with nulls last. Other columns break ties, left to right."""
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    first_rows = df.groupBy(*keys).agg(min_row(sort_columns).alias("first"))
    return first_rows.select(*keys, *get_struct_fields("first", sort_columns)).select(
        *df.columns
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the earliest recorded row per trade ID, with the ID's ``row_count`` before deduplication."""
    sort_columns = ["transaction_from", *VERSION_VALUE_COLUMNS]
    return (
        drop_missing_ids(trades)
        .groupBy("transaction_id")
        .agg(min_row(sort_columns).alias("first"), count("*").alias("row_count"))
        .select(
            "transaction_id",
            *get_struct_fields("first", TRADE_COLUMNS[1:]),
            "row_count",
        )
    )


def merge_feeds(feeds: Sequence[Feed]) -> DataFrame:
    """Merge feeds, listed in order of precedence, into one row per trade version.

    All values come from the version's earliest position in the first feed that contains it. ``source`` names
    that feed and ``source_count`` is the number of feeds containing the version.
    """
    ranked_feeds = [
        drop_missing_ids(feed.trades).select(
            *TRADE_COLUMNS,
            lit(feed.name).alias("source"),
            lit(rank).alias("rank"),
            struct(*feed.position).alias(f"position_{rank}"),
        )
        for rank, feed in enumerate(feeds)
    ]
    precedence = struct("rank", *(f"position_{rank}" for rank in range(len(feeds))))
    value_columns = [*VERSION_VALUE_COLUMNS, "source"]
    source_count = sum(
        F.max((col("rank") == rank).cast("int")) for rank in range(len(feeds))
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            ranked_feeds,
        )
        .groupBy(*VERSION_KEY)
        .agg(
            min_by(struct(*value_columns), precedence).alias("chosen"),
            source_count.alias("source_count"),
        )
        .select(*VERSION_KEY, "chosen.*", "source_count")
        .select(*TRADE_COLUMNS, "source", "source_count")
    )
