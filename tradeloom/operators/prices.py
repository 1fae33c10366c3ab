"""Daily OHLC price bars and closing prices.

Trades within a day are ordered by timestamp, then ID (nulls first), then price. Open and close are computed
as the min and max trade in that order. Using an aggregation scales to any number of trades per security.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from tradeloom.functions.amounts import relative_change
from tradeloom.functions.conditions import all_not_null
from tradeloom.functions.dates import utc_day
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import AMOUNT, HISTORICAL_PRICES, LONG, STRING, TIMESTAMP, schema
from tradeloom.scratch import materialize

BAR_KEY = ("security_id", "date")

_TRADE_ORDER_SCHEMA = schema(
    transaction_date=TIMESTAMP, transaction_id=STRING, price_per_unit=AMOUNT
)
MERGEABLE_BARS_SCHEMA = schema(
    *HISTORICAL_PRICES,
    trade_count=LONG,
    first_trade=_TRADE_ORDER_SCHEMA,
    last_trade=_TRADE_ORDER_SCHEMA
)


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null security, timestamp and price, and add their UTC ``date``."""
    priced_trades = trades.filter(
        all_not_null("security_id", "transaction_date", "price_per_unit")
    )
    return priced_trades.withColumn("date", utc_day("transaction_date"))


def build_single_trade_bars(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one bar per priced trade, as input to :func:`merge_bars`."""
    sort_key = struct(*_TRADE_ORDER_SCHEMA.names)
    price_cols = {
        name: col("price_per_unit")
        for name in HISTORICAL_PRICES.names
        if name not in BAR_KEY
    }
    bars = filter_priced_trades(trades).withColumns(
        {
            **price_cols,
            "trade_count": lit(1).cast(LONG),
            "first_trade": sort_key,
            "last_trade": sort_key,
        }
    )
    return bars.select(*by, *MERGEABLE_BARS_SCHEMA.names)


def merge_bars(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge bars for the same security and day. The result is independent of merge order."""
    first_trade = F.min("first_trade")
    last_trade = F.max("last_trade")
    return bars.groupBy(*BAR_KEY, *by).agg(
        last_trade["price_per_unit"].alias("closing_price"),
        first_trade["price_per_unit"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("trade_count").alias("trade_count"),
        first_trade.alias("first_trade"),
        last_trade.alias("last_trade"),
    )


def price_bars(trades: DataFrame) -> DataFrame:
    """Compute open, high, low and close per security and UTC day. Days without trades have no bar."""
    return merge_bars(build_single_trade_bars(trades)).select(*HISTORICAL_PRICES.names)


def compute_daily_closes(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the closing price per security, UTC day and any additional ``by`` columns."""
    return merge_bars(build_single_trade_bars(trades, by), by).select(
        *by, *BAR_KEY, "closing_price"
    )


def detect_off_market_trades(
    trades: DataFrame, threshold: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return trades whose relative deviation from the security's previous daily close is at least ``threshold``.

    The daily bars identify which days contain such a trade, so only those days are joined back to the trades.
    """
    reference_price = col("reference_price")

    def is_off_market(price_col: str) -> Column:
        return F.abs(col(price_col) - reference_price) >= reference_price * threshold

    security_window = Window.partitionBy("security_id").orderBy("date")
    off_market_days = (
        price_bars(trades)
        .withColumn("reference_date", lag("date").over(security_window))
        .withColumn("reference_price", lag("closing_price").over(security_window))
        .filter(
            (reference_price > 0)
            & (is_off_market("high_price") | is_off_market("low_price"))
        )
        .select(*BAR_KEY, "reference_date", "reference_price")
    )
    return (
        lookup_join(
            filter_priced_trades(trades),
            materialize(off_market_days, "off-market-days"),
            BAR_KEY,
            "inner",
        )
        .filter(is_off_market("price_per_unit"))
        .select(
            "transaction_id",
            "security_id",
            "transaction_date",
            "price_per_unit",
            "reference_date",
            "reference_price",
            relative_change(col("price_per_unit"), reference_price).alias("deviation"),
        )
    )
