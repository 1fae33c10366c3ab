"""Returns, ROI, volatility and Sharpe ratios.

Except for :func:`compute_trade_roi`, these take daily closes (``security_id``, ``date``, ``closing_price``). A
security has one close per day regardless of trade count, so its window partition is always small. Returns
are simple returns between consecutive closes, regardless of date gaps, and no metric is annualised.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    sort_array,
    stddev_samp,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tradeloom.functions.amounts import safe_divide, relative_change
from tradeloom.functions.conditions import all_not_null
from tradeloom.functions.dates import utc_day
from tradeloom.functions.ids import surrogate_id
from tradeloom.operators.bitemporal import with_valid_period
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.order_statistics import compute_exact_median
from tradeloom.operators.quality import TRADE_SIDES

# Differences in returns below this tolerance are treated as floating-point noise.
_MIN_VOLATILITY = 1e-12


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``daily_return`` to each close. The return is null if the previous close is 0."""
    window = _security_date_window()
    return closes.withColumns(
        {
            "previous_date": lag("date").over(window),
            "daily_return": _price_return(window),
        }
    )


def compute_weekly_returns(closes: DataFrame) -> DataFrame:
    """Compute each week's last close (Monday to Sunday) and its return since the previous available week."""
    week_start = trunc("date", "week")
    return (
        closes.withColumn("next_week", lead(week_start).over(_security_date_window()))
        .filter(~week_start.eqNullSafe(col("next_week")))
        .select(
            "security_id",
            week_start.alias("week_start"),
            col("date").alias("close_date"),
            "closing_price",
            _price_return(_security_date_window()).alias("weekly_return"),
        )
    )


def compute_period_performance(
    closes: DataFrame, period: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROI, volatility and Sharpe ratio per security and ``week`` or ``month`` from that period's closes.

    ``closes_digest`` is a hash of the closes used to compute the metrics.
    """
    group_keys = ["security_id", *by, f"{period}_start"]
    start_price = min_by("closing_price", "date")
    end_price = max_by("closing_price", "date")
    serialized_closes = sort_array(
        collect_list(concat_ws("=", "date", "closing_price"))
    )
    return (
        closes.withColumn(f"{period}_start", trunc("date", period))
        .withColumn(
            "change", _price_return(Window.partitionBy(*group_keys).orderBy("date"))
        )
        .groupBy(*group_keys)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            start_price.alias("start_price"),
            end_price.alias("end_price"),
            relative_change(end_price, start_price).alias("roi"),
            stddev_samp("change").alias("volatility"),
            _sharpe_ratio(col("change"), 0.0).alias("sharpe_ratio"),
            sha2(array_join(serialized_closes, ","), 256).alias("closes_digest"),
        )
    )


def build_performance_records(closes: DataFrame) -> DataFrame:
    """Build monthly performance records with deterministic surrogate keys, each valid over its date range."""
    performance_id = surrogate_id("performance", "security_id", "month_start").alias(
        "performance_id"
    )
    monthly_performance = compute_period_performance(closes, "month").select(
        performance_id,
        "security_id",
        "start_date",
        "end_date",
        "roi",
        "volatility",
        "sharpe_ratio",
    )
    return with_valid_period(monthly_performance, "start_date", "end_date")


def compute_trade_roi(trades: DataFrame, period: str = "month") -> DataFrame:
    """Compute ROI per security and period from the buy and sell volume-weighted average prices (VWAP)."""
    trade_type = col("trade_type")

    def compute_vwap(side: str) -> Column:
        value, volume = (
            F.sum(when(trade_type == side, col(c)))
            for c in ("trade_value", "trade_volume")
        )
        return safe_divide(value, volume).alias(f"{side}_price")

    return (
        trades.filter(trade_type.isin(*TRADE_SIDES))
        .filter(
            all_not_null(
                "security_id", "transaction_date", "trade_volume", "trade_value"
            )
        )
        .groupBy(
            "security_id",
            trunc(utc_day("transaction_date"), period).alias(f"{period}_start"),
        )
        .agg(compute_vwap("buy"), compute_vwap("sell"))
        .withColumn("roi", relative_change(col("sell_price"), col("buy_price")))
    )


def compute_volatility_by_frequency(closes: DataFrame) -> DataFrame:
    """Compute the volatility of each security's daily and weekly returns over its full history."""

    def compute_volatility(returns: DataFrame, frequency: str) -> DataFrame:
        return returns.groupBy("security_id").agg(
            lit(frequency).alias("frequency"),
            count(f"{frequency}_return").alias("return_count"),
            stddev_samp(f"{frequency}_return").alias("volatility"),
        )

    return compute_volatility(compute_daily_returns(closes), "daily").union(
        compute_volatility(compute_weekly_returns(closes), "weekly")
    )


def compute_sharpe_ratios(closes: DataFrame, risk_free_rate: float) -> DataFrame:
    """Compute each security's Sharpe ratio from daily returns. ``risk_free_rate`` is per return period."""
    return (
        compute_daily_returns(closes)
        .groupBy("security_id")
        .agg(
            count("daily_return").alias("return_count"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            _sharpe_ratio(col("daily_return"), risk_free_rate).alias("sharpe_ratio"),
        )
    )


def rolling_roi(closes: DataFrame, window_size: int = 7) -> DataFrame:
    """Add the close from ``window_size`` rows earlier (``base_date``, ``base_price``) and the ROI since then."""
    window = _security_date_window()
    return closes.withColumns(
        {
            "base_date": lag("date", window_size).over(window),
            "base_price": lag("closing_price", window_size).over(window),
            "rolling_roi": _price_return(window, window_size),
        }
    )


def rolling_volatility(closes: DataFrame, window_size: int = 7) -> DataFrame:
    """Compute the sample standard deviation of the last ``window_size`` returns, or null if any is missing."""
    returns_window = _security_date_window().rowsBetween(1 - window_size, 0)
    return_count = count("daily_return").over(returns_window)
    return compute_daily_returns(closes).select(
        "security_id",
        "date",
        return_count.alias("return_count"),
        when(
            return_count == window_size,
            stddev_samp("daily_return").over(returns_window),
        ).alias("rolling_volatility"),
    )


def build_rolling_performance_records(
    closes: DataFrame, window_size: int = 7
) -> DataFrame:
    """Build an ROI and volatility record for each full window of ``window_size`` returns, valid over its date range.

    ``closes_digest`` is a hash of the closes in the window.
    """
    window = _security_date_window()
    returns_window = window.rowsBetween(1 - window_size, 0)
    closes_window = window.rowsBetween(-window_size, 0)
    volatility = when(
        count("daily_return").over(returns_window) == window_size,
        stddev_samp("daily_return").over(returns_window),
    )
    serialized_closes = collect_list(concat_ws("=", "date", "closing_price")).over(
        closes_window
    )
    rolling_metrics = compute_daily_returns(closes).select(
        "security_id",
        lag("date", window_size).over(window).alias("start_date"),
        col("date").alias("end_date"),
        _price_return(window, window_size).alias("roi"),
        volatility.alias("volatility"),
        sha2(array_join(serialized_closes, ","), 256).alias("closes_digest"),
    )
    return with_valid_period(
        rolling_metrics.filter(isnotnull("start_date")), "start_date", "end_date"
    )


def compute_cumulative_performance(closes: DataFrame) -> DataFrame:
    """Compute cumulative ROI and drawdown for every calendar day from a security's first close to its last.

    Closes at or below 0 are ignored. Days without a close are forward-filled and flagged as ``carried``.
    """
    window = _security_date_window()
    close = col("closing_price")
    observed_metrics = closes.filter(close > 0).withColumns(
        {
            "cumulative_roi": relative_change(close, first(close).over(window)),
            "drawdown": relative_change(close, F.max(close).over(window)),
            "idle_days": zeroifnull(datediff(lead("date").over(window), "date") - 1),
        }
    )
    return observed_metrics.withColumn(
        "offset", explode(sequence(lit(0), "idle_days"))
    ).select(
        "security_id",
        date_add("date", "offset").alias("date"),
        "closing_price",
        (col("offset") > 0).alias("carried"),
        "cumulative_roi",
        "drawdown",
    )


def sector_returns(closes: DataFrame, securities: DataFrame) -> DataFrame:
    """Return each security's sector and ROI for months with at least two closes and a positive first close."""
    monthly_performance = compute_period_performance(closes, "month").filter(
        (col("end_date") > col("start_date")) & (col("start_price") > 0)
    )
    return lookup_join(monthly_performance, securities, ["security_id"]).select(
        "month_start", "sector", "security_id", "roi"
    )


def compare_sectors(returns: DataFrame) -> DataFrame:
    """Compute the mean, exact median and best ROI per month and sector from :func:`sector_returns`.

    The input is read several times, so consider materializing it first.
    """
    group_keys = ["month_start", "sector"]
    best_roi_by_sector = returns.groupBy(*group_keys).agg(
        F.max("roi").alias("best_roi")
    )
    is_best = col("best_roi") - col("roi") <= _MIN_VOLATILITY
    sector_metrics = (
        lookup_join(returns, best_roi_by_sector, group_keys)
        .groupBy(*group_keys, "best_roi")
        .agg(
            count("*").alias("security_count"),
            avg("roi").alias("mean_roi"),
            F.min(when(is_best, col("security_id"))).alias("best_security_id"),
        )
    )
    return lookup_join(
        sector_metrics, compute_exact_median(returns, group_keys, "roi"), group_keys
    ).select(
        *group_keys,
        "security_count",
        "mean_roi",
        col("median").alias("median_roi"),
        "best_roi",
        "best_security_id",
    )


def _security_date_window() -> WindowSpec:
    return Window.partitionBy("security_id").orderBy("date")


def _price_return(window: WindowSpec, offset: int = 1) -> Column:
    return relative_change(
        col("closing_price"), lag("closing_price", offset).over(window)
    )


def _sharpe_ratio(returns: Column, risk_free_rate: float) -> Column:
    volatility = stddev_samp(returns)
    return when(
        volatility >= _MIN_VOLATILITY,
        try_divide(avg(returns) - risk_free_rate, volatility),
    )
