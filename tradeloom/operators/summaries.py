"""Trade aggregations by time, security type, region and sector.

These functions accept any snapshot of the trades, such as one from ``bitemporal.current`` or ``known_as_of``.
Trades are always pre-aggregated by ID before joining a dimension, which keeps joins small and avoids skew.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    trunc,
    when,
    zeroifnull,
)

from tradeloom.functions.amounts import exact_sum, safe_divide
from tradeloom.functions.conditions import all_not_null
from tradeloom.functions.dates import (
    first_day_from,
    interval_start,
    to_market_date,
    utc_day,
)
from tradeloom.operators.bitemporal import is_known_at
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import AMOUNT, LONG, TOTAL

# Maps each total column to the trade column it sums.
_TOTAL_COLUMNS = {
    "total_trade_volume": "trade_volume",
    "total_trade_value": "trade_value",
}

# Ordered by grouping ID.
_ROLLUP_LEVELS = {
    "region_sector": ["region_name", "sector"],
    "region": ["region_name"],
    "sector": ["sector"],
    "total": [],
}


def transaction_summary(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Sum volume and value per UTC day, security type and region name. Totals that overflow are null."""
    dated_trades = _drop_null_dates(trades).withColumn(
        "transaction_date", utc_day("transaction_date")
    )
    totals = _sum_by_region_name(
        dated_trades, regions, ["transaction_date", "security_type"], **_TOTAL_COLUMNS
    )
    return totals.withColumns(
        {name: col(name).try_cast(AMOUNT) for name in _TOTAL_COLUMNS}
    )


def summarize_by_interval(
    trades: DataFrame, regions: DataFrame, interval: timedelta
) -> DataFrame:
    """Aggregate trade count, volume and value per interval, security type and region name."""
    windowed_trades = _drop_null_dates(trades).withColumn(
        "window_start", interval_start("transaction_date", interval)
    )
    return _sum_by_region_name(
        windowed_trades,
        regions,
        ["window_start", "security_type"],
        trade_count=lit(1),
        **_TOTAL_COLUMNS,
    )


def merge_interval_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial results from :func:`summarize_by_interval` into a single summary."""
    return summaries.groupBy("window_start", "security_type", "region_name").agg(
        F.sum("trade_count").alias("trade_count"), *_sum_partial_totals()
    )


def summarize_by_market_day(trades: DataFrame, timezone: str) -> DataFrame:
    """Aggregate by security type and local market date. ``shifted_count`` counts trades whose UTC date differs."""
    market_date = to_market_date("transaction_date", timezone)
    return (
        _drop_null_dates(trades)
        .groupBy(market_date.alias("market_date"), "security_type")
        .agg(
            count("*").alias("trade_count"),
            count_if(market_date != utc_day("transaction_date")).alias("shifted_count"),
            *_sum_trade_amounts(),
        )
    )


def roll_up_by_sector_and_region(
    trades: DataFrame, securities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute monthly totals by region name and sector, with subtotals for each and a grand total.

    ``level`` distinguishes subtotal rows from groups whose region name or sector is actually null.
    """
    month_start = trunc(utc_day("transaction_date"), "month").alias("month_start")
    totals_by_id = (
        _drop_null_dates(trades)
        .groupBy(month_start, "security_id", "region_id")
        .agg(count("*").alias("trade_count"), *_sum_trade_amounts())
    )
    grouping_sets = [["month_start", *columns] for columns in _ROLLUP_LEVELS.values()]
    return (
        lookup_join(
            lookup_join(totals_by_id, regions, ["region_id"]),
            securities,
            ["security_id"],
        )
        .groupingSets(grouping_sets, "month_start", "region_name", "sector")
        .agg(
            get(lit(list(_ROLLUP_LEVELS)), grouping_id().cast("int")).alias("level"),
            F.sum("trade_count").alias("trade_count"),
            count_distinct("security_id").alias("security_count"),
            *_sum_partial_totals(),
        )
        .select(
            "month_start",
            "level",
            "region_name",
            "sector",
            "trade_count",
            "security_count",
            *_TOTAL_COLUMNS,
        )
    )


def get_top_traded_securities(
    trades: DataFrame, securities: DataFrame, regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top securities by traded value per week and region name, with their share of the group total.

    Spark pushes the limit on ``place`` down to each task before the shuffle, so ranking a region does not
    move all its securities into one partition.
    """
    group_cols = ["week_start", "region_name"]
    weekly_trades = trades.filter(
        all_not_null("security_id", "transaction_date", "trade_value")
    ).withColumn("week_start", trunc(utc_day("transaction_date"), "week"))
    totals = _sum_by_region_name(
        weekly_trades,
        regions,
        ["week_start", "security_id"],
        total_trade_value=col("trade_value"),
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_trade_value"), "security_id"
    )
    top_securities = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    market_totals = totals.groupBy(*group_cols).agg(
        F.sum("total_trade_value").alias("market_value")
    )
    return lookup_join(
        lookup_join(top_securities, market_totals, group_cols),
        securities,
        ["security_id"],
    ).select(
        *group_cols,
        "place",
        "security_id",
        "security_name",
        "total_trade_value",
        safe_divide(col("total_trade_value"), col("market_value")).alias("value_share"),
    )


def compute_daily_exposure(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the count and value of trades valid at each midnight, by security type and region name.

    The date range ends the day after the latest ``valid_from``. Instead of exploding each trade into one row
    per valid day, this emits a positive delta at its first midnight and a negative delta after its last.
    The exposure is the running sum of the daily deltas.
    """
    validity_periods = trades.withColumns(
        {"opens": first_day_from("valid_from"), "closes": first_day_from("valid_to")}
    ).filter(
        isnotnull("valid_from") & (isnull("valid_to") | (col("closes") > col("opens")))
    )
    events = validity_periods.select(
        "security_type",
        "region_id",
        "trade_value",
        stack(lit(2), "opens", lit(1), "closes", lit(-1)).alias("date", "sign"),
    ).filter(isnotnull("date"))
    sign, value = col("sign"), col("trade_value")
    delta_cols = {
        "trade_count": sign,
        "valued_count": when(value.isNotNull(), sign),
        "total_trade_value": when(sign > 0, value).otherwise(-value),
    }
    daily_deltas = _sum_by_region_name(
        events, regions, ["date", "security_type"], **delta_cols
    )

    series_window = Window.partitionBy("security_type", "region_name").orderBy("date")
    end_date = trades.select(date_add(utc_day(F.max("valid_from")), 1)).scalar()
    running_totals = (
        daily_deltas.withColumns(
            {name: F.sum(name).over(series_window) for name in delta_cols}
        )
        .withColumn("holds_until", date_sub(lead("date").over(series_window), 1))
        .withColumn("more_days", datediff(least("holds_until", end_date), "date"))
        .filter((col("trade_count") > 0) & (col("more_days") >= 0))
    )
    return running_totals.withColumn(
        "offset", explode(sequence(lit(0), "more_days"))
    ).select(
        date_add("date", "offset").alias("date"),
        "security_type",
        "region_name",
        "trade_count",
        when(col("valued_count") > 0, col("total_trade_value"))
        .try_cast(TOTAL)
        .alias("total_trade_value"),
    )


def find_restated_totals(
    history: DataFrame, regions: DataFrame, reported_at: datetime, restated_at: datetime
) -> DataFrame:
    """Return the daily totals as of ``reported_at`` that late trades, corrections or deletions later changed."""
    in_reported = is_known_at(reported_at)
    in_restated = is_known_at(restated_at)
    value = zeroifnull("trade_value")
    versions = history.filter(
        (col("transaction_date") < reported_at) & (in_reported | in_restated)
    )
    totals = _sum_by_region_name(
        versions.withColumn("date", utc_day("transaction_date")),
        regions,
        ["date", "security_type"],
        reported_count=in_reported.cast("int"),
        restated_count=in_restated.cast("int"),
        reported_value=when(in_reported, value).otherwise(0),
        restated_value=when(in_restated, value).otherwise(0),
    )
    value_change = (col("restated_value") - col("reported_value")).try_cast(TOTAL)
    is_changed = (col("reported_count") != col("restated_count")) | (value_change != 0)
    return totals.filter(is_changed).withColumn("value_change", value_change)


def _drop_null_dates(trades: DataFrame) -> DataFrame:
    return trades.filter(isnotnull("transaction_date"))


def _sum_trade_amounts() -> list[Column]:
    return [
        exact_sum(amount_col).alias(total_col)
        for total_col, amount_col in _TOTAL_COLUMNS.items()
    ]


def _sum_partial_totals() -> list[Column]:
    return [exact_sum(total_col).alias(total_col) for total_col in _TOTAL_COLUMNS]


def _sum_by_region_name(
    df: DataFrame, regions: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Sum each measure by ``keys`` and region name, treating integers as counts and amounts as exact totals."""
    totals_by_id = df.groupBy(*keys, "region_id").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    count_cols = {
        name for name in measures if totals_by_id.schema[name].dataType == LONG
    }
    agg_exprs = [
        (F.sum(name) if name in count_cols else exact_sum(name)).alias(name)
        for name in measures
    ]
    return (
        lookup_join(totals_by_id, regions, ["region_id"])
        .groupBy(*keys, "region_name")
        .agg(*agg_exprs)
    )
