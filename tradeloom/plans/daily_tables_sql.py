"""DuckDB reference queries for the ``daily_tables`` plans, excluding generated IDs and descriptions."""

from tradeloom.plans.anomalies_sql import FINDINGS_CTES
from tradeloom.plans.common_sql import (
    CLOSES_CTES,
    CURRENT_TRADES_CTE,
    cast_to_stored_precision,
    change,
    build_closes_query,
    day,
    known_at,
    start_of_day,
    build_volumes_query,
)
from tradeloom.plans.performance_sql import build_period_performance_sql

_END_OF_DAY = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
_SYSTEM_PERIOD = (
    f"{_END_OF_DAY} AS transaction_from, NULL::TIMESTAMPTZ AS transaction_to"
)

TRANSACTION_SUMMARY = f"""
WITH {CURRENT_TRADES_CTE}
SELECT date AS transaction_date, security_type, region_name,
       try_cast(sum(trade_volume) AS DECIMAL(20,5)) AS total_trade_volume,
       try_cast(sum(trade_value) AS DECIMAL(20,5)) AS total_trade_value
FROM current_trades WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

COUNTED_PRICE_BARS = f"""
WITH {CURRENT_TRADES_CTE},
days AS (
    SELECT security_id, date,
           list(price_per_unit ORDER BY transaction_date, transaction_id NULLS FIRST, price_per_unit) AS prices
    FROM current_trades WHERE security_id IS NOT NULL AND date IS NOT NULL AND price_per_unit IS NOT NULL
    GROUP BY ALL)
SELECT security_id, date, prices[-1] AS closing_price, prices[1] AS open_price,
       list_max(prices) AS high_price, list_min(prices) AS low_price, len(prices) AS trade_count
FROM days
"""

HISTORICAL_PRICES = f"SELECT * EXCLUDE (trade_count) FROM ({COUNTED_PRICE_BARS})"

TRANSACTION_METRICS = f"""
WITH {CURRENT_TRADES_CTE} SELECT * RENAME (observed AS average_trade_volume) FROM ({build_volumes_query("current_trades")})
"""

PERFORMANCE_FIGURES = f"""
WITH {CLOSES_CTES}
SELECT security_id, start_date, end_date, roi, volatility, sharpe_ratio,
       {start_of_day("start_date")} AS valid_from, {start_of_day("end_date + 1")} AS valid_to, {_SYSTEM_PERIOD}
FROM ({build_period_performance_sql("closes", "month")})
"""

ANOMALY_FIGURES = f"""
WITH {FINDINGS_CTES}
SELECT *, {start_of_day("date")} AS valid_from, {start_of_day("date + 1")} AS valid_to, {_SYSTEM_PERIOD} FROM findings
"""

END_OF_DAY_REFRESH = f"""
WITH known AS (
    SELECT *, {day("transaction_date")} AS date FROM trades LEFT JOIN regions USING (region_id)
    WHERE {known_at(_END_OF_DAY)} AND transaction_date IS NOT NULL),
stored AS (
    SELECT 'transaction_summary' AS table_name, date, try_cast(sum(trade_value) AS DECIMAL(20,5)) AS figure
    FROM known GROUP BY date, security_type, region_name
    UNION ALL SELECT 'historical_prices', date, closing_price FROM ({build_closes_query("known")})
    UNION ALL SELECT 'transaction_metrics', date, max_trade_volume FROM ({build_volumes_query("known")}))
SELECT table_name, date, count(*) AS row_count, sum(figure)::DECIMAL(30,5) AS control_total
FROM stored GROUP BY ALL
"""

_NIGHTLY_RUN_TIMES = f"[{_END_OF_DAY} - INTERVAL 48 HOURS, {_END_OF_DAY} - INTERVAL 24 HOURS, {_END_OF_DAY}]"

STORE_ROLLING_PERFORMANCE = f"""
WITH seen AS (
    SELECT *, {day("transaction_date")} AS date FROM (SELECT *, unnest([1, 2, 3]) AS run FROM trades)
    WHERE {known_at(f"{_NIGHTLY_RUN_TIMES}[run]")}),
windows AS (
    SELECT security_id, run, list(date) OVER w AS days, list(closing_price) OVER w AS prices
    FROM ({build_closes_query("seen", "run")}) WINDOW w AS (PARTITION BY security_id, run ORDER BY date ROWS 7 PRECEDING)),
streaks AS (
    SELECT *, run - row_number() OVER (PARTITION BY security_id, days, prices ORDER BY run) AS streak,
           [{change("prices[i + 1]", "prices[i]")} FOR i IN range(1, 8)] AS steps
    FROM windows WHERE len(days) = 8)
SELECT security_id, days[1] AS start_date, days[8] AS end_date, {cast_to_stored_precision(change("prices[8]", "prices[1]"))} AS roi,
       {cast_to_stored_precision("if(list_count(steps) = 7, list_stddev_samp(steps), NULL)")} AS volatility,
       {start_of_day("days[1]")} AS valid_from, {start_of_day("days[8] + 1")} AS valid_to,
       {_NIGHTLY_RUN_TIMES}[min(run)] AS transaction_from, {_NIGHTLY_RUN_TIMES}[max(run) + 1] AS transaction_to
FROM streaks GROUP BY security_id, days, prices, steps, streak
"""
