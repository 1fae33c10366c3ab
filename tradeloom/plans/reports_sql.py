"""DuckDB SQL reference queries for the ``reports`` plans. Queries for approximate plans return exact values."""

from tradeloom.plans.common_sql import CURRENT_TRADES_CTE, day, start_of_day

TRADED_TOTALS = """sum(trade_volume)::DECIMAL(30,5) AS total_trade_volume,
       sum(trade_value)::DECIMAL(30,5) AS total_trade_value"""

MARKET_DAY_SUMMARY = f"""
WITH {CURRENT_TRADES_CTE}
SELECT market_date, security_type, count(*) AS trade_count,
       count(*) FILTER (market_date <> date) AS shifted_count, {TRADED_TOTALS}
FROM (SELECT *, (transaction_date AT TIME ZONE 'America/New_York')::DATE AS market_date FROM current_trades)
WHERE date IS NOT NULL GROUP BY ALL
"""

SECTOR_REGION_ROLLUP = f"""
WITH {CURRENT_TRADES_CTE}
SELECT month_start,
       CASE grouping(region_name, sector)
           WHEN 0 THEN 'region_sector' WHEN 1 THEN 'region' WHEN 2 THEN 'sector' ELSE 'total' END AS level,
       region_name, sector, count(*) AS trade_count, count(DISTINCT security_id) AS security_count,
       {TRADED_TOTALS}
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM current_trades WHERE date IS NOT NULL)
LEFT JOIN securities USING (security_id)
GROUP BY month_start, CUBE (region_name, sector)
"""

TOP_TRADED_SECURITIES = f"""
WITH {CURRENT_TRADES_CTE},
totals AS (
    SELECT date_trunc('week', date)::DATE AS week_start, region_name, security_id,
           sum(trade_value)::DECIMAL(30,5) AS total_trade_value
    FROM current_trades WHERE security_id IS NOT NULL AND date IS NOT NULL AND trade_value IS NOT NULL
    GROUP BY ALL)
SELECT week_start, region_name,
       (row_number() OVER (market ORDER BY total_trade_value DESC, security_id))::INT AS place,
       security_id, security_name, total_trade_value,
       total_trade_value::DOUBLE / nullif(sum(total_trade_value) OVER market, 0)::DOUBLE AS value_share
FROM totals LEFT JOIN securities USING (security_id)
WINDOW market AS (PARTITION BY week_start, region_name)
QUALIFY place <= 10
"""

VALID_EXPOSURE_BY_DAY = f"""
WITH {CURRENT_TRADES_CTE},
calendar AS (
    SELECT unnest(generate_series(
        {day("min(valid_from)")}, {day("max(valid_from)")} + 1, INTERVAL 1 DAY))::DATE AS day
    FROM current_trades)
SELECT day AS date, security_type, region_name, count(*) AS trade_count,
       sum(trade_value)::DECIMAL(30,5) AS total_trade_value
FROM calendar JOIN current_trades
  ON valid_from <= {start_of_day("day")} AND coalesce(valid_to, 'infinity') > {start_of_day("day")}
GROUP BY 1, 2, 3
"""

SORTED_VOLUMES = f"""
WITH {CURRENT_TRADES_CTE}
SELECT security_id, count(*) AS trade_count, list(trade_volume ORDER BY trade_volume) AS sorted_values
FROM current_trades WHERE security_id IS NOT NULL AND trade_volume IS NOT NULL GROUP BY ALL
"""

EXACT_ACTIVE_SECURITIES = f"""
WITH {CURRENT_TRADES_CTE}
SELECT DISTINCT date, region_name, count(*) OVER same_day AS trade_count,
       count(DISTINCT security_id) OVER same_day AS day_securities,
       count(DISTINCT security_id) OVER last_week AS week_securities
FROM current_trades WHERE security_id IS NOT NULL AND date IS NOT NULL
WINDOW same_day AS (PARTITION BY region_name, date),
       last_week AS (PARTITION BY region_name ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
"""

SORTED_RECORDING_DELAYS = f"""
WITH firsts AS (
    SELECT {day("transaction_date")} AS date,
           (epoch_us(transaction_from) - epoch_us(transaction_date)) / 1e6 AS delay
    FROM trades WHERE transaction_id IS NOT NULL AND delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_from, transaction_date) = 1)
SELECT date, count(*) AS trade_count, count(*) FILTER (delay > 86400) AS over_one_day, max(delay) AS max_delay,
       list(delay ORDER BY delay) AS sorted_values
FROM firsts GROUP BY ALL
"""
