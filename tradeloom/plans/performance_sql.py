"""DuckDB SQL reference queries for the ``performance`` plans."""

from tradeloom.plans.common_sql import CLOSES_CTES, CURRENT_TRADES_CTE, change


def build_period_performance_sql(
    closes_table: str, period: str, *group_cols: str
) -> str:
    """Build a query that computes performance metrics per security and week or month."""
    group_key = ", ".join(["security_id", f"{period}_start", *group_cols])
    return f"""
    SELECT {group_key}, min(date) AS start_date, max(date) AS end_date, count(*) AS close_count,
           arg_min(closing_price, date) AS start_price, arg_max(closing_price, date) AS end_price,
           {change("end_price", "start_price")} AS roi, stddev_samp(step) AS volatility,
           CASE WHEN volatility >= 1e-12 THEN avg(step) / volatility END AS sharpe_ratio,
           list((date, closing_price) ORDER BY date) AS all_closes
    FROM (
        SELECT *, {change("closing_price", "lag(closing_price) OVER w")} AS step
        FROM (SELECT *, date_trunc('{period}', date)::DATE AS {period}_start FROM {closes_table})
        WINDOW w AS (PARTITION BY {group_key} ORDER BY date))
    GROUP BY {group_key}"""


_WEEKLY_RETURNS_CTE = f"""
weeks AS (
    SELECT security_id, week_start, end_date AS close_date, end_price AS closing_price,
           {change("end_price", "lag(end_price) OVER w")} AS weekly_return
    FROM ({build_period_performance_sql("closes", "week")}) WINDOW w AS (PARTITION BY security_id ORDER BY week_start))
"""

DAILY_RETURNS = f"WITH {CLOSES_CTES} SELECT * FROM returns"

WEEKLY_RETURNS = f"WITH {CLOSES_CTES}, {_WEEKLY_RETURNS_CTE} SELECT * FROM weeks"

PERIOD_ROI = f"""
WITH {CLOSES_CTES}
SELECT security_id, week_start, start_date, end_date, start_price, end_price, roi
FROM ({build_period_performance_sql("closes", "week")})
"""

TRADE_ROI = f"""
WITH {CURRENT_TRADES_CTE},
sides AS (
    SELECT security_id, date_trunc('month', date)::DATE AS month_start, trade_type,
           sum(trade_value)::DOUBLE / nullif(sum(trade_volume), 0)::DOUBLE AS price
    FROM current_trades
    WHERE trade_type IN ('buy', 'sell') AND security_id IS NOT NULL AND date IS NOT NULL
      AND trade_volume IS NOT NULL AND trade_value IS NOT NULL
    GROUP BY ALL)
SELECT security_id, month_start, max(price) FILTER (trade_type = 'buy') AS buy_price,
       max(price) FILTER (trade_type = 'sell') AS sell_price, {change("sell_price", "buy_price")} AS roi
FROM sides GROUP BY 1, 2
"""

PERIOD_VOLATILITY = f"""
WITH {CLOSES_CTES}, {_WEEKLY_RETURNS_CTE}
SELECT security_id, 'daily' AS frequency, count(daily_return) AS return_count,
       stddev_samp(daily_return) AS volatility
FROM returns GROUP BY security_id
UNION ALL
SELECT security_id, 'weekly', count(weekly_return), stddev_samp(weekly_return) FROM weeks GROUP BY security_id
"""

SHARPE_RATIO = f"""
WITH {CLOSES_CTES}
SELECT security_id, count(daily_return) AS return_count, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS volatility,
       CASE WHEN volatility >= 1e-12 THEN (mean_return - 0.0001) / volatility END AS sharpe_ratio
FROM returns GROUP BY security_id
"""

ROLLING_ROI = f"""
WITH {CLOSES_CTES}
SELECT *, lag(date, 7) OVER w AS base_date,
       {change("closing_price", "lag(closing_price, 7) OVER w")} AS rolling_roi
FROM closes WINDOW w AS (PARTITION BY security_id ORDER BY date)
"""

ROLLING_VOLATILITY = f"""
WITH {CLOSES_CTES}
SELECT security_id, date, count(daily_return) OVER w AS return_count,
       CASE WHEN return_count = 7 THEN stddev_samp(daily_return) OVER w END AS rolling_volatility
FROM returns WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS 6 PRECEDING)
"""

CUMULATIVE_PERFORMANCE = f"""
WITH {CLOSES_CTES},
positive AS (SELECT * FROM closes WHERE closing_price > 0),
calendar AS (
    SELECT security_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM positive GROUP BY security_id)
SELECT c.security_id, c.date, closing_price, c.date > p.date AS carried,
       {change("closing_price", "first(closing_price) OVER w")} AS cumulative_roi,
       {change("closing_price", "max(closing_price) OVER w")} AS drawdown
FROM calendar c ASOF JOIN positive p ON c.security_id = p.security_id AND c.date >= p.date
WINDOW w AS (PARTITION BY c.security_id ORDER BY c.date)
"""

SECTOR_PERFORMANCE = f"""
WITH {CLOSES_CTES},
rois AS (
    SELECT month_start, sector, security_id, roi, max(roi) OVER (PARTITION BY month_start, sector) AS best
    FROM ({build_period_performance_sql("closes", "month")}) LEFT JOIN securities USING (security_id)
    WHERE close_count >= 2 AND start_price > 0)
SELECT month_start, sector, count(*) AS security_count, avg(roi) AS mean_roi, median(roi) AS median_roi,
       max(roi) AS best_roi, min(security_id) FILTER (best - roi <= 1e-12) AS best_security_id
FROM rois GROUP BY ALL
"""
