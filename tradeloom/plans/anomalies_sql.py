"""DuckDB SQL reference queries for the statistical plans in ``anomalies``."""

from tradeloom.plans.common_sql import (
    CLOSES_CTES,
    CURRENT_TRADES_CTE,
    change,
    build_volumes_query,
    build_zscores_query,
)

FINDINGS_CTES = f"""{CLOSES_CTES},
volumes AS ({build_volumes_query("current_trades")}),
volume_outliers AS (
    SELECT security_id, region_id, date, if(score > 0, 'high_volume', 'low_volume') AS anomaly_type,
           observed, baseline_mean, baseline_std, score
    FROM ({build_zscores_query("volumes", "observed", "security_id, region_id")}) WHERE abs(score) >= 3),
volume_shifts AS (
    SELECT security_id, region_id, date, 'volume_shift' AS anomaly_type, observed,
           list_sum(earlier) / len(earlier) AS moving_average, observed / moving_average - 1 AS score
    FROM (
        SELECT *, list(observed) OVER (PARTITION BY security_id, region_id
            ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS earlier
        FROM volumes)
    WHERE len(earlier) >= 5 AND abs(moving_average) > 1e-9 AND abs(score) >= 0.75),
known_returns AS (SELECT * FROM returns WHERE daily_return IS NOT NULL),
price_spikes AS (
    SELECT security_id, date, 'price_spike' AS anomaly_type, closing_price, daily_return, score
    FROM ({build_zscores_query("known_returns", "daily_return", "security_id")}) WHERE abs(score) >= 3),
findings AS (
    SELECT security_id, region_id, date, anomaly_type, abs(score) AS anomaly_score
    FROM (FROM volume_outliers UNION ALL BY NAME FROM volume_shifts UNION ALL BY NAME FROM price_spikes))
"""

ZSCORE_ANOMALIES = f"WITH {FINDINGS_CTES} SELECT * FROM volume_outliers"

MOVING_AVERAGE_ANOMALIES = f"WITH {FINDINGS_CTES} SELECT * FROM volume_shifts"

PRICE_SPIKE_ANOMALIES = f"WITH {FINDINGS_CTES} SELECT * FROM price_spikes"

EXPONENTIAL_AVERAGE_ANOMALIES = f"""
WITH {CURRENT_TRADES_CTE}
SELECT security_id, region_id, date, observed,
       list_reduce(earlier, lambda level, value: 0.25 * value + 0.75 * level) AS expected,
       CASE WHEN len(earlier) >= 5 AND abs(expected) > 1e-9 THEN observed / expected - 1 END AS score,
       coalesce(abs(score) >= 0.75, false) AS flagged
FROM (
    SELECT *, list(observed) OVER (PARTITION BY security_id, region_id
        ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM ({build_volumes_query("current_trades")}))
"""

CLIPPED_VOLUME_BASELINES = f"""
WITH RECURSIVE {CURRENT_TRADES_CTE},
passes AS (
    SELECT security_id, trade_volume::DOUBLE AS volume, 0 AS pass FROM current_trades
    WHERE security_id IS NOT NULL AND trade_volume IS NOT NULL
    UNION ALL
    SELECT security_id, volume, pass + 1 FROM passes WHERE pass < 20
    WINDOW kept AS (PARTITION BY security_id)
    QUALIFY min(volume) OVER kept = max(volume) OVER kept
         OR abs(volume - avg(volume) OVER kept) <= 3.000000000003 * stddev_samp(volume) OVER kept),
states AS (
    SELECT security_id, pass, count(*) AS size, avg(volume) AS mean, stddev_samp(volume) AS std
    FROM passes GROUP BY ALL)
SELECT security_id, (count(DISTINCT size) - 1)::INT AS rounds, min(size) AS kept_count,
       max(size) - min(size) AS outlier_count, max(mean) FILTER (pass = 20) AS typical_mean,
       max(std) FILTER (pass = 20) AS typical_std
FROM states GROUP BY security_id
"""

OFF_MARKET_TRADES = f"""
WITH {CLOSES_CTES}
SELECT transaction_id, t.security_id, transaction_date, price_per_unit, c.date AS reference_date,
       closing_price AS reference_price, {change("price_per_unit", "closing_price")} AS deviation
FROM current_trades t ASOF JOIN closes c ON t.security_id = c.security_id AND t.date > c.date
WHERE closing_price > 0 AND abs(price_per_unit - closing_price) * 10 >= closing_price
"""

ANOMALY_TRADE_DRILLDOWN = f"""
WITH {FINDINGS_CTES}
SELECT security_id, region_id, date,
       (row_number() OVER (finding ORDER BY trade_volume DESC, transaction_id NULLS LAST))::INT AS place,
       transaction_id, trade_volume,
       trade_volume::DOUBLE / nullif(sum(trade_volume) OVER finding, 0)::DOUBLE AS volume_share,
       score, security_name, country
FROM volume_outliers JOIN current_trades USING (security_id, region_id, date)
LEFT JOIN securities USING (security_id) LEFT JOIN regions USING (region_id)
WHERE score > 0 AND trade_volume IS NOT NULL
WINDOW finding AS (PARTITION BY security_id, region_id, date)
QUALIFY place <= 3
"""
