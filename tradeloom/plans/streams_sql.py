"""DuckDB SQL reference queries for the ``streams`` plans: the batch result each stream must match."""

from tradeloom.plans.common_sql import (
    CURRENT_TRADES_CTE,
    MESSAGES_CTES,
    day,
    start_of_day,
)
from tradeloom.plans.daily_tables_sql import COUNTED_PRICE_BARS
from tradeloom.plans.history_sql import AMEND_HISTORY
from tradeloom.plans.monitoring_sql import FIRED_ALERTS
from tradeloom.plans.quality_sql import VALUE_CHECKS
from tradeloom.plans.reports_sql import TRADED_TOTALS

STREAM_VALIDATION = f"""
WITH {VALUE_CHECKS}
SELECT {day("msg_timestamp")} AS date, check_name, count(value) AS checked,
       count(value) FILTER (NOT passed) AS failed
FROM value_checks GROUP BY ALL
"""

STREAM_ENRICH = """
SELECT if(t.security_id IS DISTINCT FROM s.security_id OR t.region_id IS DISTINCT FROM r.region_id,
          'orphans', 'enriched') AS destination,
       transaction_id, transaction_from, t.security_id, t.region_id, trade_value,
       security_name, sector, region_name, country
FROM trades t
LEFT JOIN securities s ON t.security_id = s.security_id
LEFT JOIN regions r ON t.region_id = r.region_id
"""

STREAM_SUMMARY = f"""
WITH {CURRENT_TRADES_CTE}
SELECT date_trunc('hour', transaction_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       security_type, region_name, count(*) AS trade_count, {TRADED_TOTALS}
FROM current_trades WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_PRICE_BARS = COUNTED_PRICE_BARS

STREAM_DAILY_CUTOFF = f"""
WITH {CURRENT_TRADES_CTE}
SELECT date, security_type, count(*) FILTER (on_time) AS on_time_count,
       coalesce(sum(trade_value) FILTER (on_time), 0)::DECIMAL(30,5) AS on_time_value,
       count(*) FILTER (NOT on_time) AS late_count,
       coalesce(sum(trade_value) FILTER (NOT on_time), 0)::DECIMAL(30,5) AS late_value
FROM (SELECT *, transaction_from < {start_of_day("date")} + INTERVAL 26 HOURS AS on_time FROM current_trades)
WHERE on_time IS NOT NULL GROUP BY ALL
"""

STREAM_VOLUME_ALERTS = f"""
WITH {CURRENT_TRADES_CTE}, {MESSAGES_CTES},
baselines AS (
    SELECT security_id, avg(trade_volume::DOUBLE) AS mean, stddev_samp(trade_volume::DOUBLE) AS std
    FROM current_trades GROUP BY security_id HAVING count(trade_volume) >= 5 AND std >= 1e-9)
SELECT partition_id, msg_offset, transaction_id, security_id, trade_volume,
       (trade_volume::DOUBLE - mean) / std AS score
FROM typed_messages JOIN baselines USING (security_id) WHERE abs(score) >= 3
"""

STREAM_LAG_ALERTS = f"""
WITH {FIRED_ALERTS},
alert_samples AS (FROM alerts JOIN samples USING (consumer_group, topic, partition_id))
SELECT consumer_group, topic, partition_id, sample_ts, 'firing' AS event, lag
FROM alert_samples WHERE sample_ts = fired_at
UNION ALL
SELECT consumer_group, topic, partition_id, min(sample_ts), 'resolved', arg_min(lag, sample_ts)
FROM alert_samples WHERE sample_ts > last_seen_at GROUP BY consumer_group, topic, partition_id, started_at
"""

STREAM_BITEMPORAL_MERGE = AMEND_HISTORY
