"""DuckDB SQL reference queries for the ``quality`` plans."""

from tradeloom.plans.common_sql import (
    CURRENT_TRADES_CTE,
    FILE_LINES_CTES,
    MESSAGES_CTES,
    TRADE_FIELDS,
    UUID_PATTERN,
    as_amount,
    as_time,
    day,
)
from tradeloom.plans.daily_tables_sql import ANOMALY_FIGURES, PERFORMANCE_FIGURES
from tradeloom.schemas import TRADE_FACTS

VALUE_CHECKS = f"""{MESSAGES_CTES},
value_checks AS (
    SELECT msg_timestamp, 'uuid' AS check_name, 'transaction_id' AS column_name, transaction_id AS value,
           regexp_full_match(transaction_id, '{UUID_PATTERN}') AS passed FROM split_messages
    UNION ALL SELECT msg_timestamp, 'datetime', 'transaction_date', transaction_date,
           {as_time("transaction_date")} IS NOT NULL FROM split_messages
    UNION ALL SELECT msg_timestamp, 'decimal', 'trade_value', trade_value,
           {as_amount("trade_value")} IS NOT NULL FROM split_messages
    UNION ALL SELECT msg_timestamp, 'in_set', 'trade_type', trade_type,
           trade_type IN ('buy', 'sell') FROM split_messages)
"""

VALIDATE_SUITE = f"""
WITH {VALUE_CHECKS},
suite(check_name, column_name) AS (VALUES
    ('exists', 'transaction_id'), ('exists', 'transaction_date'), ('exists', 'security_id'),
    ('exists', 'trade_value'), ('uuid', 'transaction_id'), ('datetime', 'transaction_date'),
    ('decimal', 'trade_value'), ('unique', 'transaction_id'), ('in_set', 'trade_type')),
results AS (
    FROM value_checks
    UNION ALL SELECT msg_timestamp, 'unique', 'transaction_id', transaction_id,
           count(*) OVER (PARTITION BY transaction_id) = 1 FROM split_messages)
SELECT *, failed = 0 AS success, sum(failed) OVER () = 0 AS suite_success
FROM (
    SELECT check_name, column_name, count(value) AS checked, count(value) FILTER (NOT passed) AS failed
    FROM suite LEFT JOIN results USING (check_name, column_name) GROUP BY ALL)
"""

VALIDATE_TRADE_FILES = f"""
WITH {FILE_LINES_CTES},
results AS (
    SELECT file_name, line_no, 'uuid' AS check_name, 'transaction_id' AS column_name, transaction_id AS bad_value,
           regexp_full_match(transaction_id, '{UUID_PATTERN}') AS passed FROM split_lines
    UNION ALL SELECT file_name, line_no, 'unique', 'transaction_id', transaction_id,
           count(*) OVER (PARTITION BY file_name, transaction_id) = 1 FROM split_lines
    UNION ALL SELECT file_name, line_no, 'datetime', 'transaction_date', transaction_date,
           {as_time("transaction_date")} IS NOT NULL FROM split_lines
    UNION ALL SELECT file_name, line_no, 'decimal', 'trade_value', trade_value,
           {as_amount("trade_value")} IS NOT NULL FROM split_lines
    UNION ALL SELECT file_name, line_no, 'in_set', 'trade_type', trade_type,
           trade_type IN ('buy', 'sell') FROM split_lines)
SELECT * EXCLUDE (passed), count(*) OVER w AS checked, count(*) FILTER (NOT passed) OVER w AS failed
FROM results WHERE bad_value IS NOT NULL WINDOW w AS (PARTITION BY file_name, check_name) QUALIFY NOT passed
"""

QUARANTINE_MESSAGES = f"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, concat_ws(',',
    CASE WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'missing_id'
         WHEN NOT regexp_full_match(transaction_id, '{UUID_PATTERN}') THEN 'bad_id' END,
    CASE WHEN {as_time("transaction_date")} IS NULL THEN 'bad_time' END,
    CASE WHEN trade_value IS NOT NULL AND {as_amount("trade_value")} IS NULL THEN 'bad_value' END,
    CASE WHEN trade_type NOT IN ('buy', 'sell') THEN 'bad_side' END) AS reasons, msg_value AS raw_value
FROM split_messages WHERE reasons <> ''
"""

DEDUPLICATE_TRADES = f"""
SELECT *, count(*) OVER id AS row_count FROM trades WHERE trim(transaction_id, ' ') <> ''
WINDOW id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (id ORDER BY transaction_from, {TRADE_FIELDS}) = 1
"""

DUPLICATE_KEYS = """
WITH keyed AS (
    SELECT 'trades' AS table_name, transaction_id AS key_value, to_json(trades) AS whole_row,
           transaction_to IS NULL AS is_current FROM trades
    UNION ALL SELECT 'securities', security_id, to_json(securities), true FROM securities
    UNION ALL SELECT 'regions', region_id, to_json(regions), true FROM regions)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       count(*) FILTER (is_current) AS current_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_ORPHANS = """
WITH broken AS (
    SELECT 'security_id' AS column_name, security_id AS key_value, transaction_date, trade_value
    FROM trades ANTI JOIN securities USING (security_id)
    UNION ALL SELECT 'region_id', region_id, transaction_date, trade_value
    FROM trades ANTI JOIN regions USING (region_id))
SELECT column_name, key_value, count(*) AS row_count, min(transaction_date) AS first_trade,
       max(transaction_date) AS last_trade, sum(trade_value)::DECIMAL(30,5) AS total_trade_value
FROM broken WHERE key_value IS NOT NULL GROUP BY ALL
"""

DERIVED_TABLE_ORPHANS = f"""
WITH performance AS ({PERFORMANCE_FIGURES}), anomalies AS ({ANOMALY_FIGURES}),
broken AS (
    SELECT 'performance_metrics' AS table_name, 'security_id' AS column_name, security_id AS key_value
    FROM performance ANTI JOIN securities USING (security_id)
    UNION ALL SELECT 'anomalies', 'security_id', security_id
    FROM anomalies ANTI JOIN securities USING (security_id)
    UNION ALL SELECT 'anomalies', 'region_id', region_id FROM anomalies ANTI JOIN regions USING (region_id))
SELECT *, count(*) AS row_count FROM broken WHERE key_value IS NOT NULL GROUP BY ALL
"""

# Amounts are multiplied as integers scaled by 100,000. A product that overflows HUGEINT is always a mismatch.
INCONSISTENT_TRADES = f"""
WITH {CURRENT_TRADES_CTE},
scaled AS (
    SELECT *, (trade_volume * 100000)::HUGEINT AS volume, (price_per_unit * 100000)::HUGEINT AS price,
           (trade_value * 100000)::HUGEINT * 100000 AS value
    FROM current_trades)
SELECT transaction_id, transaction_from, security_id, concat_ws(',',
    CASE WHEN value + volume + price IS NOT NULL
          AND coalesce(try(abs(value - volume * price)) > 100000000, true) THEN 'value' END,
    CASE WHEN scaled.security_type <> securities.security_type THEN 'type' END,
    CASE WHEN trade_volume <= 0 OR price_per_unit <= 0 THEN 'amount' END,
    CASE WHEN valid_to <= valid_from THEN 'period' END) AS faults
FROM scaled LEFT JOIN securities USING (security_id) WHERE faults <> ''
"""

TOPIC_WAREHOUSE_RECONCILIATION = f"""
WITH {MESSAGES_CTES},
sides AS (
    SELECT {TRADE_FIELDS}, 'topic' AS side FROM typed_messages UNION ALL SELECT *, 'warehouse' FROM trades),
versions AS (
    SELECT transaction_from,
           CASE WHEN count(DISTINCT side) = 1 THEN min(side) || '_only'
                WHEN count(DISTINCT ({", ".join(TRADE_FACTS.names)})) = 1 THEN 'matched'
                ELSE 'different' END AS status
    FROM sides WHERE trim(transaction_id, ' ') <> '' AND transaction_from IS NOT NULL
    GROUP BY transaction_id, transaction_from)
SELECT {day("transaction_from")} AS recorded_date, status, count(*) AS versions FROM versions GROUP BY ALL
"""
