"""DuckDB reference queries for the ``ingest`` plans."""

from tradeloom.plans.common_sql import (
    FILE_LINES_CTES,
    LINE_MESSAGES_CTES,
    MESSAGES_CTES,
    TRADE_FIELDS,
    TYPED_FIELDS,
    UUID_PATTERN,
    as_amount,
    as_time,
    day,
)
from tradeloom.schemas import TRADE_COLUMNS

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"

TOPIC_TO_PARTITIONED_CSV = f"""
WITH {MESSAGES_CTES},
timed AS (
    SELECT * REPLACE (coalesce(
        CASE WHEN transaction_date < '0001' THEN NULL
             WHEN regexp_full_match(transaction_date, '{_ISO_DATE_PATTERN}({_ISO_TIME_PATTERN})?')
                THEN try_cast(transaction_date AS TIMESTAMP) AT TIME ZONE 'UTC'
             WHEN regexp_full_match(transaction_date, '{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}(Z|[+-][0-9:]+)')
                THEN try_cast(transaction_date AS TIMESTAMPTZ) END,
        TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transaction_date)
    FROM split_messages)
SELECT {TRADE_FIELDS}, {day("transaction_date")} AS trade_date FROM timed
"""

TOPIC_TO_VALIDATED_CSV = f"""
WITH {MESSAGES_CTES}
SELECT {TRADE_FIELDS}, try_cast(transaction_date[:10] AS DATE) AS trade_date
FROM split_messages
WHERE regexp_full_match(transaction_id, '{UUID_PATTERN}')
  AND {as_time("transaction_date")} IS NOT NULL
  AND (trade_value IS NULL OR {as_amount("trade_value")} IS NOT NULL)
  AND (trade_type IS NULL OR trade_type IN ('buy', 'sell'))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_timestamp, partition_id, msg_offset) = 1
"""

TOPIC_TO_RAW_TABLE = f"WITH {MESSAGES_CTES} SELECT msg_key, msg_value FROM messages"

TOPIC_TO_WAREHOUSE = f"""
WITH {MESSAGES_CTES} SELECT DISTINCT {TRADE_FIELDS} FROM typed_messages WHERE trim(transaction_id, ' ') <> ''
"""

TOPIC_TO_CONSOLE = f"""
WITH {MESSAGES_CTES}
SELECT partition_id, msg_offset, msg_value FROM messages
QUALIFY max(msg_timestamp) OVER (PARTITION BY partition_id ORDER BY msg_offset)
    >= TIMESTAMPTZ '2025-03-20 00:00:00+00'
"""

TOPIC_TO_DAILY_SUMMARY = f"""
WITH {MESSAGES_CTES},
firsts AS (
    SELECT * FROM typed_messages WHERE trim(transaction_id, ' ') <> '' AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY transaction_from NULLS LAST, partition_id, msg_offset) = 1)
SELECT {day("transaction_date")} AS transaction_date, security_type, region_name,
       try_cast(sum(trade_volume) AS DECIMAL(20,5)) AS total_trade_volume,
       try_cast(sum(trade_value) AS DECIMAL(20,5)) AS total_trade_value
FROM firsts LEFT JOIN regions USING (region_id) GROUP BY 1, 2, 3
"""

PARSE_TRANSACTIONS = f"WITH {MESSAGES_CTES} SELECT * FROM typed_messages WHERE trim(transaction_id, ' ') <> ''"

# DuckDB parses JSON numbers as doubles, so quote numeric field values first to preserve precision.
_PROVIDER_TRADES_CTES = rf"""
objects AS (
    SELECT partition_id, msg_offset,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]')
                THEN regexp_replace(body, '(":\s*)(-?[0-9][0-9.]*)(\s*[,}}])', '\1"\2"\3', 'g') END AS object
    FROM (SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'providerlog')),
provider_trades AS (
    SELECT partition_id, msg_offset, object IS NULL AS corrupt, {TYPED_FIELDS}
    FROM (SELECT *, {", ".join(f"object ->> '$.{name}' AS {name}" for name in TRADE_COLUMNS)} FROM objects))
"""

PARSE_JSON_TRANSACTIONS = f"WITH {_PROVIDER_TRADES_CTES} SELECT * FROM provider_trades"

MERGE_FEEDS = f"""
WITH {MESSAGES_CTES}, {FILE_LINES_CTES}, {_PROVIDER_TRADES_CTES},
feeds AS (
    SELECT *, 'topic' AS source, 1 AS precedence FROM typed_messages
    UNION ALL BY NAME SELECT *, 'files' AS source, 2 AS precedence FROM typed_lines
    UNION ALL BY NAME SELECT *, 'provider' AS source, 3 AS precedence FROM provider_trades)
SELECT {TRADE_FIELDS}, source, (count(DISTINCT source) OVER version)::INT AS source_count
FROM feeds WHERE trim(transaction_id, ' ') <> ''
WINDOW version AS (PARTITION BY transaction_id, transaction_from)
QUALIFY row_number() OVER (version ORDER BY precedence, partition_id, msg_offset, file_name, line_no) = 1
"""

RESEND_FAILED_DELIVERIES = f"""
WITH {LINE_MESSAGES_CTES}
SELECT file_name, line_no, strlen(msg_value) AS value_bytes,
       (value_bytes > 256)::INT + (value_bytes > 1024)::INT AS failed_attempts,
       if(failed_attempts > 0, msg_value, NULL) AS failed_value,
       'The value has ' || value_bytes || ' bytes, but the topic accepts ' || [256, 1024][failed_attempts] || '.'
           AS last_error,
       count(*) OVER (PARTITION BY msg_value) AS topic_copies
FROM line_messages
"""
