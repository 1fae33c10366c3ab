"""DuckDB reference queries for the ``history`` plans."""

from tradeloom.plans.common_sql import (
    cast_to_stored_precision,
    change,
    build_closes_query,
    day,
    known_at,
    substitute_trades,
    build_volumes_query,
    build_zscores_query,
)
from tradeloom.plans.daily_tables_sql import ANOMALY_FIGURES, PERFORMANCE_FIGURES
from tradeloom.plans.performance_sql import build_period_performance_sql
from tradeloom.schemas import TRADE_FACTS

_FACT_COLUMNS = ", ".join(TRADE_FACTS.names)


def _instant(month_day_hour: str) -> str:
    return f"TIMESTAMPTZ '2025-{month_day_hour}:00:00+00'"


def _valid_at(instant: str) -> str:
    return f"coalesce(valid_from <= {instant} AND (valid_to IS NULL OR valid_to > {instant}), false)"


def _build_history_query(change_types: str) -> str:
    """Build a query for the trade history after applying changes of the given types."""
    return f"""
WITH effective AS (
    SELECT * FROM trade_changes c
    WHERE change_type IN ({change_types}) AND NOT EXISTS (
        FROM trades t WHERE t.transaction_id = c.transaction_id AND t.transaction_from = c.recorded_at)
    QUALIFY row_number() OVER (PARTITION BY transaction_id, recorded_at ORDER BY change_id DESC) = 1),
starts AS (
    SELECT transaction_id, transaction_from AS start FROM trades
    UNION SELECT transaction_id, recorded_at FROM effective)
SELECT * REPLACE (least(transaction_to, (
    SELECT min(recorded_at) FROM effective c
    WHERE c.transaction_id = t.transaction_id AND recorded_at > coalesce(transaction_from, '-infinity')
)) AS transaction_to)
FROM trades t
UNION ALL
SELECT {_FACT_COLUMNS}, recorded_at,
       (SELECT min(start) FROM starts s WHERE s.transaction_id = c.transaction_id AND start > recorded_at)
FROM effective c WHERE change_type <> 'delete'
"""


BITEMPORAL_STAMP = """
SELECT DISTINCT * EXCLUDE (change_type, recorded_at)
           REPLACE (coalesce(valid_from, transaction_date, recorded_at) AS valid_from),
       recorded_at AS transaction_from, NULL::TIMESTAMPTZ AS transaction_to
FROM trade_changes WHERE change_type = 'insert'
"""

BITEMPORAL_UPDATE = _build_history_query("'update'")

BITEMPORAL_DELETE = """
SELECT * REPLACE (least(transaction_to, (
    SELECT min(recorded_at) FROM trade_changes c
    WHERE change_type = 'delete' AND c.transaction_id = t.transaction_id
      AND recorded_at > coalesce(transaction_from, '-infinity')
)) AS transaction_to)
FROM trades t
"""

AMEND_HISTORY = _build_history_query("'insert', 'update', 'delete'")

VALID_AS_OF = f"""
SELECT *, transaction_to IS NULL AS is_current FROM trades WHERE {_valid_at(_instant("02-12 21"))}
"""

KNOWN_AS_OF = f"""
SELECT *, {_valid_at(_instant("02-15 00"))} AS valid_then FROM trades WHERE {known_at(_instant("02-15 00"))}
"""

UPSERT_CURRENT_TRADES = f"""
WITH initial AS (
    SELECT * EXCLUDE (transaction_to) FROM trades WHERE transaction_id IS NOT NULL AND transaction_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY transaction_from DESC, {", ".join(f"{name} DESC" for name in TRADE_FACTS.names)}) = 1),
latest AS (
    SELECT * FROM trade_changes WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC, change_id DESC) = 1),
effective AS (
    SELECT * FROM latest c WHERE NOT EXISTS (
        FROM trades t WHERE t.transaction_id = c.transaction_id
        AND (transaction_from >= recorded_at OR transaction_to >= recorded_at)))
SELECT *, false AS changed FROM initial ANTI JOIN effective USING (transaction_id)
UNION ALL SELECT {_FACT_COLUMNS}, recorded_at, true FROM effective WHERE change_type <> 'delete'
"""

VERSION_INTEGRITY_AUDIT = """
WITH periods AS (
    SELECT DISTINCT transaction_id, transaction_from, transaction_to,
           CASE WHEN transaction_from IS NULL THEN 'no_start'
                WHEN transaction_to <= transaction_from THEN 'empty' END AS problem
    FROM trades WHERE transaction_id IS NOT NULL),
ordered AS (
    SELECT *, max(coalesce(transaction_to, 'infinity')) OVER (
        PARTITION BY transaction_id ORDER BY transaction_from, transaction_to NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM periods WHERE problem IS NULL)
SELECT * FROM periods WHERE problem IS NOT NULL
UNION ALL
SELECT transaction_id, transaction_from, transaction_to, if(transaction_from < covered, 'overlap', 'gap')
FROM ordered WHERE transaction_from <> covered
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER w THEN '{name}' END"
    for name in TRADE_FACTS.names
)

TRADE_AUDIT_TRAIL = f"""
WITH versions AS (
    SELECT * FROM trades WHERE trim(transaction_id, ' ') <> '' AND transaction_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, transaction_from ORDER BY {_FACT_COLUMNS}) = 1)
SELECT transaction_id, (row_number() OVER w)::INT AS version_no, transaction_from,
       concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       (trade_value - lag(trade_value) OVER w)::DECIMAL(30,5) AS value_change
FROM versions WINDOW w AS (PARTITION BY transaction_id ORDER BY transaction_from)
QUALIFY version_no > 1
"""

SUMMARY_RESTATEMENT = f"""
WITH sides AS (
    SELECT *, {known_at(_instant("02-01 00"))} AS reported, {known_at(_instant("03-15 00"))} AS restated
    FROM trades LEFT JOIN regions USING (region_id) WHERE transaction_date < {_instant("02-01 00")})
SELECT {day("transaction_date")} AS date, security_type, region_name,
       count(*) FILTER (reported) AS reported_count, count(*) FILTER (restated) AS restated_count,
       coalesce(sum(trade_value) FILTER (reported), 0)::DECIMAL(30,5) AS reported_value,
       coalesce(sum(trade_value) FILTER (restated), 0)::DECIMAL(30,5) AS restated_value,
       (restated_value - reported_value)::DECIMAL(30,5) AS value_change
FROM sides GROUP BY 1, 2, 3 HAVING reported_count <> restated_count OR reported_value <> restated_value
"""

LATE_CORRECTION_REFRESH = f"""
WITH open_versions AS (SELECT * FROM trades WHERE transaction_to IS NULL),
latest AS (
    SELECT * FROM trade_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC, change_id DESC) = 1),
effective AS (
    SELECT * FROM latest c WHERE NOT EXISTS (
        FROM open_versions t WHERE t.transaction_id = c.transaction_id AND transaction_from > recorded_at)),
states AS (
    SELECT *, {day("transaction_date")} AS date FROM (
        SELECT {_FACT_COLUMNS}, 'before' AS state FROM open_versions
        UNION ALL SELECT {_FACT_COLUMNS}, 'after' FROM open_versions ANTI JOIN effective USING (transaction_id)
        UNION ALL SELECT {_FACT_COLUMNS}, 'after' FROM effective WHERE change_type <> 'delete')),
based AS (
    SELECT *, lag(closing_price, 7) OVER (PARTITION BY state, security_id ORDER BY date) AS base_price
    FROM ({build_closes_query("states", "state")}))
SELECT security_id, date,
       CASE WHEN b.state IS NULL THEN 'added' WHEN a.state IS NULL THEN 'removed' ELSE 'changed' END AS action,
       a.closing_price, a.base_price, {change("a.closing_price", "a.base_price")} AS rolling_roi
FROM (FROM based WHERE state = 'before') b
FULL JOIN (FROM based WHERE state = 'after') a USING (security_id, date)
WHERE a.closing_price IS DISTINCT FROM b.closing_price OR a.base_price IS DISTINCT FROM b.base_price
"""

_RUN_TIMES = f"""[{", ".join(_instant(f"{date} 00") for date in ("02-01", "02-15", "03-01", "03-15"))}]"""
_SNAPSHOTS_CTE = f"""
seen AS (
    SELECT *, {day("transaction_date")} AS date FROM (SELECT *, unnest([1, 2, 3, 4]) AS run FROM trades)
    WHERE {known_at(f"{_RUN_TIMES}[run]")})
"""

PERFORMANCE_HISTORY = f"""
WITH {_SNAPSHOTS_CTE},
closes AS ({build_closes_query("seen", "run")}),
streaks AS (
    SELECT *, run - row_number() OVER (PARTITION BY security_id, all_closes ORDER BY run) AS streak
    FROM ({build_period_performance_sql("closes", "month", "run")}))
SELECT security_id, month_start, {_RUN_TIMES}[min(run)] AS transaction_from,
       {_RUN_TIMES}[max(run) + 1] AS transaction_to, start_date, end_date,
       min(roi) AS roi, min(volatility) AS volatility
FROM streaks GROUP BY security_id, month_start, start_date, end_date, all_closes, streak
"""

ANOMALY_HISTORY = f"""
WITH {_SNAPSHOTS_CTE},
volumes AS ({build_volumes_query("seen", "run")}),
findings AS (
    SELECT *, lead(run) OVER w = run + 1 AS found_again,
           coalesce(lag(run) OVER w <> run - 1 OR abs(score - lag(score) OVER w) > 0.00001, true) AS is_new
    FROM ({build_zscores_query("volumes", "observed", "security_id, region_id, run")}) WHERE abs(score) >= 3
    WINDOW w AS (PARTITION BY security_id, region_id, date ORDER BY run)),
versions AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY security_id, region_id, date ORDER BY run) AS version
    FROM findings)
SELECT security_id, region_id, date, {_RUN_TIMES}[min(run)] AS transaction_from,
       {_RUN_TIMES}[max(run) + 1] AS transaction_to,
       if(arg_min(score, run) > 0, 'high_volume', 'low_volume') AS anomaly_type,
       abs(arg_min(score, run)) AS anomaly_score,
       CASE WHEN arg_max_null(found_again, run) THEN 'rescored'
            WHEN max(run) < 4 THEN 'withdrawn' END AS end_reason
FROM versions GROUP BY security_id, region_id, date, version
"""


def _build_reported_query(run_time: str, as_of_time: str) -> str:
    snapshot_query = f"SELECT * REPLACE (NULL::TIMESTAMPTZ AS transaction_to) FROM trades WHERE {known_at(_instant(run_time))}"
    metric_names = "roi", "volatility", "sharpe_ratio", "anomaly_score"
    metric_exprs = ", ".join(
        f"{cast_to_stored_precision(name)} AS {name}" for name in metric_names
    )
    return f"""
    SELECT {_instant(as_of_time)} AS known_at, table_name, security_id, region_id, anomaly_type, valid_from, valid_to,
           {metric_exprs}, {_valid_at(_instant("02-12 21"))} AS valid_then
    FROM (
        SELECT 'performance_metrics' AS table_name, * FROM {substitute_trades(snapshot_query, PERFORMANCE_FIGURES)}
        UNION ALL BY NAME SELECT 'anomalies' AS table_name, * FROM {substitute_trades(snapshot_query, ANOMALY_FIGURES)})"""


DERIVED_TABLES_AS_OF = f"{_build_reported_query('02-15 00', '02-20 12')} UNION ALL {_build_reported_query('03-01 00', '03-01 00')}"
