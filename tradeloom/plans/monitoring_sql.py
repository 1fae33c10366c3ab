"""DuckDB reference queries for the ``monitoring`` plans."""

DELIVERY_REPORT = """
SELECT topic, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, last_offset - first_offset + 1 - message_count AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (size = 0) AS empty_count,
       sum(size)::BIGINT AS value_bytes, max(msg_timestamp) AS last_sent
FROM (
    SELECT *, coalesce(octet_length(msg_value), 0) AS size,
           msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
    FROM topic_messages)
GROUP BY topic, partition_id
"""

CONSUMER_LAG = """
SELECT DISTINCT consumer_group, topic, partition_id, sample_ts, committed_offset, end_offset,
       CASE WHEN committed_offset >= 0 AND end_offset >= 0 THEN end_offset - committed_offset END AS lag
FROM consumer_offsets LEFT JOIN broker_offsets USING (topic, partition_id, sample_ts)
"""

FIRED_ALERTS = f"""
samples AS (
    SELECT *, coalesce(lag > 1000 AND lag(lag) OVER w > 1000
        AND sample_ts <= lag(sample_ts) OVER w + INTERVAL 60 SECONDS, false) AS goes_on
    FROM ({CONSUMER_LAG}) WHERE lag IS NOT NULL
    WINDOW w AS (PARTITION BY consumer_group, topic, partition_id ORDER BY sample_ts)),
runs AS (
    SELECT *, max(sample_ts) FILTER (NOT goes_on) OVER (
        PARTITION BY consumer_group, topic, partition_id ORDER BY sample_ts) AS started_at
    FROM samples),
alerts AS (
    SELECT consumer_group, topic, partition_id, started_at,
           min(sample_ts) FILTER (sample_ts >= started_at + INTERVAL 300 SECONDS) AS fired_at,
           max(sample_ts) AS last_seen_at, max(lag) AS max_lag, 'critical' AS severity
    FROM runs GROUP BY 1, 2, 3, 4 HAVING fired_at IS NOT NULL)
"""

SUSTAINED_LAG_ALERTS = f"WITH {FIRED_ALERTS} SELECT * FROM alerts WHERE consumer_group = 'transactiongroup'"

RUN_SLA_REPORT = """
WITH runs AS (
    SELECT job_name, run_id, count(*) AS attempts, arg_max_null(attempt_status, attempt_no) AS outcome,
           min(started_at) AS started_at, arg_max_null(ended_at, attempt_no) AS ended_at,
           arg_max(error_text, attempt_no) AS last_error
    FROM job_attempts GROUP BY ALL)
SELECT * EXCLUDE (last_error), (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
       elapsed_seconds > 600 AS sla_missed, last_error
FROM runs
"""

JOB_OUTAGES = """
WITH runs AS (
    SELECT * FROM job_attempts
    QUALIFY row_number() OVER (PARTITION BY job_name, run_id ORDER BY attempt_no DESC) = 1),
stretches AS (
    SELECT job_name, scheduled_at AS last_success,
           lead(scheduled_at) OVER (PARTITION BY job_name ORDER BY scheduled_at) AS next_success
    FROM (SELECT DISTINCT job_name, scheduled_at FROM runs WHERE attempt_status = 'succeeded'))
SELECT *, (epoch_us(next_success) - epoch_us(last_success)) / 1e6 AS outage_seconds, (
    SELECT count(*) FROM runs
    WHERE job_name = stretches.job_name AND scheduled_at > last_success AND scheduled_at < next_success
) AS unsuccessful_runs
FROM stretches WHERE outage_seconds > 300
"""
