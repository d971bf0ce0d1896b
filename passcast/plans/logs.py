"""Queries over the job's log lines and alarm rules."""

from pyspark.sql import DataFrame, SparkSession

from passcast.operators import logs
from passcast.session import job_root
from passcast.sinks.outbox import notify_once
from passcast.sources.tables import InputTables


def failure_alarm_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts per job function and five-minute window, flagged at the threshold."""
    t = InputTables(spark, tables_dir)
    return logs.failure_alarm_windows(t.read("job_logs"), t.read("alarm_rules"))


def alarm_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where a job function's alarm switches on or off; each switch to alarm is notified once."""
    changes = logs.alarm_state_changes(failure_alarm_windows(spark, tables_dir))
    notify_once(changes.where("state = 'ALARM'"), ["source", "window_start"],
                job_root(spark, tables_dir, "alarm_state_changes") + "/notifications")
    return changes


def alarm_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure incidents of the job functions, from their first window in alarm to the next without; each is notified once."""
    t = InputTables(spark, tables_dir)
    incidents = logs.alarm_incidents(t.read("job_logs"), t.read("alarm_rules"))
    notify_once(incidents, ["source", "started_at"], job_root(spark, tables_dir, "alarm_incidents") + "/notifications")
    return incidents


def invocation_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invocation reports, errors, timeouts and invocations per job function and day."""
    return logs.invocation_outcome_daily(InputTables(spark, tables_dir).read("job_logs"))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of log lines per job function and day."""
    return logs.late_log_lines(InputTables(spark, tables_dir).read("job_logs"))


def runaway_invocations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k invocations with the most log lines."""
    return logs.runaway_invocations(InputTables(spark, tables_dir).read("job_logs"), k)


FAILURE_ALARM_WINDOWS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, source, logged_at, message, outcome FROM job_logs
), flagged AS (
  SELECT l.source, r.period_seconds, r.threshold,
         (floor(epoch_us(l.logged_at) / (r.period_seconds * 1000000)) * r.period_seconds * 1000000)::BIGINT AS ws,
         CASE WHEN r.basis = 'keyword' THEN coalesce(regexp_matches(l.message, 'FAIL|Fail|fail|ERROR|Error|error'), false)
              WHEN r.basis = 'native' THEN coalesce(l.outcome IN ('error', 'timeout'), false)
              ELSE false END AS failed
  FROM lines l JOIN alarm_rules r ON l.source = r.source
)
SELECT source, make_timestamp(ws) AS window_start,
       make_timestamp(ws + period_seconds * 1000000) AS window_end,
       count(*)::BIGINT AS lines, count_if(failed)::BIGINT AS failures,
       count_if(failed) >= threshold AS alarm
FROM flagged GROUP BY source, ws, period_seconds, threshold
"""

ALARM_INCIDENTS_SQL = f"""
WITH w AS (
  SELECT *, lead(window_start) OVER o AS next_start, alarm AND NOT coalesce(lag(alarm) OVER o, false) AS begins
  FROM ({FAILURE_ALARM_WINDOWS_SQL}) WINDOW o AS (PARTITION BY source ORDER BY window_start)
), n AS (
  SELECT *, count_if(begins) OVER (PARTITION BY source ORDER BY window_start) AS incident FROM w
), i AS (
  SELECT source, incident, min(window_start) AS started_at, max(window_end) AS last_end,
         CASE WHEN bool_or(next_start IS NULL) THEN NULL ELSE max(next_start) END AS ended_at,
         count(*)::BIGINT AS alarm_windows, sum(failures)::BIGINT AS failures
  FROM n WHERE alarm GROUP BY source, incident
), l AS (
  SELECT DISTINCT ON (line_id) l.*, epoch_us(logged_at) AS us FROM job_logs l JOIN alarm_rules r ON l.source = r.source
  WHERE CASE basis WHEN 'keyword' THEN regexp_matches(message, 'FAIL|Fail|fail|ERROR|Error|error')
                   WHEN 'native' THEN outcome IN ('error', 'timeout') END
)
SELECT i.source, started_at, ended_at, alarm_windows, failures, count(DISTINCT request_id)::BIGINT AS invocations,
       first(line_id ORDER BY logged_at, line_id) AS first_line_id, first(message ORDER BY logged_at, line_id) AS first_message
FROM i LEFT JOIN l ON i.source = l.source AND us >= epoch_us(started_at) AND us < epoch_us(last_end)
GROUP BY i.source, started_at, ended_at, alarm_windows, failures
"""

INVOCATION_OUTCOME_DAILY_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM job_logs WHERE outcome IS NOT NULL)
SELECT source, CAST(timezone('UTC', logged_at) AS DATE) AS log_date,
       count(*)::BIGINT AS reports, count_if(outcome = 'error')::BIGINT AS errors,
       count_if(outcome = 'timeout')::BIGINT AS timeouts, count(DISTINCT request_id)::BIGINT AS invocations
FROM lines GROUP BY ALL
"""

LATE_LOG_LINES_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM job_logs),
d AS (SELECT source, CAST(timezone('UTC', logged_at) AS DATE) AS log_date,
             epoch_us(ingested_at) - epoch_us(logged_at) AS delay_us FROM lines)
SELECT source, log_date, count(*)::BIGINT AS lines, count_if(delay_us > 300000000)::BIGINT AS late_lines,
       floor(max(delay_us) / 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY ALL
"""

RUNAWAY_INVOCATIONS_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM job_logs WHERE request_id IS NOT NULL),
agg AS (SELECT request_id, count(*)::BIGINT AS lines, count(DISTINCT source)::BIGINT AS sources,
               timezone('UTC', min(logged_at)) AS first_logged_at, timezone('UTC', max(logged_at)) AS last_logged_at
        FROM lines GROUP BY request_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, request_id) AS INTEGER) AS rank, *
FROM agg ORDER BY lines DESC, request_id LIMIT 10
"""
