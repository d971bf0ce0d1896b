"""Log analytics of the job's own functions: failure alarms, invocation
outcomes, log lateness and runaway invocations.

Log lines may be delivered twice (same ``line_id``, identical row), so each
job first reduces to distinct line ids with a shuffle hashed on the id, which
spreads evenly however the lines are distributed over sources.  Aggregations
by a possibly hot key (one runaway invocation can write a large share of all
lines) then use only partial-aggregatable functions (count, sum, min, max);
distinct counts are done in two levels so no single task collects a hot
group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.functions.timefmt import MICROS_PER_SECOND, aligned_window_start, utc_date

# Failure words of the keyword alarms, matched case-sensitively as substrings.
FAILURE_WORDS = ["FAIL", "Fail", "fail", "ERROR", "Error", "error"]
FAILURE_PATTERN = "|".join(FAILURE_WORDS)
# Outcomes of invocation report lines that count as native failures.
FAILED_OUTCOMES = ["error", "timeout"]


def distinct_lines(job_logs: DataFrame) -> DataFrame:
    return job_logs.dropDuplicates(["line_id"])


def is_failure(basis_col="basis") -> F.Column:
    keyword = F.coalesce(F.col("message").rlike(FAILURE_PATTERN), F.lit(False))
    native = F.coalesce(F.col("outcome").isin(FAILED_OUTCOMES), F.lit(False))
    return F.when(F.col(basis_col) == "keyword", keyword).when(F.col(basis_col) == "native", native).otherwise(False)


def rule_lines(job_logs: DataFrame, alarm_rules: DataFrame, keep=()) -> DataFrame:
    """Lines of sources that have an alarm rule, with window bounds, a failure flag and the ``keep`` columns."""
    rules = alarm_rules.select("source", "basis", "period_seconds", "threshold")
    lines = job_logs.select(*{"line_id", "source", "logged_at", "message", "outcome", *keep}).join(rules, "source")
    start = aligned_window_start("logged_at", "period_seconds")
    return lines.select(
        "line_id", "source", "logged_at", *keep, "threshold", "period_seconds",
        start.alias("window_start"),
        is_failure().alias("failed"),
    )


def windows_of(lines: DataFrame) -> DataFrame:
    """Aggregate flagged lines into windows with the alarm verdict."""
    end = F.timestamp_micros(F.unix_micros("window_start") + F.col("period_seconds").cast("bigint") * MICROS_PER_SECOND)
    agg = lines.groupBy("source", "window_start", "period_seconds", "threshold").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("failed").alias("failures"),
    )
    return agg.select(
        "source", "window_start", end.alias("window_end"), "lines", "failures",
        (F.col("failures") >= F.col("threshold")).alias("alarm"),
    )


def failure_alarm_windows(job_logs: DataFrame, alarm_rules: DataFrame) -> DataFrame:
    """Failure counts per source and epoch-aligned window; alarm at the threshold.

    Empty windows give no row.  Window bounds are computed from epoch
    microseconds, so they do not depend on the session time zone.
    """
    return windows_of(distinct_lines(rule_lines(job_logs, alarm_rules)))


def alarm_state_changes(windows: DataFrame) -> DataFrame:
    """Windows where a source's alarm switches on or off.

    Windows without data do not exist and keep the state.  The first window
    of a source is reported only when it is in alarm.  The window function is
    partitioned by source over windows (one row per period with data), whose
    number is bounded by the time span, not by the number of log lines.
    """
    state = F.when(F.col("alarm"), F.lit("ALARM")).otherwise(F.lit("OK"))
    w = Window.partitionBy("source").orderBy("window_start")
    s = windows.select("source", "window_start", state.alias("state"))
    s = s.withColumn("previous_state", F.lag("state").over(w))
    changed = (F.col("previous_state").isNull() & (F.col("state") == "ALARM")) | (
        F.col("previous_state").isNotNull() & (F.col("state") != F.col("previous_state")))
    return s.where(changed).select("source", "window_start", "state", "previous_state")


def alarm_incidents(job_logs: DataFrame, alarm_rules: DataFrame) -> DataFrame:
    """Unbroken runs of windows in alarm, each with its extent and first failing line.

    An incident ends at the source's next window with data, or is open (NULL).
    Only failing lines are shuffled with their text, and of each incident every
    task passes on one of them, so an incident that writes most lines is no
    burden to a single task.
    """
    windows = failure_alarm_windows(job_logs, alarm_rules)
    order = Window.partitionBy("source").orderBy("window_start")
    begins = F.col("alarm") & ~F.coalesce(F.lag("alarm").over(order), F.lit(False))
    numbered = windows.withColumns({"begins": begins, "next_start": F.lead("window_start").over(order)}).withColumn(
        "incident", F.count_if("begins").over(order)).where("alarm")
    extent = numbered.groupBy("source", "incident").agg(
        F.min("window_start").alias("started_at"), F.max_by("next_start", "window_start").alias("ended_at"),
        F.count(F.lit(1)).alias("alarm_windows"), F.sum("failures").alias("failures"))

    failing = rule_lines(job_logs, alarm_rules, keep=["request_id", "message"]).where("failed")
    placed = distinct_lines(failing).join(numbered.select("source", "window_start", "incident"), ["source", "window_start"])
    by_request = placed.groupBy("source", "incident", "request_id").agg(F.min(F.struct("logged_at", "line_id", "message")).alias("first"))
    lines = by_request.groupBy("source", "incident").agg(F.count("request_id").alias("invocations"), F.min("first").alias("first"))
    return extent.join(lines, ["source", "incident"], "left").select(
        "source", "started_at", "ended_at", "alarm_windows", "failures", F.coalesce("invocations", F.lit(0)).alias("invocations"),
        F.col("first.line_id").alias("first_line_id"), F.col("first.message").alias("first_message"))


def invocation_outcome_daily(job_logs: DataFrame) -> DataFrame:
    """Invocation reports per source and UTC day: reports, errors, timeouts, invocations."""
    lines = distinct_lines(job_logs.where(F.col("outcome").isNotNull()))
    lines = lines.select("source", utc_date("logged_at").alias("log_date"), "request_id", "outcome")
    per_request = lines.groupBy("source", "log_date", "request_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
    )
    return per_request.groupBy("source", "log_date").agg(
        F.sum("reports").alias("reports"),
        F.sum("errors").alias("errors"),
        F.sum("timeouts").alias("timeouts"),
        F.count("request_id").alias("invocations"),
    )


def late_log_lines(job_logs: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """How late lines reach the log store, per source and UTC day of logged_at."""
    lines = distinct_lines(job_logs)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("logged_at")
    rows = lines.select("source", utc_date("logged_at").alias("log_date"), delay_us.alias("delay_us"))
    agg = rows.groupBy("source", "log_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay_us") > late_after_seconds * MICROS_PER_SECOND).alias("late_lines"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return agg.select(
        "source", "log_date", "lines", "late_lines",
        F.floor(F.col("max_delay_us") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


def runaway_invocations(job_logs: DataFrame, k: int = 10) -> DataFrame:
    """Top-k invocations by number of distinct log lines; ties by request_id."""
    lines = distinct_lines(job_logs.where(F.col("request_id").isNotNull()))
    per_source = lines.groupBy("request_id", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    per_request = per_source.groupBy("request_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("sources"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
    order = [F.col("lines").desc(), F.col("request_id").asc()]
    top = per_request.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "request_id", "lines", "sources", "first_logged_at", "last_logged_at")
