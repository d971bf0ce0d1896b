import datetime as dt

from passcast.operators import logs
from passcast.sinks.outbox import notify_once

LOG_DDL = ("line_id bigint, source string, request_id string, logged_at timestamp, ingested_at timestamp, "
           "message string, outcome string")
RULES_DDL = "source string, basis string, period_seconds int, threshold int"


def _t(minute, second=0):
    return dt.datetime(2026, 5, 4, 16, minute, second, tzinfo=dt.timezone.utc)


def test_keyword_and_native_failures_per_window(spark):
    # Log lines below are made up for the test.
    lines = spark.createDataFrame([
        (1, "q", "r1", _t(0, 1), _t(0, 2), "wrote errors=0", None),
        (2, "q", "r1", _t(0, 2), _t(0, 3), "ErRoR in step", None),
        (2, "q", "r1", _t(0, 2), _t(0, 3), "ErRoR in step", None),
        (3, "q", "r1", _t(6, 0), _t(6, 1), "Data test FAIL", None),
        (4, "f", "r2", _t(1, 0), _t(1, 1), "REPORT", "timeout"),
        (5, "f", "r2", _t(2, 0), _t(2, 1), "REPORT error", "ok"),
        (6, "other", "r3", _t(2, 0), _t(2, 1), "error", None),
    ], LOG_DDL)
    rules = spark.createDataFrame([("q", "keyword", 300, 1), ("f", "native", 300, 2)], RULES_DDL)
    got = {(r["source"], r["window_start"].minute): (r["lines"], r["failures"], r["alarm"])
           for r in logs.failure_alarm_windows(lines, rules).collect()}
    assert got == {("q", 0): (2, 1, True), ("q", 5): (1, 1, True), ("f", 0): (2, 1, False)}


def test_state_changes_report_switches_only(spark):
    w = spark.createDataFrame([
        ("s", _t(0), False), ("s", _t(5), True), ("s", _t(10), True), ("s", _t(20), False),
        ("t", _t(0), True), ("u", _t(0), False),
    ], "source string, window_start timestamp, alarm boolean")
    got = sorted((r["source"], r["window_start"].minute, r["state"], r["previous_state"])
                 for r in logs.alarm_state_changes(w).collect())
    assert got == [("s", 5, "ALARM", "OK"), ("s", 20, "OK", "ALARM"), ("t", 0, "ALARM", None)]


def test_runaway_top_k_with_ties(spark):
    rows = [(i, "a", f"r{i % 3}", _t(0), _t(0), "x", None) for i in range(9)] + [(100, "b", "r9", _t(1), _t(1), "x", None)]
    rows.append((101, "c", "r9", _t(2), _t(2), "x", None))
    df = spark.createDataFrame(rows, LOG_DDL)
    got = [(r["rank"], r["request_id"], r["lines"], r["sources"]) for r in logs.runaway_invocations(df, 3).collect()]
    assert got == [(1, "r0", 3, 1), (2, "r1", 3, 1), (3, "r2", 3, 1)]


def test_incidents_span_neighbouring_windows_with_data(spark):
    # Log lines below are made up for the test.
    lines = spark.createDataFrame([
        (9, "q", None, _t(0, 1), _t(0, 2), "error z", None), (2, "q", "r1", _t(0, 1), _t(0, 3), "error a", None),
        (2, "q", "r1", _t(0, 1), _t(0, 3), "error a", None), (3, "q", "r1", _t(21), _t(21), "Error b", None),
        (4, "q", "r2", _t(30), _t(30), "fine", None), (5, "q", "r2", _t(40), _t(40), "fail", None),
        (6, "f", "r3", _t(1), _t(1), "error", "ok"),
    ], LOG_DDL)
    rules = spark.createDataFrame([("q", "keyword", 300, 1), ("f", "native", 300, 0)], RULES_DDL)
    got = {(r["source"], r["started_at"].minute): (r["ended_at"] and r["ended_at"].minute, *tuple(r)[3:])
           for r in logs.alarm_incidents(lines, rules).collect()}
    assert got == {("q", 0): (30, 2, 3, 1, 2, "error a"), ("q", 40): (None, 1, 1, 1, 5, "fail"), ("f", 0): (None, 1, 0, 0, None, None)}


def test_each_key_is_notified_once(spark, scratch):
    rows = lambda *keys: spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "source string, n int")
    folder = f"{scratch}/notifications"
    assert notify_once(rows("a", "b", "b"), ["source"], folder).count() == 2
    assert notify_once(rows("c", "a"), ["source"], folder).count() == notify_once(rows("a", "c"), ["source"], folder).count() == 3
