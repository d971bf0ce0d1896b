"""Operational reports: provider call health, quotas, late fetches, forecast
drift and coverage, pass statistics and sketches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.operators import feeds, join, outlook, reports, tracing
from passcast.operators.flatten import passes_flatten
from passcast.operators.responses import latest_with_superseded, valid_responses
from passcast.plans.feeds import joined_inputs
from passcast.sinks.loads import table_day
from passcast.sources.tables import InputTables

LOGS = {"passes": "pass_responses", "weather": "weather_responses"}


def fetch_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider calls per feed and run date: ok, HTTP errors, bad bodies, retried, late."""
    t = InputTables(spark, tables_dir)
    return reports.fetch_health(t.read(LOGS["passes"]), "passes").unionByName(
        reports.fetch_health(t.read(LOGS["weather"]), "weather"))


def api_quota_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per UTC hour (passes) and UTC day (weather) against each provider's quota."""
    t = InputTables(spark, tables_dir)
    return reports.quota_usage(t.read(LOGS["passes"]), "passes", 3600, reports.PASS_QUOTA_PER_HOUR).unionByName(
        reports.quota_usage(t.read(LOGS["weather"]), "weather", 86400, reports.WEATHER_QUOTA_PER_DAY))


def late_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider calls made on a later UTC day than their run date."""
    t = InputTables(spark, tables_dir)
    return reports.late_fetches(t.read(LOGS["passes"]), "passes").unionByName(
        reports.late_fetches(t.read(LOGS["weather"]), "weather"))


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning forecasts answered for other coordinates than requested."""
    t = InputTables(spark, tables_dir)
    return reports.coordinate_drift(t.read(LOGS["weather"]))


def pass_count_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered against reported pass counts of winning pass responses."""
    t = InputTables(spark, tables_dir)
    return reports.pass_count_consistency(t.read(LOGS["passes"]))


def weather_condition_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hours with several conditions or none, per run date."""
    t = InputTables(spark, tables_dir)
    return reports.weather_condition_gaps(t.read(LOGS["weather"]))


def epoch_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened passes with epochs beyond the 32-bit range."""
    t = InputTables(spark, tables_dir)
    return reports.epoch_range_check(passes_flatten(valid_responses(t.read(LOGS["passes"]), "passes")))


def repeated_pass_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes present in more than one ingestion day."""
    t = InputTables(spark, tables_dir)
    return reports.repeated_pass_fetches(feeds.pass_feed_rows(t.read(LOGS["passes"])))


def forecast_horizon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours held and missing per location and daily forecast snapshot."""
    t = InputTables(spark, tables_dir)
    return reports.forecast_horizon_coverage(feeds.weather_feed_rows(t.read(LOGS["weather"])))


def forecast_revision_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature changes of one place and hour between daily snapshots."""
    t = InputTables(spark, tables_dir)
    return reports.forecast_revision_drift(feeds.weather_feed_rows(t.read(LOGS["weather"])))


def forecast_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per country and run date."""
    t = InputTables(spark, tables_dir)
    return reports.forecast_temperature_quantiles(feeds.weather_feed_rows(t.read(LOGS["weather"])))


def approx_location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct locations per feed and run date."""
    t = InputTables(spark, tables_dir)
    out = []
    for name in ("passes", "weather"):
        log = t.read(LOGS[name])
        # Every valid response gives its location a row, so only the shape of the bodies is read.
        out.append(reports.approx_locations(valid_responses(log, name, shape_only=True), log.select("run_date").distinct(), name))
    return out[0].unionByName(out[1])


def _final(spark, tables_dir, run_date):
    t = InputTables(spark, tables_dir)
    d = run_date if run_date is not None else t.latest_run_date()
    return join.pass_weather_table(*joined_inputs(t, d))


def best_pass_per_location(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Each location's best-viewing pass of a run date."""
    return reports.best_pass_per_location(_final(spark, tables_dir, run_date))


def condition_at_pass_summary(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Passes per country and forecast condition of a run date, with mean cloud cover."""
    return reports.condition_at_pass_summary(_final(spark, tables_dir, run_date))


def coverage_set_diff(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Listed locations without a winning response and responded locations not listed."""
    t = InputTables(spark, tables_dir)
    d = run_date if run_date is not None else t.latest_run_date()
    loaded = []
    for name in ("passes", "weather"):
        log = t.read(LOGS[name]).where(F.col("run_date") == F.lit(d))
        loaded.append(latest_with_superseded(valid_responses(log, name, shape_only=True), name)
                      .select("feed", "city", "region"))
    return reports.coverage_set_diff(t.read("city_list"), loaded[0].unionByName(loaded[1]))


def json_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON value types per element field of the pass and forecast arrays."""
    t = InputTables(spark, tables_dir)
    out = [reports.json_type_drift(valid_responses(t.read(LOGS[f]), f, shape_only=True), f) for f in LOGS]
    return out[0].unionByName(out[1])


API_QUOTA_USAGE_SQL = """
WITH c AS (
  SELECT DISTINCT ON (response_id) 'passes' AS feed, date_trunc('hour', timezone('UTC', fetched_at)) AS p
  FROM pass_responses
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (response_id) 'weather' AS feed, date_trunc('day', timezone('UTC', fetched_at)) AS p
  FROM weather_responses)
)
SELECT feed, p AS period_start, count(*)::BIGINT AS calls, 1000 AS quota, count(*) > 1000 AS over_quota
FROM c GROUP BY feed, p
"""

LATE_FETCH_REPORT_SQL = """
WITH c AS (
  SELECT DISTINCT ON (response_id) 'passes' AS feed, response_id, run_date, fetched_at FROM pass_responses
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (response_id) 'weather' AS feed, response_id, run_date, fetched_at FROM weather_responses)
)
SELECT feed, response_id, run_date, timezone('UTC', fetched_at) AS fetched_at,
       CAST(CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS INTEGER) AS days_late
FROM c WHERE CAST(timezone('UTC', fetched_at) AS DATE) > run_date
"""


def pass_visibility_local_hour(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Passes of a run date per country and local clock hour in which they become visible."""
    return reports.pass_visibility_local_hour(_final(spark, tables_dir, run_date))


def pass_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every predicted pass once, from its latest run date, with the newest forecast for its start hour."""
    t = InputTables(spark, tables_dir)
    return outlook.pass_outlook(feeds.pass_feed_rows(t.read(LOGS["passes"])), feeds.weather_feed_rows(t.read(LOGS["weather"])))


def period_pass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes and the cloud cover forecast for them per week and month, country and region."""
    return outlook.period_pass_report(pass_outlook(spark, tables_dir))


def _all_table_rows(tables: InputTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of the passes, weather and final tables of every run date."""
    passes, weather = feeds.pass_feed_rows(tables.read(LOGS["passes"])), feeds.weather_feed_rows(tables.read(LOGS["weather"]))
    final = join.pass_weather_table(passes, weather, pass_days_up_to_weather_day=True)
    return passes, weather, final.withColumn("run_date", table_day())


def location_run_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every listed location reached the wide table on each run date and, if not, which stage lost it."""
    t = InputTables(spark, tables_dir)
    logs = [t.read(LOGS["passes"]), t.read(LOGS["weather"])]
    days = logs[0].select("run_date").union(logs[1].select("run_date")).distinct().dropna().collect()
    return tracing.location_run_trace(t.read("city_list"), sorted(r[0] for r in days), *logs, *_all_table_rows(t))


def column_profile_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and number range of every column of the three tables per run date."""
    passes, weather, final = _all_table_rows(InputTables(spark, tables_dir))
    own = [tracing.column_profile(rows.select(*columns, "run_date"), name) for name, rows, columns in (
        ("passes", passes, feeds.PASSES_COLUMNS), ("weather", weather, feeds.WEATHER_COLUMNS), ("final", final, join.FINAL_COLUMNS))]
    return own[0].unionByName(own[1]).unionByName(own[2])
