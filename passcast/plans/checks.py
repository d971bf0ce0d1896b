"""Daily data checks of the passes, weather and final tables of a run date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passcast.operators import feeds, join, quality
from passcast.operators.responses import valid_responses
from passcast.plans.feeds import joined_inputs
from passcast.session import job_root
from passcast.sources.tables import InputTables


def _inputs(spark, tables_dir, run_date):
    t = InputTables(spark, tables_dir)
    d = run_date if run_date is not None else t.latest_run_date()
    return t, d


def expected_locations(t: InputTables) -> int:
    """Expected location count: the number of location list lines, repeats included."""
    return t.read("city_list").count()


def location_coverage_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                            expected: int | None = None) -> DataFrame:
    """Distinct (city, region) of the day's passes and weather rows against the list size.

    Every valid response gives its location at least one row, so only the shape of the bodies is read.
    """
    t, d = _inputs(spark, tables_dir, run_date)
    e = expected if expected is not None else expected_locations(t)
    p, w = (quality.coverage(valid_responses(feeds.on_run_dates(t.read(log), d), feed, shape_only=True), feed, e)
            for log, feed in (("pass_responses", "passes"), ("weather_responses", "weather")))
    return p.unionByName(w)


def passes_duplicate_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Repeated (city, region, startutc) keys of the day's passes rows."""
    t, d = _inputs(spark, tables_dir, run_date)
    return quality.duplicates(feeds.pass_feed_daily(t.read("pass_responses"), d), quality.PASSES_KEY)


def weather_duplicate_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Repeated (city, region, dt) keys of the day's weather rows."""
    t, d = _inputs(spark, tables_dir, run_date)
    return quality.duplicates(feeds.weather_feed_daily(t.read("weather_responses"), d), quality.WEATHER_KEY)


def _final_rows(t: InputTables, d):
    return join.pass_weather_table(*joined_inputs(t, d))


def final_duplicate_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Repeated (city, region, start_time) keys of the day's final rows."""
    t, d = _inputs(spark, tables_dir, run_date)
    return quality.duplicates(_final_rows(t, d), quality.FINAL_KEY)


def passes_null_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows of the day's passes missing a required value, per (city, region, startutc)."""
    t, d = _inputs(spark, tables_dir, run_date)
    rows = feeds.pass_feed_daily(t.read("pass_responses"), d)
    return quality.null_groups(rows, quality.PASSES_KEY, quality.PASSES_REQUIRED)


def weather_null_check(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """First three (city, region, dt) groups of the day's weather with a missing value, and the total."""
    t, d = _inputs(spark, tables_dir, run_date)
    rows = feeds.weather_feed_daily(t.read("weather_responses"), d)
    return quality.first_null_groups(rows, quality.WEATHER_KEY, quality.weather_required(rows.columns))


def daily_quality_suite(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                        expected: int | None = None, raise_on_failure: bool = False) -> DataFrame:
    """All seven checks of a run date with a verdict each; every check runs even after a failure.

    The first violations of each check are written as JSON next to each other
    under the job's shared folder, one folder per run date, table and check.

    The day's rows of the three tables feed the verdicts and the samples, so
    they are kept for the duration of the suite; pass history is never kept.
    """
    t, d = _inputs(spark, tables_dir, run_date)
    e = expected if expected is not None else expected_locations(t)
    pass_log = t.read("pass_responses")
    weather_rows = feeds.weather_feed_rows(t.read("weather_responses"), run_date=d).persist()
    passes = feeds.pass_feed_daily(pass_log, d).persist()
    final = join.pass_weather_table(feeds.passes_near_forecasts(pass_log, weather_rows, d), weather_rows).persist()
    try:
        weather = weather_rows.select(*feeds.WEATHER_COLUMNS)
        report, samples = quality.run_suite(passes, weather, final, e)
        folder = f"{job_root(spark, tables_dir, 'daily_quality_suite')}/samples/run_date={d}"
        for (table_name, check_name), sample in samples.items():
            sample.write.mode("overwrite").json(f"{folder}/{table_name}/{check_name}")
        if raise_on_failure:
            quality.require_passed(report)
    finally:
        for rows in (final, passes, weather_rows):
            rows.unpersist()
    return report


def quality_report_samples(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                           limit: int = 100) -> DataFrame:
    """Up to ``limit`` violations per check of a run date, ordered by key with NULLs first.

    The key columns differ between checks, so each sample row carries its key
    as JSON text (NULL parts written as null) and the violation count.
    """
    t, d = _inputs(spark, tables_dir, run_date)
    passes = feeds.pass_feed_daily(t.read("pass_responses"), d)
    weather = feeds.weather_feed_daily(t.read("weather_responses"), d)
    return quality.sample_rows(passes, weather, _final_rows(t, d), limit)
