"""Queries over the provider response logs: validation, flattening, winners,
daily feed rows, the hour-bucket join and the flagship wide table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions.keys import landing_key as landing_key_expr
from passcast.functions.keys import partition_values
from passcast.functions.timefmt import local_date, local_datetime_text, local_time
from passcast.operators import feeds, join, responses
from passcast.operators.flatten import passes_flatten as flatten_passes
from passcast.operators.flatten import weather_flatten as flatten_weather
from passcast.session import job_root
from passcast.sources.tables import InputTables


def _run_date(tables: InputTables, run_date):
    return run_date if run_date is not None else tables.latest_run_date()


def pass_feed_daily_rows(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows of one run date's passes partition (latest valid response per location)."""
    t = InputTables(spark, tables_dir)
    return feeds.pass_feed_daily(t.read("pass_responses"), _run_date(t, run_date))


def weather_feed_daily_rows(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows of one run date's weather partition (latest valid response per location)."""
    t = InputTables(spark, tables_dir)
    return feeds.weather_feed_daily(t.read("weather_responses"), _run_date(t, run_date))


def passes_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid pass response flattened: one row per pass or a placeholder."""
    t = InputTables(spark, tables_dir)
    return flatten_passes(responses.valid_responses(t.read("pass_responses"), "passes"))


def weather_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid forecast response flattened to one row per hour."""
    t = InputTables(spark, tables_dir)
    return flatten_weather(responses.valid_responses(t.read("weather_responses"), "weather"))


def response_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid provider responses of both feeds with the first reason that applies.

    The responses, bodies included, are written to a dead-letter table
    partitioned by feed; the rows returned are read back from it.
    """
    t = InputTables(spark, tables_dir)
    dead = responses.dead_letters(t.read("pass_responses"), "passes", keep_body=True).unionByName(
        responses.dead_letters(t.read("weather_responses"), "weather", keep_body=True))
    folder = job_root(spark, tables_dir, "response_dead_letters") + "/dead_letters"
    dead.hint("rebalance", "feed").write.mode("overwrite").partitionBy("feed").parquet(folder)
    stored = spark.read.schema(
        "response_id bigint, message_id string, run_date date, city string, region string, status int, "
        "reason string, body string, feed string").parquet(folder)
    return stored.select("feed", "response_id", "message_id", "run_date", "city", "region", "status", "reason")


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning valid response per feed, run date and landing key, and how many it replaced."""
    t = InputTables(spark, tables_dir)
    out = []
    for feed, log in (("passes", "pass_responses"), ("weather", "weather_responses")):
        valid = responses.valid_responses(t.read(log), feed, shape_only=True)
        out.append(responses.latest_with_superseded(valid, feed))
    return out[0].unionByName(out[1])


def landing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition values and landing object name of every distinct response."""
    t = InputTables(spark, tables_dir)
    out = []
    for feed, name in (("passes", "pass_responses"), ("weather", "weather_responses")):
        df = t.read(name).select("response_id", "run_date", "country_code", "region", "city")
        df = df.dropDuplicates(["response_id"])
        out.append(df.select(
            F.lit(feed).alias("feed"), "response_id", *partition_values("run_date"),
            landing_key_expr(feed, "run_date").alias("landing_key"),
        ))
    return out[0].unionByName(out[1])


def run_day_filter(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """All weather responses of one scheduled ingestion day, repeats kept."""
    t = InputTables(spark, tables_dir)
    d = run_date if run_date is not None else t.latest_run_date("weather_responses")
    return t.read("weather_responses").where(F.col("run_date") == F.lit(d))


def local_time_columns(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Each forecast hour of a run date rendered as local date and time in its own zone."""
    rows = weather_feed_daily_rows(spark, tables_dir, run_date)
    text = local_datetime_text("dt", "timezone")
    return rows.select("city", "region", "dt", "timezone",
                       local_date(text).alias("local_date"), local_time(text).alias("local_time"))


def joined_inputs(tables: InputTables, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """The pass and forecast rows that the wide table of a run date joins."""
    log = tables.read("weather_responses")
    passes = feeds.passes_near_forecasts(tables.read("pass_responses"), feeds.forecast_times(log, run_date), run_date)
    return passes, feeds.weather_feed_rows(log, run_date=run_date)


def _join_inputs(spark: SparkSession, tables_dir: str, run_date):
    t = InputTables(spark, tables_dir)
    d = _run_date(t, run_date)
    return joined_inputs(t, d)


def hour_bucket_join(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Passes of every ingestion day up to the run date matched with that date's forecast hours."""
    return join.hour_bucket_join(*_join_inputs(spark, tables_dir, run_date))


def pass_weather_table(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The flagship wide table of a run date: passes, local visible times and forecast."""
    return join.pass_weather_table(*_join_inputs(spark, tables_dir, run_date))
