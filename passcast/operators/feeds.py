"""Daily feed rows: the content of one run date's partition of the passes and
weather tables.

Per run date and landing key the latest valid response wins; its flattened
rows are the partition's rows.  Coordinates of the pass table are the request's
text read as decimals; those of the weather table are the response's numbers.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S
from passcast.functions.keys import partition_values
from passcast.functions.text import decimal_or_null
from passcast.operators.flatten import explode_hours, explode_passes
from passcast.operators.responses import latest_valid, valid_responses

PASSES_COLUMNS = [f.name for f in S.PASSES_TABLE.fields]
WEATHER_COLUMNS = [f.name for f in S.WEATHER_TABLE.fields]


def on_run_dates(responses: DataFrame, run_date=None, until=None, dates=None) -> DataFrame:
    """Restrict a response log to run dates: one date, all dates up to one, or a set."""
    if run_date is not None:
        responses = responses.where(F.col("run_date") == F.lit(run_date))
    if until is not None:
        responses = responses.where(F.col("run_date") <= F.lit(until))
    if dates is not None:
        responses = responses.where(F.col("run_date").isin(list(dates)))
    return responses


def winning(responses: DataFrame, feed: str, starts: tuple[int, int] | None = None,
            facts: dict[str, Column] | None = None) -> DataFrame:
    """Winning valid responses per (run_date, landing key), parsed.

    With ``starts`` only passes that start between two epochs are carried along;
    with ``facts``, only these values of the parsed bodies.
    """
    carry = ["response_id", "fetched_at", "country", "latitude", "longitude", "message_id"]
    valid = valid_responses(responses, feed)
    if facts is not None:
        return latest_valid(valid.withColumns(facts), [*carry, *facts])
    carry.append("parsed")
    if starts is not None:
        inside = F.filter("parsed.passes", lambda p: p["startUTC"].between(*starts))
        valid = valid.withColumn("parsed", F.col("parsed").withField("passes", inside))
    return latest_valid(valid, carry)


def pass_rows_of_winners(winners: DataFrame) -> DataFrame:
    """Pass table rows (with ``run_date`` and ``response_id``) of winning responses."""
    located = winners.select(
        "run_date", "response_id", "country_code", "city", "region", "country",
        decimal_or_null("latitude").alias("lat"), decimal_or_null("longitude").alias("lon"), "parsed",
    )
    rows = explode_passes(located, ["run_date", "response_id", "country_code", "city", "lat", "lon", "region", "country"])
    return rows.select("run_date", "response_id", "country_code", *PASSES_COLUMNS[:-3], *partition_values("run_date"))


def weather_rows_of_winners(winners: DataFrame) -> DataFrame:
    """Weather table rows (with ``run_date`` and ``response_id``) of winning responses."""
    rows = explode_hours(winners, ["run_date", "response_id", "country_code", "city", "region", "country"])
    return rows.select("run_date", "response_id", "country_code", *WEATHER_COLUMNS[:-3], *partition_values("run_date"))


def pass_feed_rows(pass_responses: DataFrame, run_date: dt.date | None = None,
                   until: dt.date | None = None, dates=None) -> DataFrame:
    """Pass table rows for the selected run dates, with ``run_date`` kept."""
    return pass_rows_of_winners(winning(on_run_dates(pass_responses, run_date, until, dates), "passes"))


def weather_feed_rows(weather_responses: DataFrame, run_date: dt.date | None = None,
                      until: dt.date | None = None, dates=None) -> DataFrame:
    """Weather table rows for the selected run dates, with ``run_date`` kept."""
    return weather_rows_of_winners(winning(on_run_dates(weather_responses, run_date, until, dates), "weather"))


def forecast_times(weather_responses: DataFrame, run_date: dt.date) -> DataFrame:
    """``dt`` of all forecast hours of a run date, superseded ones too; only these are read from the bodies."""
    valid = valid_responses(on_run_dates(weather_responses, run_date), "weather", shape_only=True)
    return valid.select(F.explode("parsed.hourly.dt").alias("dt"))


def passes_near_forecasts(pass_responses: DataFrame, forecasts: DataFrame, run_date: dt.date) -> DataFrame:
    """Pass rows of all run dates up to one that can meet that date's forecasts.

    The pass history is long and the forecasts cover about two days, so the
    span of the ``forecasts`` (rows with ``dt``) is looked up first; passes
    outside it are dropped while they are parsed, before anything is shuffled.
    """
    first, last = forecasts.agg(F.min("dt"), F.max("dt")).first()
    history = on_run_dates(pass_responses, until=run_date)
    if first is None:
        return pass_rows_of_winners(winning(history.limit(0), "passes"))
    return pass_rows_of_winners(winning(history, "passes", (first // 3600 * 3600, last // 3600 * 3600 + 3599)))


def pass_feed_daily(pass_responses: DataFrame, run_date: dt.date) -> DataFrame:
    """The rows of one run date's passes partition, in table column order."""
    return pass_feed_rows(pass_responses, run_date=run_date).select(*PASSES_COLUMNS)


def weather_feed_daily(weather_responses: DataFrame, run_date: dt.date) -> DataFrame:
    """The rows of one run date's weather partition, in table column order."""
    return weather_feed_rows(weather_responses, run_date=run_date).select(*WEATHER_COLUMNS)
