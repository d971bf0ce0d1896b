"""The hour-bucket join of passes with forecasts and the wide final table.

A pass matches the forecast of the same ``(city, region, country)`` for the
UTC hour in which the pass starts: ``floor(startutc / 3600) = floor(dt /
3600)``.  The hour is an integer equi-join key, so Spark plans a hash or
sort-merge join (AQE picks broadcast at run time when a side is small) and
never a range or nested-loop join.  The join is inner with exact string
equality and no deduplication: placeholder rows and passes without a forecast
vanish, repeated inputs multiply, and a pass present in several ingestion days
joins once per day.

Only the weather side is restricted to the run date; the pass side is every
ingestion day up to and including it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S
from passcast.functions.timefmt import clock_text, known_zone, local_date, local_time, utc_hour

JOIN_KEYS = ["city", "region", "country"]
FINAL_COLUMNS = [f.name for f in S.FINAL_TABLE.fields]


def hour_bucket_pairs(pass_rows: DataFrame, weather_rows: DataFrame,
                      pass_days_up_to_weather_day: bool = False) -> DataFrame:
    """Pairs (p, w) on location and UTC start hour; columns prefixed ``p_`` / ``w_``.

    With ``pass_days_up_to_weather_day`` (several weather days at once) a pass
    row only pairs with weather days on or after its own ``run_date``.
    """
    p = pass_rows.where(F.col("startutc").isNotNull())
    # Stored rows may bring their hour along, by which they can be bucketed.
    hour = F.col("hour") if "hour" in p.columns else utc_hour("startutc")
    p = p.select(*[F.col(c).alias("p_" + c) for c in p.columns], hour.alias("hour"))
    w = weather_rows.where(F.col("dt").isNotNull())
    w = w.select(*[F.col(c).alias("w_" + c) for c in w.columns], utc_hour("dt").alias("hour"))
    cond = [F.col("p_" + k) == F.col("w_" + k) for k in JOIN_KEYS] + [p["hour"] == w["hour"]]
    if pass_days_up_to_weather_day:
        cond.append(F.col("p_run_date") <= F.col("w_run_date"))
    return p.join(w, cond, "inner")


def _p(c: str):
    return F.col("p_" + c).alias(c)


def _w(c: str):
    return F.col("w_" + c).alias(c)


def hour_bucket_join(pass_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Matched pairs with the epochs and both ingestion dates."""
    pairs = hour_bucket_pairs(pass_rows, weather_rows)
    return pairs.select(
        F.col("p_city").alias("city"), F.col("p_region").alias("region"), F.col("p_country").alias("country"),
        F.col("p_startutc").alias("startutc"), F.col("p_startvisibility").alias("startvisibility"),
        F.col("w_dt").alias("dt"), F.col("p_run_date").alias("pass_run_date"),
        F.col("w_run_date").alias("weather_run_date"),
    )


def pass_weather_table(pass_rows: DataFrame, weather_rows: DataFrame,
                       pass_days_up_to_weather_day: bool = False) -> DataFrame:
    """The wide table: each matched pass with local visible times and the forecast.

    start_* render ``startvisibility`` (not ``startutc``), max_* ``maxutc`` and
    end_* ``endutc``, on a clock in the forecast's own zone; the partition
    columns are the weather side's.
    """
    # The zone is looked up once per forecast hour, before the join, not for each of the three times.
    zoned = weather_rows.withColumn("zone", known_zone("timezone"))
    pairs = hour_bucket_pairs(pass_rows, zoned, pass_days_up_to_weather_day)
    start, peak, end = (clock_text(f"p_{c}", "w_zone") for c in ("startvisibility", "maxutc", "endutc"))
    return pairs.select(
        _p("city"), _p("lat"), _p("lon"), _p("region"), _p("country"), _w("timezone"),
        local_time(start).alias("start_time"), local_date(start).alias("start_date"),
        _p("startaz"), _p("startazcompass"), _p("startel"),
        _p("maxaz"), _p("maxazcompass"), _p("maxel"),
        local_time(peak).alias("max_time"), local_date(peak).alias("max_date"),
        _p("endaz"), _p("endazcompass"),
        local_time(end).alias("end_time"), local_date(end).alias("end_date"),
        _p("mag"), _p("duration"),
        _w("temp"), _w("feels_like"), _w("pressure"), _w("humidity"), _w("dew_point"), _w("clouds"),
        _w("visibility"), _w("wind_speed"), _w("wind_deg"), _w("wind_gust"), _w("pop"),
        _w("main"), _w("description"), _w("rain"), _w("snow"),
        _w("year"), _w("month"), _w("day"),
    )
