"""The outlook: every predicted pass once, with the newest forecast for its start hour.

A pass is predicted again on each run date, and its hour is forecast again; the
latest run date that holds them counts.  Aggregations are in two levels, by run
date and then over run dates, so a place with very many rows is combined before
it is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.functions.timefmt import utc_hour

PLACE = ["city", "region", "country"]
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799  # of the years 1 to 9999


def _latest(rows: DataFrame, keys: list[str], values: list[str], day: str) -> DataFrame:
    """Per key the greatest values of the latest run date that holds it."""
    daily = rows.groupBy(*keys, "run_date").agg(*(F.max(v).alias(v) for v in values))
    return daily.groupBy(*keys).agg(F.max_by(F.struct(F.col("run_date").alias(day), *values), "run_date").alias("v")).select(*keys, "v.*")


def pass_outlook(pass_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """One row per place and pass start; forecast columns are NULL where no forecast covers the hour.

    Both inputs are feed rows with ``run_date``.  Rows without a place or start
    time are left out.
    """
    passes = _latest(pass_rows.dropna(subset=[*PLACE, "startutc"]), [*PLACE, "startutc"], ["maxel", "mag"], "pass_run_date")
    hours = _latest(weather_rows.withColumn("hour", utc_hour("dt")), [*PLACE, "hour"], ["temp", "clouds", "main"], "forecast_run_date")
    return (passes.withColumn("hour", utc_hour("startutc")).join(hours, [*PLACE, "hour"], "left")
            .select(*PLACE, "startutc", "pass_run_date", "maxel", "mag", "forecast_run_date", "temp", "clouds", "main"))


def period_pass_report(outlook: DataFrame) -> DataFrame:
    """Passes, places and mean cloud cover per week and per month, country and region.

    Each pass counts in the week (from Monday) and the month of the UTC date on
    which it starts; starts outside the years 1 to 9999 are left out.
    """
    date = F.date_from_unix_date(F.floor(F.col("startutc") / 86_400).cast("int"))
    dated = outlook.where(F.col("startutc").between(FIRST_SECOND, LAST_SECOND)).withColumn("date", date)
    dated = dated.withColumns({"week": F.date_sub("date", F.weekday("date")), "month": F.trunc("date", "month")})
    week, month, place = F.col("week"), F.col("month"), [F.col("country"), F.col("region")]
    counted = dated.groupingSets([[week, *place], [month, *place]], week, month, *place).agg(
        F.grouping("week").alias("by_month"),
        F.count(F.lit(1)).alias("passes"),
        F.count_distinct("city").alias("locations"),
        F.count("forecast_run_date").alias("forecast_passes"),
        F.avg("clouds").alias("mean_clouds"))
    by_month = F.col("by_month") == 1
    return counted.select(F.when(by_month, "month").otherwise("week").alias("period"),
                          F.when(by_month, F.col("month")).otherwise(F.col("week")).alias("period_start"),
                          "country", "region", "passes", "locations", "forecast_passes", "mean_clouds")
