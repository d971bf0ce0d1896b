"""What became of the data: which stage lost a location, and what the tables' columns hold."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast.schemas import PARTITION_COLUMNS

PLACE = ["city", "region", "country"]


def location_run_trace(city_list: DataFrame, run_dates: list[dt.date], pass_responses: DataFrame, weather_responses: DataFrame,
                       pass_rows: DataFrame, weather_rows: DataFrame, final_rows: DataFrame) -> DataFrame:
    """For every listed location and run date the first stage that lost it, or ``joined``.

    All inputs but the list have ``run_date``.  Each is reduced to one row per
    location and run date before they meet, so a location that is fetched all
    day long weighs no more than others.
    """
    seen = None
    for rows, marks in ((final_rows, {"joined": F.lit(True)}), (pass_responses, {"passes_called": F.lit(True)}),
                        (weather_responses, {"weather_called": F.lit(True)}), (weather_rows, {"has_weather": F.lit(True)}),
                        (pass_rows, {"has_passes": F.lit(True), "has_times": F.col("startutc").isNotNull()})):
        own = rows.select(*PLACE, "run_date", *(mark.alias(name) for name, mark in marks.items()))
        seen = own if seen is None else seen.unionByName(own, allowMissingColumns=True)
    flags = [c for c in seen.columns if c not in (*PLACE, "run_date")]
    found = seen.groupBy(*PLACE, "run_date").agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags))
    listed = city_list.select(*PLACE).distinct().withColumn("run_date", F.explode(F.lit(run_dates).cast("array<date>")))
    has = lambda flag: F.coalesce(F.col(flag), F.lit(False))
    outcome = (F.when(has("joined"), "joined").when(~has("passes_called"), "passes_not_called").when(~has("has_passes"), "passes_invalid")
               .when(~has("weather_called"), "weather_not_called").when(~has("has_weather"), "weather_invalid")
               .when(~has("has_times"), "no_pass").otherwise("outside_forecast"))
    return listed.join(found, [*PLACE, "run_date"], "left").select(*PLACE, "run_date", outcome.alias("outcome"))


def column_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct values and the span of numbers per run date and column.

    Rain and snow are profiled by their amount.  Values are counted per value
    first, so distinct counts are exact and no task gets a whole column.
    """
    cells = []
    for field in rows.schema.fields:
        if field.name in (*PARTITION_COLUMNS, "run_date"):
            continue
        value = F.col(field.name)[field.dataType.names[0]] if isinstance(field.dataType, T.StructType) else F.col(field.name)
        number = F.lit(None) if isinstance(field.dataType, T.StringType) else value
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), number.cast("double").alias("number")))
    counted = (rows.select("run_date", F.inline(F.array(*cells))).groupBy("run_date", "column_name", "value")
               .agg(F.count(F.lit(1)).alias("n"), F.max("number").alias("number")))
    return counted.groupBy(F.lit(table_name).alias("table_name"), "run_date", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("number").alias("min_value"), F.max("number").alias("max_value"))
