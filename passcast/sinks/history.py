"""The pass history stored for its join with forecasts.

The final load joins every day's forecasts with all passes so far.  In this
table the passes are bucketed by the join's keys (place and UTC start hour), so
Spark joins them where they lie and shuffles only the day's forecasts, however
long the history grows.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast import schemas as S
from passcast.functions.timefmt import utc_hour
from passcast.operators.join import JOIN_KEYS, pass_weather_table
from passcast.sinks.loads import publish_final_day, table_day, weather_rows_of
from passcast.sinks.warehouse import Warehouse, days_filter

BUCKETS = 64
TABLE = "pass_history"
KEYS = [*JOIN_KEYS, "hour"]
COLUMNS = T.StructType([*(f for f in S.PASSES_TABLE.fields if f.name not in S.PARTITION_COLUMNS), T.StructField("hour", T.LongType())])


def ensure_history(wh: Warehouse, buckets: int = BUCKETS) -> str:
    """Create the history table if absent; ``buckets`` should suit the size of a year or so of passes."""
    wh.ensure_table("passes")  # also creates the database
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.table(TABLE)} ({S.ddl(COLUMNS)}, run_date DATE) USING parquet "
                 f"PARTITIONED BY (run_date) CLUSTERED BY ({', '.join(KEYS)}) INTO {buckets} BUCKETS "
                 f"LOCATION '{wh.path('tables', TABLE)}'")
    return wh.table(TABLE)


def add_to_history(wh: Warehouse, days: list[dt.date], buckets: int = BUCKETS) -> None:
    """Replace run dates of the history by what the passes table holds for them.  Passes without a start can't join."""
    table = ensure_history(wh, buckets)
    passes = wh.spark.table(wh.table("passes")).where(days_filter(days)).where("startutc is not null")
    rows = passes.withColumns({"hour": utc_hour("startutc"), "run_date": table_day()}).select(*COLUMNS.names, "run_date")
    for day in days:
        # One task writes each bucket, as the table's buckets and the shuffle use the same hash.
        view = rows.where(F.col("run_date") == F.lit(day)).drop("run_date").repartition(buckets, *KEYS)
        wh.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run_date = DATE'{day}') SELECT * FROM {{rows}}", rows=view)


def missing_days(wh: Warehouse, until: dt.date) -> list[dt.date]:
    """Published days up to ``until`` that the history lacks."""
    ensure_history(wh)
    listed = {r[0] for r in wh.listed_partitions("passes").select(table_day()).collect()}
    held = {dt.date.fromisoformat(r[0].removeprefix("run_date=")) for r in wh.spark.sql(f"SHOW PARTITIONS {wh.table(TABLE)}").collect()}
    return sorted(day for day in listed - held if day <= until)


def joined_with_history(wh: Warehouse, day: dt.date) -> DataFrame:
    """Final table rows of a run date: its forecasts and the history up to it."""
    weather = weather_rows_of(wh, day)
    first, last = weather.agg(F.min(utc_hour("dt")), F.max(utc_hour("dt"))).first()
    inside = F.col("hour").between(first, last) if first is not None else F.lit(False)
    passes = wh.spark.table(ensure_history(wh)).where(F.col("run_date") <= F.lit(day)).where(inside)
    return pass_weather_table(passes, weather)


def load_final_from_history(wh: Warehouse, day: dt.date) -> DataFrame:
    """Final load of a day whose passes and forecasts are published and whose passes are in the history."""
    return publish_final_day(joined_with_history(wh, day), day, wh)
