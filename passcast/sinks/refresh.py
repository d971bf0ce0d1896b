"""Bring published tables up to date, rewriting only the day partitions whose rows differ.

``refresh_tables`` follows responses that arrived after a load: the days that
they touch are worked out again, compared with what is published, and passed on
to the final table's days that join the changed rows.  ``repair_days`` finds
partitions that hold anything but their expected rows, for example after a
repeated append, by checksums that ignore the order of rows but count repeats.
"""

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S
from passcast.functions.timefmt import utc_hour
from passcast.operators import feeds
from passcast.operators.join import JOIN_KEYS, pass_weather_table
from passcast.operators.responses import valid_responses
from passcast.sinks.loads import table_day
from passcast.sinks.warehouse import TABLE_SCHEMAS, Warehouse, days_filter


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of both with ``held_before`` and ``held_after``, how often each has them; NULL equals NULL."""
    columns = before.columns
    sided = before.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("a")))
    return sided.groupBy(*columns).agg(F.sum("b").alias("held_before"), F.sum("a").alias("held_after"))


def count_differences(compared: DataFrame) -> DataFrame:
    """Rows before and after, removed and added, per run date of ``row_differences`` over table rows."""
    gone = F.col("held_before") - F.col("held_after")
    return compared.groupBy(table_day().alias("run_date")).agg(
        F.sum("held_before").alias("rows_before"), F.sum("held_after").alias("rows_after"),
        F.sum(F.greatest(gone, F.lit(0))).alias("rows_removed"), F.sum(F.greatest(-gone, F.lit(0))).alias("rows_added"))


def refresh_days(wh: Warehouse, name: str, rows: DataFrame, days) -> tuple[DataFrame, DataFrame]:
    """Replace those of the ``days`` whose partition differs from ``rows``.

    Returns the changed days with their counts, and the rows that came or went.
    Everything is compared and written from one stored copy of ``rows``.
    """
    spark, folder = wh.spark, wh.path("refreshed", uuid.uuid4().hex)
    wh.ensure_table(name)
    columns = [f.name for f in TABLE_SCHEMAS[name].fields]
    rows.select(*columns).write.partitionBy(*S.PARTITION_COLUMNS).parquet(f"{folder}/rows")
    fresh = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/rows")
    compared = row_differences(spark.table(wh.table(name)).where(days_filter(days)).select(*columns), fresh)
    compared.where("held_before != held_after").write.parquet(f"{folder}/changed_rows")
    changed_rows = spark.read.parquet(f"{folder}/changed_rows")
    changed = sorted(r[0] for r in changed_rows.select(table_day()).distinct().collect())
    counts = count_differences(compared).where(F.col("run_date").isin(changed) if changed else F.lit(False))
    counts.select(F.lit(name).alias("table_name"), "*").write.parquet(f"{folder}/counts")
    if changed:
        wh.overwrite_days(name, fresh.where(days_filter(changed)), changed)
    return spark.read.parquet(f"{folder}/counts"), changed_rows


def refresh_tables(pass_responses: DataFrame, weather_responses: DataFrame, loaded_until: dt.datetime, wh: Warehouse) -> DataFrame:
    """Refresh the three tables with the responses fetched after ``loaded_until``, an aware time.

    The tables must hold what the daily loads give from all earlier responses.
    Returns one row per table and run date whose rows changed, with the numbers
    of rows before, after, removed and added.
    """
    moment = F.timestamp_micros(F.lit(int(loaded_until.timestamp() * 1_000_000)))
    logs = {"passes": (pass_responses, feeds.pass_feed_rows), "weather": (weather_responses, feeds.weather_feed_rows)}
    reports, changes = [], {}
    for name, (log, rows_of) in logs.items():
        late = valid_responses(log.where(F.col("fetched_at") > moment), name, shape_only=True)
        days = sorted(r[0] for r in late.where("run_date is not null").select("run_date").distinct().collect())
        counts, changes[name] = refresh_days(wh, name, rows_of(log, dates=days), days)
        reports.append(counts)
    days = _final_days_of(wh, changes["passes"], changes["weather"])
    reports.append(refresh_days(wh, "final", final_rows(wh, days), days)[0])
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def _final_days_of(wh: Warehouse, passes: DataFrame, weather: DataFrame) -> list[dt.date]:
    """Run dates whose final rows can change: their forecasts did, or they cover the hour of a pass that came or went."""
    starts = passes.where("startutc is not null").select(
        *JOIN_KEYS, utc_hour("startutc").alias("hour"), table_day().alias("pass_date")).distinct()
    forecasts = wh.spark.table(wh.table("weather")).select(*JOIN_KEYS, utc_hour("dt").alias("hour"), table_day().alias("run_date"))
    met = forecasts.join(starts, [*JOIN_KEYS, "hour"]).where("pass_date <= run_date").select("run_date")
    return sorted(r[0] for r in met.union(weather.select(table_day())).distinct().collect())


def final_rows(wh: Warehouse, days) -> DataFrame:
    """Final table rows of some run dates from the published passes and weather tables."""
    passes = wh.spark.table(wh.table("passes")).withColumn("run_date", table_day())
    weather = wh.spark.table(wh.table("weather")).where(days_filter(days)).withColumn("run_date", table_day())
    first, last = weather.agg(F.min(utc_hour("dt")), F.max(utc_hour("dt"))).first()
    inside = F.col("startutc").between(int(first) * 3600, int(last) * 3600 + 3599) if first is not None else F.lit(False)
    return pass_weather_table(passes.where(inside), weather, pass_days_up_to_weather_day=True)


def day_checksums(rows: DataFrame) -> DataFrame:
    """Number of rows and two sums of row hashes per day partition: equal only for the same rows as often."""
    columns = [c for c in rows.columns if c not in S.PARTITION_COLUMNS]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))
    return rows.groupBy(*S.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), total(1).alias("first"), total(2).alias("second"))


def repair_days(wh: Warehouse, name: str, expected: Callable[[list | None], DataFrame]) -> DataFrame:
    """Rebuild the partitions whose rows, repeats counted, are not the expected ones.

    ``expected(days)`` gives the table rows of some run dates, or of all for
    None; only damaged days are asked for again.  Returns ``run_date``,
    ``rows_before``, ``rows_after`` and ``repaired`` for every day that has or
    should have rows.
    """
    wh.ensure_table(name)
    held, wanted = day_checksums(wh.spark.table(wh.table(name))), day_checksums(expected(None))
    equal = held["rows"].eqNullSafe(wanted["rows"]) & held["first"].eqNullSafe(wanted["first"]) & held["second"].eqNullSafe(wanted["second"])
    same = [held[c] == wanted[c] for c in S.PARTITION_COLUMNS]
    day = F.to_date(F.concat_ws("-", *(F.coalesce(held[c], wanted[c]) for c in S.PARTITION_COLUMNS)))
    compared = held.join(wanted, same, "full").select(
        day.alias("run_date"), F.coalesce(held["rows"], F.lit(0)).alias("rows_before"),
        F.coalesce(wanted["rows"], F.lit(0)).alias("rows_after"), (~equal).alias("repaired"))
    found = compared.collect()  # one row per day partition
    damaged = sorted(r["run_date"] for r in found if r["repaired"])
    if damaged:
        wh.overwrite_days(name, expected(damaged), damaged)
    return wh.spark.createDataFrame(found, compared.schema)
