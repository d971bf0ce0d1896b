"""Operational reports over the response logs and the daily feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.functions.text import decimal_or_null
from passcast.functions.timefmt import MICROS_PER_SECOND, utc_date
from passcast.operators.feeds import winning
from passcast.operators.responses import with_validity

EPOCH32_MAX = 2147483647
PASS_QUOTA_PER_HOUR = 1000
WEATHER_QUOTA_PER_DAY = 1000
# Theta sketch size (log2 of nominal entries): exact below 16384 distinct
# values, relative standard error about 0.8% above.
THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10000


def fetch_health(responses: DataFrame, feed: str) -> DataFrame:
    """Per run date: calls, valid, HTTP errors, unusable bodies, retried and late calls."""
    checked = with_validity(responses, feed, shape_only=True).select(
        "response_id", "run_date", "status", "attempt", "fetched_at", "reason")
    calls = checked.dropDuplicates(["response_id"])
    return calls.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_if(F.col("reason") == "http_status").alias("http_errors"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "http_status")).alias("bad_bodies"),
        F.count_if(F.col("attempt") > 1).alias("retried"),
        F.count_if(utc_date("fetched_at") > F.col("run_date")).alias("late"),
    ).select(F.lit(feed).alias("feed"), "run_date", "calls", "ok", "http_errors", "bad_bodies", "retried", "late")


def quota_usage(responses: DataFrame, feed: str, period_seconds: int, quota: int) -> DataFrame:
    """Calls per epoch-aligned UTC period against the provider quota."""
    period_us = period_seconds * MICROS_PER_SECOND
    calls = responses.select("response_id", "fetched_at").dropDuplicates(["response_id"])
    start = F.timestamp_micros(F.floor(F.unix_micros("fetched_at") / F.lit(period_us)) * F.lit(period_us))
    agg = calls.groupBy(start.alias("period_start")).agg(F.count(F.lit(1)).alias("calls"))
    return agg.select(
        F.lit(feed).alias("feed"), "period_start", "calls", F.lit(quota).alias("quota"),
        (F.col("calls") > F.lit(quota)).alias("over_quota"),
    )


def late_fetches(responses: DataFrame, feed: str) -> DataFrame:
    """Calls made on a UTC day after their scheduled run date."""
    calls = responses.select("response_id", "run_date", "fetched_at").dropDuplicates(["response_id"])
    fetched_day = utc_date("fetched_at")
    return calls.where(fetched_day > F.col("run_date")).select(
        F.lit(feed).alias("feed"), "response_id", "run_date", "fetched_at",
        F.datediff(fetched_day, F.col("run_date")).alias("days_late"),
    )


def coordinate_drift(weather_responses: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Winning forecasts answered for coordinates other than those requested."""
    winners = winning(weather_responses, "weather", facts={"response_lat": F.col("parsed.lat"), "response_lon": F.col("parsed.lon")})
    rows = winners.select(
        "response_id", "run_date", "city", "region",
        decimal_or_null("latitude").alias("request_lat"), decimal_or_null("longitude").alias("request_lon"),
        "response_lat", "response_lon",
    )
    complete = (F.col("request_lat").isNotNull() & F.col("request_lon").isNotNull()
                & F.col("response_lat").isNotNull() & F.col("response_lon").isNotNull())
    moved = ((F.abs(F.col("request_lat") - F.col("response_lat")) > tolerance)
             | (F.abs(F.col("request_lon") - F.col("response_lon")) > tolerance))
    return rows.where(complete & moved)


def pass_count_consistency(pass_responses: DataFrame) -> DataFrame:
    """Delivered passes against the provider's reported count, per winning response."""
    delivered = F.when(F.col("parsed.passes").isNull(), F.lit(0)).otherwise(F.size("parsed.passes"))
    winners = winning(pass_responses, "passes", facts={
        "passes": delivered.cast("int"), "reported": F.col("parsed.info.passescount")})
    return winners.select(
        "response_id", "run_date", "city", "region", "country", "passes", "reported",
        (F.col("passes") == 0).alias("placeholder"),
        F.coalesce(F.col("reported") != F.col("passes"), F.lit(True)).alias("mismatch"),
    )


def weather_condition_gaps(weather_responses: DataFrame) -> DataFrame:
    """Per run date: forecast hours, hours with several conditions, hours with none."""
    count = lambda test: F.size(F.filter("parsed.hourly", test))
    facts = {"hours": F.size("parsed.hourly"),
             "multi_condition_hours": count(lambda h: h["weather"].isNotNull() & (F.size(h["weather"]) >= 2)),
             "no_condition_hours": count(lambda h: h["weather"].isNull() | (F.size(h["weather"]) == 0))}
    return winning(weather_responses, "weather", facts=facts).groupBy("run_date").agg(*(F.sum(c).alias(c) for c in facts))


def epoch_range_check(flat_passes: DataFrame) -> DataFrame:
    """Flattened passes with an epoch past the signed 32-bit range."""
    epochs = ["startutc", "maxutc", "endutc", "startvisibility"]
    beyond = F.lit(False)
    for e in epochs:
        beyond = beyond | F.coalesce(F.col(e) > EPOCH32_MAX, F.lit(False))
    return flat_passes.where(beyond).select("response_id", "city", "region", *epochs)


def repeated_pass_fetches(pass_rows: DataFrame) -> DataFrame:
    """Passes present in two or more ingestion days."""
    key = ["city", "region", "country", "startutc"]
    rows = pass_rows.where(F.col("startutc").isNotNull())
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    per_day = rows.select(*key, "run_date").distinct()
    agg = per_day.groupBy(*key).agg(
        F.count(F.lit(1)).alias("partitions"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    return agg.where(F.col("partitions") >= 2)


def forecast_horizon_coverage(weather_rows: DataFrame) -> DataFrame:
    """Hours held and hours missing in between, per location and daily snapshot."""
    hour = F.floor(F.col("dt") / F.lit(3600))
    agg = weather_rows.groupBy("city", "region", "country", "run_date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_distinct(hour).alias("distinct_hours"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    span = F.floor(F.col("last_dt") / F.lit(3600)) - F.floor(F.col("first_dt") / F.lit(3600)) + 1
    return agg.select("*", (span - F.col("distinct_hours")).cast("bigint").alias("missing_hours"))


def forecast_revision_drift(weather_rows: DataFrame) -> DataFrame:
    """Temperature of one place and hour across successive daily snapshots."""
    key = ["city", "region", "country", "dt"]
    rows = weather_rows.where(F.col("temp").isNotNull())
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    per_snapshot = rows.groupBy(*key, "run_date").agg(F.max("temp").alias("temp"))
    agg = per_snapshot.groupBy(*key).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.min_by("temp", "run_date").alias("first_temp"),
        F.max_by("temp", "run_date").alias("last_temp"),
    )
    return agg.where(F.col("snapshots") >= 2).withColumn("temp_change", F.col("last_temp") - F.col("first_temp"))


def forecast_temperature_quantiles(weather_rows: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of temperature per country and run date."""
    rows = weather_rows.where(F.col("temp").isNotNull())
    return rows.groupBy("country", "run_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("temp", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def approx_locations(feed_rows: DataFrame, run_dates: DataFrame, table_name: str) -> DataFrame:
    """Approximate distinct (city, region) per run date with a theta sketch.

    The sketch is merged map-side, so only one small sketch per task and date
    is shuffled whatever the number of locations.  It is exact below its
    nominal size.  ``run_dates`` lists the dates to report (0 when no rows).
    """
    pair = F.to_json(F.struct("city", "region"))
    est = feed_rows.groupBy("run_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(pair, THETA_LG_ENTRIES)).alias("approx_locations"))
    out = run_dates.join(est, "run_date", "left")
    return out.select(F.lit(table_name).alias("table_name"), "run_date",
                      F.coalesce(F.col("approx_locations").cast("double"), F.lit(0.0)).alias("approx_locations"))


def best_pass_per_location(final_rows: DataFrame) -> DataFrame:
    """Each location's best-viewing pass: least cloud, then brightest, then earliest."""
    keys = ["city", "region", "country"]
    ordered = ["clouds", "mag", "start_date", "start_time", "main"]
    rank = F.struct(*[x for c in ordered for x in (F.col(c).isNull(), F.col(c))])
    chosen = F.min_by(F.struct(*ordered), rank)
    agg = final_rows.groupBy(*keys).agg(chosen.alias("b"), F.count(F.lit(1)).alias("passes"))
    return agg.select(*keys, "b.start_date", "b.start_time", "b.clouds", "b.mag", "b.main", "passes")


def condition_at_pass_summary(final_rows: DataFrame) -> DataFrame:
    """Passes per country and forecast condition, with mean cloud cover."""
    return final_rows.groupBy("country", "main").agg(
        F.count(F.lit(1)).alias("passes"), F.avg("clouds").alias("mean_clouds"))


def coverage_set_diff(city_list: DataFrame, loaded: DataFrame, feeds=("passes", "weather")) -> DataFrame:
    """Listed locations not loaded ('missing') and loaded ones not listed ('unexpected').

    ``loaded`` holds (feed, city, region).  Both sides become tagged rows of
    one union grouped by (feed, city, region); NULLs group together, so no
    join and no null-safe condition is needed.
    """
    listed = city_list.select(
        F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"), "city", "region",
        F.lit(True).alias("listed"), F.lit(False).alias("loaded"))
    got = loaded.select("feed", "city", "region", F.lit(False).alias("listed"), F.lit(True).alias("loaded"))
    flags = listed.unionByName(got).groupBy("feed", "city", "region").agg(
        F.bool_or("listed").alias("listed"), F.bool_or("loaded").alias("loaded"))
    side = F.when(F.col("listed") & ~F.col("loaded"), F.lit("missing")).when(
        ~F.col("listed") & F.col("loaded"), F.lit("unexpected"))
    return flags.select("feed", "city", "region", side.alias("side")).where(F.col("side").isNotNull())


# VARIANT drops trailing zeros, so only whole decimals beyond 64 bits are known to be written without a fraction.
LONG_INTEGER = r"^DECIMAL\((19|[23]\d),0\)$"


def _last_of_each_key(fields):
    """A parsed JSON object with one entry for each key that it repeats, the last."""
    names = F.map_keys(fields)
    last = lambda entry, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), entry["key"])
    return F.map_from_entries(F.filter(F.map_entries(fields), last))


def json_type_drift(valid: DataFrame, feed: str) -> DataFrame:
    """Observed JSON value types per element field of ``passes`` or ``hourly``.

    Bodies are parsed into VARIANT values inside the JVM; ``schema_of_variant``
    tells integers (no fraction or exponent) from other numbers.  A body that
    is no VARIANT, for a repeated key or its size, is read element by element;
    of a key that an element repeats, the last value counts.
    """
    array_field = "passes" if feed == "passes" else "hourly"
    bodies = valid.select("response_id", "body").dropDuplicates(["response_id"])
    v = F.try_parse_json("body")
    fields_of = "map<string,variant>"
    whole = F.transform(F.try_variant_get(v, f"$.{array_field}", "array<variant>"), lambda e: F.try_variant_get(e, "$", fields_of))
    one_by_one = F.transform(F.from_json("body", f"struct<`{array_field}`: array<string>>").getField(array_field),
                             lambda e: _last_of_each_key(F.from_json(e, fields_of)))
    elements = bodies.select(F.explode(F.when(v.isNotNull(), whole).otherwise(one_by_one)).alias("e"))
    fields = elements.select(F.explode("e").alias("field", "value"))
    t = F.schema_of_variant("value")
    json_type = (
        F.when(F.col("value").isNull() | (t == "VOID"), F.lit("null"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(LONG_INTEGER), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(t))
    )
    return fields.groupBy(F.lit(feed).alias("feed"), "field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("occurrences"))


def pass_visibility_local_hour(final_rows: DataFrame) -> DataFrame:
    """Passes per country and local hour (0-23) of visibility, with mean cloud cover
    and the number seen under less than 25% cloud.  Passes without a visible
    start form the NULL hour."""
    hour = F.substring("start_time", 1, 2).cast("int")
    return final_rows.groupBy("country", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("clouds") < 25).alias("clear_passes"),
        F.avg("clouds").alias("mean_clouds"),
    )
