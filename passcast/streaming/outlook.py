"""Streaming outlook: the current row of every predicted pass as responses of both feeds arrive.

``ResponseVersions`` tells which responses win and which were replaced in a
micro-batch.  Their rows name the places and hours that can have changed; only
these are worked out again and logged, each with the passes that it holds now.
An hour whose passes were withdrawn is logged as empty, so a replaced response
leaves no trace.  The current outlook is the last entry of every hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.functions.timefmt import utc_hour
from passcast.operators.outlook import PLACE, pass_outlook
from passcast.streaming.common import latest_versions, read_arrivals, run_to_end, write_batch
from passcast.streaming.progress import RESPONSE_SCHEMA
from passcast.streaming.versions import ResponseVersions

HOUR = [*PLACE, "hour"]
TIMES = {"passes": "startutc", "weather": "dt"}


def run_outlook_stream(spark: SparkSession, pass_arrivals: str, weather_arrivals: str, out: str, checkpoint: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Process all responses that have arrived; returns the outlook, which is also written to ``out``/outlook."""
    arrivals = {"passes": pass_arrivals, "weather": weather_arrivals}
    both = None
    for feed, folder in arrivals.items():
        own = read_arrivals(spark, folder, RESPONSE_SCHEMA, files_per_batch).withColumn("feed", F.lit(feed))
        both = own if both is None else both.unionByName(own)
    versions = {feed: ResponseVersions(spark, feed, f"{out}/versions/{feed}") for feed in arrivals}

    def sink(batch: DataFrame, batch_id: int) -> None:
        for feed, state in versions.items():
            state.add(batch.where(F.col("feed") == feed).drop("feed"), batch_id)
        write_batch(_changed_hours(versions, batch_id), f"{out}/changed", batch_id)
        changed = spark.read.parquet(f"{out}/changed/batch={batch_id}")
        first, last = changed.agg(F.min("hour"), F.max("hour")).first()
        if first is not None:
            write_batch(_hours_now(versions, changed, first, last), f"{out}/hours", batch_id)

    run_to_end(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    current_outlook(spark, out).write.mode("overwrite").parquet(f"{out}/outlook")
    return spark.read.parquet(f"{out}/outlook")


def current_outlook(spark: SparkSession, out: str) -> DataFrame:
    """One row per pass that the latest responses predict."""
    return latest_versions(spark, f"{out}/hours", HOUR).select(*PLACE, F.inline("passes"))


def _changed_hours(versions: dict[str, ResponseVersions], batch_id: int) -> DataFrame:
    """Places and hours of all rows that came or went in a batch, and whether passes did."""
    found = None
    for feed, state in versions.items():
        changes = state.changes(batch_id)
        ids = changes.select("response_id").union(changes.select("replaced_id")).dropna().distinct()
        rows = state.read("rows").join(ids, "response_id", "left_semi").dropna(subset=[*PLACE, TIMES[feed]])
        own = rows.select(*PLACE, utc_hour(TIMES[feed]).alias("hour"), F.lit(feed == "passes").alias("passes_changed"))
        found = own if found is None else found.unionByName(own)
    return found.groupBy(*HOUR).agg(F.bool_or("passes_changed").alias("passes_changed"))


def _hours_now(versions, changed, first, last) -> DataFrame:
    """The changed hours with the passes that they hold now; an hour holds at most 3,600 of them."""
    rows = []
    for feed, state in versions.items():
        inside = state.current().where(F.col(TIMES[feed]).between(first * 3600, last * 3600 + 3599))
        rows.append(inside.withColumn("hour", utc_hour(TIMES[feed])).join(changed, HOUR, "left_semi").drop("hour"))
    outlook = pass_outlook(*rows)
    held = outlook.groupBy(*PLACE, utc_hour("startutc").alias("hour")).agg(
        F.collect_list(F.struct(*[c for c in outlook.columns if c not in PLACE])).alias("passes"))
    now = changed.join(held, HOUR, "left").where("passes_changed or passes is not null")
    return now.select(*HOUR, F.coalesce("passes", F.array().cast(held.schema["passes"].dataType)).alias("passes"))
