"""Streaming ingest progress: distinct landing keys with a valid response.

Responses of both feeds arrive as files; each valid response contributes its
(feed, run_date, country_code, region, city) key once (distinct-key state in
the checkpoint), and the number of keys per feed and run date is kept as an
update log.  The gate status compares it with the expected count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast.operators.responses import with_validity
from passcast.streaming.common import latest_versions, read_arrivals, run_to_end, write_batch

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

KEY = ["feed", "run_date", "country_code", "region", "city"]


def valid_keys(responses: DataFrame, feed: str) -> DataFrame:
    checked = with_validity(responses, feed, shape_only=True).where(F.col("reason").isNull())
    return checked.select(F.lit(feed).alias("feed"), "run_date", "country_code", "region", "city")


def run_progress_stream(spark: SparkSession, pass_arrivals: str, weather_arrivals: str, expected: int,
                        out: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Run the progress stream over everything that has arrived; return the current status."""
    keys = valid_keys(read_arrivals(spark, pass_arrivals, RESPONSE_SCHEMA, files_per_batch), "passes").unionByName(
        valid_keys(read_arrivals(spark, weather_arrivals, RESPONSE_SCHEMA, files_per_batch), "weather"))
    counts = keys.dropDuplicates(KEY).groupBy("feed", "run_date").agg(F.count(F.lit(1)).alias("landed"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/landed", batch_id)

    run_to_end(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink))
    return current_progress(spark, out, expected)


def current_progress(spark: SparkSession, out: str, expected: int) -> DataFrame:
    """Current landed-key counts with the gate status."""
    cur = latest_versions(spark, f"{out}/landed", ["feed", "run_date"])
    e = F.lit(expected).cast("bigint")
    status = F.when(F.col("landed") == e, "complete").when(F.col("landed") < e, "incomplete").otherwise("excess")
    return cur.select("feed", "run_date", F.col("landed").cast("bigint").alias("landed"), e.alias("expected"),
                      status.alias("status"))
