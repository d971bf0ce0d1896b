"""Streaming feed ingestion from received work-message batches.

Each micro-batch of received batches is processed in ``foreachBatch``:

1. the deliveries are decoded and logged;
2. the provider's answer to each delivery is logged durably before anything
   is transformed; a replayed batch uses the answers that it finds logged;
3. the batch's own responses are compared with the winners so far
   (``ResponseVersions``), and only run dates on which another response wins
   now are rewritten, from rows that are already flattened.

The latest valid response per landing key wins, so a later answer replaces all
rows of an earlier one.  All writes of a batch go to folders keyed by its id
and the day rewrites are idempotent, so the checkpoint commits a batch only
after its data is written and a restart resumes without loss or duplication.
Dead letters follow from the logged deliveries and the index of valid
responses; they are written when the stream has caught up.

``answers`` maps deliveries to provider responses; in production it is the
fetch operator's output, and a response log can stand in for it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast.operators.queue import dead_letter_reasons
from passcast.sinks.warehouse import Warehouse
from passcast.sources.messages import decode, deliveries
from passcast.session import exists
from passcast.streaming.common import read_arrivals, run_to_end, write_batch
from passcast.streaming.progress import RESPONSE_SCHEMA
from passcast.streaming.versions import ResponseVersions

QUEUE_BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("message_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("receive_count", T.StringType()),
        T.StructField("sent_timestamp", T.StringType()),
    ]))),
])


DELIVERY_SCHEMA = T.StructType([
    T.StructField("queue", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("decodable", T.BooleanType()),
])


def run_ingest_stream(spark: SparkSession, feed: str, arrivals: str,
                      answers: Callable[[DataFrame], DataFrame], wh: Warehouse, out: str, checkpoint: str,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Ingest one feed's work messages until everything arrived is processed.

    Returns the feed table's rows (all run dates) afterwards.
    """
    batches = read_arrivals(spark, arrivals, QUEUE_BATCH_SCHEMA, files_per_batch).where(F.col("queue") == feed)
    wh.ensure_table(feed)

    versions = ResponseVersions(spark, feed, f"{out}/versions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        delivered = decode(deliveries(batch))
        write_batch(delivered, f"{out}/deliveries", batch_id)
        logged = f"{out}/responses/batch={batch_id}"
        if not exists(spark, f"{logged}/_SUCCESS"):
            answers(delivered).write.mode("overwrite").parquet(logged)
        changed = versions.add(spark.read.schema(RESPONSE_SCHEMA).parquet(logged), batch_id)
        if changed:
            wh.overwrite_days(feed, versions.current(changed), changed)

    run_to_end(batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    if exists(spark, f"{out}/deliveries"):
        dead_letter_status(spark, feed, out).write.mode("overwrite").parquet(f"{out}/dead_letters")
    return spark.table(wh.table(feed))


def dead_letter_status(spark: SparkSession, feed: str, out: str) -> DataFrame:
    """Messages that cannot be processed, from everything delivered and answered so far."""
    delivered = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{out}/deliveries")
    answered = ResponseVersions(spark, feed, f"{out}/versions").read("index").select("message_id")
    return dead_letter_reasons(delivered, answered).where(F.col("reason").isNotNull())


def dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Dead-lettered messages of the stream with their reason, as of its last run."""
    return spark.read.schema("queue string, message_id string, receives int, reason string").parquet(f"{out}/dead_letters")
