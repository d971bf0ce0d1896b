"""Queue analytics: delivery lag, redeliveries and dead-lettered messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.functions.timefmt import utc_date
from passcast.operators.responses import valid_responses
from passcast.sources.messages import decode, deliveries, sent_millis

MAX_RECEIVES = 3


def queue_delivery_lag(queue_batches: DataFrame) -> DataFrame:
    """Wait between sending and receipt per queue and UTC day of receipt."""
    d = sent_millis(deliveries(queue_batches)).where(F.col("sent_ms").isNotNull())
    lag_us = F.unix_micros("received_at") - F.col("sent_ms") * F.lit(1000)
    rows = d.select("queue", utc_date("received_at").alias("receive_date"), (lag_us / F.lit(1e6)).alias("lag"))
    return rows.groupBy("queue", "receive_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def redelivery_report(queue_batches: DataFrame) -> DataFrame:
    """Messages delivered more than once, with count, largest receive count and span."""
    d = decode(deliveries(queue_batches))
    agg = d.groupBy("queue", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("receive_count").alias("max_receive_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.where(F.col("deliveries") >= 2)


def dead_letter_reasons(decoded: DataFrame, answered_ids: DataFrame, max_receives: int = MAX_RECEIVES) -> DataFrame:
    """Status of each (queue, message_id) of decoded deliveries; ``reason`` is NULL when fine.

    ``answered_ids`` holds the message ids with a valid provider response
    (optionally per ``queue``).  The first reason that applies wins:
    undecodable body, more receives than allowed, no valid response.
    """
    msgs = decoded.groupBy("queue", "message_id").agg(
        F.max("receive_count").alias("receives"),
        F.bool_and("decodable").alias("decodable"),
    )
    keys = ["queue", "message_id"] if "queue" in answered_ids.columns else ["message_id"]
    answered = answered_ids.select(*keys).distinct().withColumn("answered", F.lit(True))
    joined = msgs.join(answered, keys, "left")
    reason = (
        F.when(~F.col("decodable"), F.lit("undecodable"))
        .when(F.coalesce(F.col("receives") > max_receives, F.lit(False)), F.lit("too_many_receives"))
        .when(F.col("answered").isNull(), F.lit("no_valid_response"))
    )
    return joined.select("queue", "message_id", "receives", reason.alias("reason"))


def message_dead_letters(queue_batches: DataFrame, pass_responses: DataFrame,
                         weather_responses: DataFrame, max_receives: int = MAX_RECEIVES) -> DataFrame:
    """Messages that cannot be processed and why: undecodable, too many receives,
    or no valid provider response."""
    answered = (
        valid_responses(pass_responses, "passes", shape_only=True).select(F.lit("passes").alias("queue"), "message_id")
        .unionByName(valid_responses(weather_responses, "weather", shape_only=True)
                     .select(F.lit("weather").alias("queue"), "message_id"))
    )
    status = dead_letter_reasons(decode(deliveries(queue_batches)), answered, max_receives)
    return status.where(F.col("reason").isNotNull())
