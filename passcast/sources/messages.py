"""Work messages: encoding locations as messages and decoding received batches.

A consumer receives batches of up to ten records; each record carries a
message id, a JSON body with the six location strings, the receive count and
the send time in epoch milliseconds, all as text.  Decoding keeps undecodable
bodies visible (``decodable`` false, location fields NULL) rather than
dropping them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S
from passcast.functions.jsontext import is_json_object
from passcast.functions.text import int_or_null, long_or_null

QUEUES = ("passes", "weather")


def deliveries(queue_batches: DataFrame) -> DataFrame:
    """One row per received record: batch_id, queue, received_at and the record fields."""
    return queue_batches.select(
        "batch_id", "queue", "received_at", F.explode("records").alias("r")
    ).select(
        "batch_id", "queue", "received_at",
        F.col("r.message_id").alias("message_id"), F.col("r.body").alias("body"),
        F.col("r.receive_count").alias("receive_count_text"),
        F.col("r.sent_timestamp").alias("sent_timestamp_text"),
    )


def decode(delivered: DataFrame) -> DataFrame:
    """Decode message bodies into location requests (lat/lon stay text)."""
    ok = is_json_object("body")
    msg = F.from_json("body", S.LOCATION_MESSAGE)
    def field(name):
        return F.when(ok, msg.getField(name))

    return delivered.select(
        "batch_id", "queue", "received_at", "message_id",
        int_or_null("receive_count_text").alias("receive_count"),
        ok.alias("decodable"),
        field("city").alias("city"), field("latitude").alias("lat"), field("longitude").alias("lon"),
        field("region").alias("region"), field("country").alias("country"),
        field("country_code").alias("country_code"),
    )


def sent_millis(delivered: DataFrame) -> DataFrame:
    return delivered.withColumn("sent_ms", long_or_null("sent_timestamp_text"))


def encode_locations(city_list: DataFrame, queues=QUEUES) -> DataFrame:
    """One work message per location line and queue; repeated lines repeat.

    The body is a JSON object with exactly the six location keys in order;
    NULL values are written as JSON null so every key is present.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in S.LOCATION_FIELDS]), {"ignoreNullFields": "false"})
    per_queue = city_list.select(
        F.explode(F.array(*[F.lit(q) for q in queues])).alias("queue"),
        "city", "region", "country", "country_code", "latitude", "longitude", body.alias("body"),
    )
    return per_queue
