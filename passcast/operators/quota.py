"""When each provider call can be made without exceeding the provider's quota.

Calls wait in a queue.  With a quota of c calls a period, give every call a
slot: slots p * c to p * c + c - 1 belong to period p.  A call takes the first
slot after its predecessor's that is not before its own period, so the i-th
call that arrives in period p has slot i + M, where M is the greatest
q * c - n(q) of all periods q up to p, and n(q) the number of calls that arrived
before q.  Calls are numbered in parallel: each partition of the sorted calls
numbers its own, and a small table of counts per partition and period gives
what came before.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.functions.jsontext import is_json_object
from passcast.functions.timefmt import MICROS_PER_SECOND
from passcast.session import checkpointed


@dataclass(frozen=True)
class Quota:
    """At most ``calls`` in each period of so many seconds, counted from the epoch."""

    calls: int
    seconds: int


PROVIDER_QUOTAS = {"passes": Quota(1_000, 3_600), "weather": Quota(1_000, 86_400)}


def quota_plan(queue_batches: DataFrame, quotas: dict[str, Quota] | None = None) -> DataFrame:
    """The period in which the call of every received message is made, first come, first served.

    Each delivery whose body is a JSON object needs one call.  Deliveries come
    in order of receipt, batch and position.  Returns ``queue``, ``batch_id``,
    ``record_no`` (from 1), ``message_id``, ``call_period`` (its first instant)
    and ``periods_waited``.
    """
    quotas = PROVIDER_QUOTAS if quotas is None else quotas
    of_queue = lambda value: F.coalesce(*(F.when(F.col("queue") == q, F.lit(value(quota))) for q, quota in quotas.items()))
    period_micros = of_queue(lambda quota: quota.seconds * MICROS_PER_SECOND).cast("bigint")
    calls = of_queue(lambda quota: quota.calls).cast("bigint")

    received = queue_batches.where(F.col("queue").isin(*quotas)).select(
        "queue", "batch_id", "received_at", F.posexplode("records").alias("at", "record"))
    order = ["queue", "received_at", "batch_id", "at"]
    needed = received.where(is_json_object("record.body")).select(*order, F.col("record.message_id").alias("message_id"))
    numbered = checkpointed(needed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "queue", "batch_id", (F.col("at") + 1).alias("record_no"), "message_id",
        F.floor(F.unix_micros("received_at") / period_micros).alias("period"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")))

    keys = ["queue", "part", "period"]
    counts = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first"))
    so_far = Window.partitionBy("queue").orderBy("period", "part")  # one row per partition and period
    counts = counts.withColumn("before", F.sum("n").over(so_far) - F.col("n"))
    shift = F.max(F.col("period") * calls - F.col("before")).over(so_far)
    offsets = counts.select(*keys, (F.col("before") - F.col("first") + shift).alias("offset"))

    called = F.floor((F.col("number") + F.col("offset")) / calls)
    return numbered.join(offsets, keys).select(
        "queue", "batch_id", "record_no", "message_id", F.timestamp_micros(called * period_micros).alias("call_period"),
        (called - F.col("period")).alias("periods_waited"))
