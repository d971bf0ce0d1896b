"""Queries over received work-message batches and the location list."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.operators import queue, quota
from passcast.session import job_root
from passcast.sources import landed, locations, messages
from passcast.sources.tables import InputTables


def location_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record decoded into a location request; undecodable ones kept."""
    return messages.decode(messages.deliveries(InputTables(spark, tables_dir).read("queue_batches")))


def queue_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait between sending and receipt per queue and day."""
    return queue.queue_delivery_lag(InputTables(spark, tables_dir).read("queue_batches"))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return queue.redelivery_report(InputTables(spark, tables_dir).read("queue_batches"))


def message_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work messages that cannot be processed, with the reason."""
    t = InputTables(spark, tables_dir)
    return queue.message_dead_letters(t.read("queue_batches"), t.read("pass_responses"), t.read("weather_responses"))


def city_fanout(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """One work message per location line and feed.

    The messages of each feed whose run date is not yet complete (landed
    objects against the list size, as the completeness gate decides) are sent
    to that feed's queue, a folder per queue; all messages are returned.
    """
    t = InputTables(spark, tables_dir)
    city_list = t.read("city_list")
    d = run_date if run_date is not None else t.latest_run_date()
    gate = landed.completeness_gate(landed.inventory(t.read("landed_lines")), spark, d, d, city_list.count())
    pending = [r["feed"] for r in gate.where(F.col("status") != "complete").collect()]
    out = messages.encode_locations(city_list)
    if pending:
        outbox = job_root(spark, tables_dir, "city_fanout") + f"/queues/run_date={d.isoformat()}"
        (out.where(F.col("queue").isin(pending)).select("queue", "body").write.mode("overwrite")
         .partitionBy("queue").json(outbox))
    return out


def city_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem lines of the location list."""
    return locations.validate(InputTables(spark, tables_dir).read("city_list"))


def coordinate_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location list coordinates read as numbers, NULL when not decimal."""
    return locations.coordinate_cast(InputTables(spark, tables_dir).read("city_list"))


def fetch_quota_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which the provider call of every received message fits the provider's quota."""
    return quota.quota_plan(InputTables(spark, tables_dir).read("queue_batches"))


FETCH_QUOTA_PLAN_SQL = """
WITH d AS (SELECT queue, batch_id, received_at, unnest(records) AS r, generate_subscripts(records, 1) AS record_no FROM queue_batches),
q AS (SELECT *, CASE queue WHEN 'passes' THEN 3600 ELSE 86400 END::BIGINT AS seconds FROM d
      WHERE queue IN ('passes', 'weather') AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'),
n AS (SELECT *, floor(epoch_us(received_at) / (seconds * 1000000))::BIGINT AS period,
             row_number() OVER (PARTITION BY queue ORDER BY received_at, batch_id, record_no) - 1 AS i FROM q),
c AS (SELECT *, (i + max(period * 1000 - i) OVER (PARTITION BY queue ORDER BY i)) // 1000 AS called FROM n)
SELECT queue, batch_id, record_no::INTEGER AS record_no, r.message_id AS message_id,
       make_timestamp(called * seconds * 1000000) AS call_period, (called - period)::BIGINT AS periods_waited
FROM c
"""

QUEUE_DELIVERY_LAG_SQL = """
WITH d AS (SELECT queue, received_at, unnest(records) AS r FROM queue_batches),
l AS (SELECT queue, CAST(timezone('UTC', received_at) AS DATE) AS receive_date,
             (epoch_us(received_at) - TRY_CAST(trim(r.sent_timestamp) AS BIGINT) * 1000) / 1e6 AS lag
      FROM d WHERE regexp_full_match(trim(r.sent_timestamp), '[+-]?[0-9]+'))
SELECT queue, receive_date, count(*)::BIGINT AS deliveries, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
"""

REDELIVERY_REPORT_SQL = """
WITH d AS (SELECT queue, received_at, unnest(records) AS r FROM queue_batches)
SELECT queue, r.message_id AS message_id, count(*)::BIGINT AS deliveries,
       max(TRY_CAST(trim(r.receive_count) AS INTEGER)) AS max_receive_count,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM d GROUP BY ALL HAVING count(*) >= 2
"""

CITY_FANOUT_SQL = """
SELECT q.queue, c.city, c.region, c.country, c.country_code, c.latitude, c.longitude,
       to_json({'city': c.city, 'region': c.region, 'latitude': c.latitude, 'longitude': c.longitude,
                'country': c.country, 'country_code': c.country_code}) AS body
FROM city_list c, (VALUES ('passes'), ('weather')) q(queue)
"""
