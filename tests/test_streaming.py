import datetime as dt
import json
import os
from passcast.streaming.ingest import QUEUE_BATCH_SCHEMA
from passcast.streaming.versions import ResponseVersions

from builders import GOLDEN_PASS, frame, pass_body, response

D = dt.date(2022, 12, 26)
OTHER = ("Albany", "Western Australia", "Australia", "AUS", "-35.02", "117.88")


def _message(mid, place, count="1"):
    body = json.dumps(dict(zip(["city", "region", "country", "country_code", "latitude", "longitude"], place)))
    return {"message_id": mid, "body": body, "receive_count": count, "sent_timestamp": "1672070400000"}


def _write_batch(spark, folder, name, batch_id, records, minute):
    at = dt.datetime(2022, 12, 26, 16, minute, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(batch_id, "passes", at, records)], QUEUE_BATCH_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    for f in os.listdir(os.path.join(folder, name)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(folder, name, f), os.path.join(folder, f"{name}.parquet"))
            os.utime(os.path.join(folder, f"{name}.parquet"), (1_600_000_000 + minute, 1_600_000_000 + minute))


def test_replaying_a_batch_changes_nothing(spark, scratch):
    log = frame(spark, [response(1, pass_body(), run_date=D), response(2, pass_body([GOLDEN_PASS] * 2), run_date=D, place=OTHER)])
    versions = ResponseVersions(spark, "passes", os.path.join(scratch, "versions"))
    first = frame(spark, [response(7, pass_body([]), run_date=D, fetched=dt.datetime(2022, 12, 26, 8))])
    assert versions.add(first, 0) == [D]
    assert versions.add(log, 1) == versions.add(log, 1) == [D] and versions.add(log, 2) == []
    assert {(r["response_id"], r["replaced_id"]) for r in versions.changes(1).collect()} == {(1, 7), (2, None)}
    assert versions.current([D]).count() == 3
