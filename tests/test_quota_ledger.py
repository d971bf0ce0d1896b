import datetime as dt
import json
import os
import random
import sys
from collections import Counter

import pytest
from builders import pass_body, weather_body
from pyspark import cloudpickle

from passcast.operators.ledger import AnswerStore, call_once
from passcast.operators.quota import Quota, quota_plan
from passcast.streaming.ingest import QUEUE_BATCH_SCHEMA

# The providers below run on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_plan_equals_calling_one_after_the_other(spark):
    draw, quotas = random.Random(2), {"passes": Quota(3, 600), "weather": Quota(7, 3_600)}
    record = lambda: {"message_id": draw.choice(["m", None]), "body": draw.choice(['{"a": 1}', "\n{}", "no json", None]),
                      "receive_count": "1", "sent_timestamp": "0"}
    batches = [(i, draw.choice(["passes", "weather", "other"]), START + dt.timedelta(minutes=draw.choice([5, 7, 200, draw.randint(0, 600)])),
                [record() for _ in range(draw.randint(0, 5))]) for i in range(200)]
    want = set()
    for queue, quota in quotas.items():
        period, used = 0, 0
        for received, i, records in sorted((b[2], b[0], b[3]) for b in batches if b[1] == queue):
            for number, r in enumerate(records, 1):
                if r["body"] in ('{"a": 1}', "\n{}"):
                    own = int(received.timestamp()) // quota.seconds
                    if own > period:
                        period, used = own, 0
                    elif used == quota.calls:
                        period, used = period + 1, 0
                    used += 1
                    want.add((queue, i, number, r["message_id"], period * quota.seconds, period - own))
    plan = quota_plan(spark.createDataFrame(batches, QUEUE_BATCH_SCHEMA), quotas)
    got = plan.selectExpr("queue", "batch_id", "record_no", "message_id", "unix_seconds(call_period)", "periods_waited").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert max(w[5] for w in want) > 3
    assert quota_plan(spark.createDataFrame([], QUEUE_BATCH_SCHEMA)).count() == 0


def provider_of(answers, log, fails_at=None):
    """Made-up answers per message; every call is noted in a file, and one message's call breaks the task."""
    def factory():
        def call(row, number):
            if row["message_id"] == fails_at:
                raise RuntimeError("lost")
            with open(log, "a") as file:
                file.write(f"{row['message_id']}{number}\n")
            own = answers.get(row["message_id"], [])
            if number > len(own):
                return None
            return {"response_id": number, "answered_at": START, "status": own[number - 1][0], "body": own[number - 1][1]}
        return call
    return factory


def test_no_answered_call_is_repeated_after_a_failure(spark, scratch):
    answers = {"a": [(500, "busy"), (200, pass_body([]))], "b": [(200, pass_body())], "c": [(200, '{"info": NaN}'), (200, "[]")]}
    messages = spark.createDataFrame([("passes", m, 3) for m in "abcdz"], "queue string, message_id string, deliveries bigint").coalesce(1)
    log = os.path.join(scratch, "calls")
    with pytest.raises(Exception, match="lost"):
        call_once(messages, provider_of(answers, log, fails_at="z"), f"{scratch}/answers", partitions=1).collect()
    got = {r["message_id"]: (r["calls"], r["response_id"], r["status"]) for r in
           call_once(messages, provider_of(answers, log), f"{scratch}/answers", partitions=2).collect()}
    assert got == {"a": (2, 2, 200), "b": (1, 1, 200), "c": (3, None, None), "d": (3, None, None), "z": (3, None, None)}
    calls = Counter(open(log).read().split())
    assert all(calls[c] == 1 for c in ("a1", "a2", "b1", "c1", "c2"))


def test_a_half_written_answer_is_asked_for_again(scratch):
    store = AnswerStore(scratch)
    store.record("weather", "m", 1, {"response_id": 5, "answered_at": START, "status": 200, "body": weather_body()})
    assert json.loads(store.find("weather", "m", 1)["body"])["timezone"] == "Australia/Perth"
    path = store._path("weather", "m", 1)
    whole = open(path).read()
    with open(path, "w") as file:
        file.write(whole[:-20])
    assert store.find("weather", "m", 1) is None is store.find("weather", "m", 2)
