"""Hand-made bodies, lines and zones at the edge of what counts; expected rows are written out."""

import json

import pytest
from builders import GOLDEN_HOUR, RESPONSE_DDL, pass_body, response, weather_body
from pyspark.sql import functions as F

from passcast.functions.jsontext import is_json_object
from passcast.functions.timefmt import local_datetime_text
from passcast.operators import logs, reports
from passcast.operators.flatten import passes_flatten, weather_flatten
from passcast.operators.responses import valid_responses, with_validity
from passcast.sources.messages import decode, deliveries


@pytest.mark.parametrize("text,expected", [
    ('{"a": 1}', True), (' {"a": {"b": [1]}} ', True), ("{}", True), ("{'a': 1}", False), ('{"a": 1} trailing', False),
    ('{"a": 1}}', False), ('{"a": 1}, {"a": 2}', False), ('[{"a": 1}]', False), ("1", False), ("", False), (None, False),
    ('{"a": 1', False), ('\n{"a": 1}\n', True), ('\t\r\n {"a": 1}', True), ('\u00a0{"a": 1}', False)])
def test_only_one_whole_object_is_json(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object("t")).first()[0] is expected


def test_reasons_of_bodies_that_are_not_strict_json(spark):
    good = pass_body()
    bodies = [good, good.replace('"', "'"), good + " trailing", good + "}", f"[{good}]"]
    df = spark.createDataFrame([response(i, b) for i, b in enumerate(bodies)], RESPONSE_DDL)
    got = {r["response_id"]: r["reason"] for r in with_validity(df, "passes").collect()}
    assert got == {0: None, 1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "unparseable"}


def test_bodies_may_begin_with_any_json_space(spark):
    df = spark.createDataFrame([response(i, space + pass_body()) for i, space in enumerate(["\n", "\r\n", "\t", "  "])], RESPONSE_DDL)
    assert passes_flatten(valid_responses(df, "passes")).count() == 4
    record = [("m", '\r\n{"city": "A"}', "1", "0")]
    batch = spark.createDataFrame([(1, "passes", None, record)], "batch_id long, queue string, received_at timestamp, records "
                                  "array<struct<message_id: string, body: string, receive_count: string, sent_timestamp: string>>")
    assert [(r["decodable"], r["city"]) for r in decode(deliveries(batch)).collect()] == [(True, "A")]


def test_first_condition_of_a_mixed_list_and_text_in_number_fields(spark):
    mixed = {**GOLDEN_HOUR, "weather": [*GOLDEN_HOUR["weather"], "odd"], "temp": "NaN"}
    df = spark.createDataFrame([response(1, weather_body([mixed, GOLDEN_HOUR]))], RESPONSE_DDL)
    rows = weather_flatten(valid_responses(df, "weather")).select("main", "temp").collect()
    assert sorted(map(tuple, rows), key=str) == [("Clear", 19.55), ("Clear", None)]


def test_only_iana_zones_render(spark):
    zones = ["Australia/Perth", "EST", "UTC", "+05:00", "UTC+3", "GMT+8", "Nowhere/Land", None]
    df = spark.createDataFrame([(z, 0) for z in zones], "z string, e bigint")
    got = {r["z"]: r["t"] for r in df.select("z", local_datetime_text("e", "z").alias("t")).collect()}
    assert got == {"Australia/Perth": "1970-01-01 08:00:00", "EST": "1969-12-31 19:00:00", "UTC": "1970-01-01 00:00:00",
                   **dict.fromkeys(zones[3:])}


def test_types_of_bodies_with_repeated_keys_and_large_integers(spark):
    body = '{"info": {}, "x": 1, "x": 2, "passes": [{"mag": 12345678901234567890, "maxEl": 1.5}]}'
    df = spark.createDataFrame([response(1, body)], RESPONSE_DDL)
    got = {(r["field"], r["json_type"]) for r in reports.json_type_drift(df, "passes").collect()}
    assert got == {("mag", "integer"), ("maxEl", "number")}
    body = '{"info": {}, "passes": [{"mag": 1.5, "duration": 3, "mag": 1}, {"mag": "x"}, {}]}'
    rows = reports.json_type_drift(spark.createDataFrame([response(1, body)], RESPONSE_DDL), "passes").collect()
    assert {tuple(r)[1:] for r in rows} == {("mag", "integer", 1), ("mag", "string", 1), ("duration", "integer", 1)}


def test_alarm_windows_shuffle_no_messages(spark):
    lines = spark.createDataFrame([(1, "s", None, "ERROR", None)],
                                  "line_id bigint, source string, logged_at timestamp, message string, outcome string")
    rules = spark.createDataFrame([("s", "keyword", 300, 1)], "source string, basis string, period_seconds int, threshold int")
    plan = logs.failure_alarm_windows(lines, F.broadcast(rules))._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Exchange hashpartitioning(line_id")[0]
    assert "message" not in above
