import datetime as dt

from passcast.operators import feeds
from passcast.operators.flatten import passes_flatten, weather_flatten
from passcast.operators.responses import dead_letters, valid_responses

from builders import GOLDEN_HOUR, GOLDEN_PASS, frame, pass_body, response, weather_body


def test_golden_pass_row(spark):
    df = frame(spark, [response(1, pass_body())])
    rows = passes_flatten(valid_responses(df, "passes")).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["city"], r["lat"], r["lon"], r["region"], r["country"]) == ("Perth", "-31.9522", "115.8589",
                                                                           "Western Australia", "Australia")
    assert (r["satid"], r["satname"], r["transactionscount"], r["passescount"]) == (25544, "SPACE STATION", 9, 1)
    for name, value in GOLDEN_PASS.items():
        assert r[name.lower()] == value
    assert r["duration"] == 140


def test_placeholders_and_dead_letters(spark):
    three = [dict(GOLDEN_PASS, startUTC=GOLDEN_PASS["startUTC"] + i) for i in range(3)]
    df = frame(spark, [
        response(1, pass_body(three)),
        response(2, pass_body(with_passes_key=False)),
        response(3, pass_body(passes=[])),
        response(4, pass_body(info=None)),
        response(5, "{\"info\": {\"satid\": 1}, \"passes\": [", status=200),
        response(6, pass_body(), status=429),
        response(7, None),
        response(8, "[1, 2]"),
    ])
    rows = passes_flatten(valid_responses(df, "passes"))
    counts = {r["response_id"]: r["count"] for r in rows.groupBy("response_id").count().collect()}
    assert counts == {1: 3, 2: 1, 3: 1}
    placeholder = rows.where("response_id = 2").first()
    assert placeholder["startutc"] is None and placeholder["satid"] == 25544
    reasons = {r["response_id"]: r["reason"] for r in dead_letters(df, "passes").collect()}
    assert reasons == {4: "missing_info", 5: "unparseable", 6: "http_status", 7: "unparseable", 8: "unparseable"}


def test_integer_written_numbers_and_bad_fields(spark):
    odd = dict(GOLDEN_PASS, mag=0, startAz="north", startUTC=5000000000)
    df = frame(spark, [response(1, pass_body([odd]))])
    r = passes_flatten(valid_responses(df, "passes")).first()
    assert r["mag"] == 0.0 and r["startaz"] is None and r["startutc"] == 5000000000 and r["maxutc"] == 1672056175


def test_weather_keeps_first_condition_and_response_coordinates(spark):
    two = dict(GOLDEN_HOUR, dt=1672592400, weather=[{"id": 1, "main": "A", "description": "a\xa0b", "icon": "x"},
                                                    {"id": 2, "main": "B", "description": "b", "icon": "y"}])
    none = dict(GOLDEN_HOUR, dt=1672596000, weather=[], rain={"1h": 0.25})
    df = frame(spark, [response(1, weather_body([GOLDEN_HOUR, two, none], lat=-31.9521))])
    rows = {r["dt"]: r for r in weather_flatten(valid_responses(df, "weather")).collect()}
    assert len(rows) == 3
    assert rows[1672588800]["uvi"] == 0.0 and rows[1672588800]["main"] == "Clear"
    assert rows[1672588800]["lat"] == -31.9521
    assert rows[1672592400]["main"] == "A" and rows[1672592400]["description"] == "a\xa0b"
    assert rows[1672596000]["main"] is None and rows[1672596000]["rain"]["1h"] == 0.25


def test_weather_without_hours_is_dead_lettered(spark):
    df = frame(spark, [response(1, weather_body([])), response(2, '{"lat": 1}'), response(3, '{"error":"x"}')])
    reasons = {r["response_id"]: r["reason"] for r in dead_letters(df, "weather").collect()}
    assert reasons == {1: "missing_hourly", 2: "missing_hourly", 3: "missing_hourly"}


def test_last_valid_write_wins(spark):
    d = dt.date(2022, 12, 26)
    early = dt.datetime(2022, 12, 26, 16, 0)
    late = dt.datetime(2022, 12, 26, 17, 0)
    two = [GOLDEN_PASS, dict(GOLDEN_PASS, startUTC=1672060000)]
    df = frame(spark, [
        response(1, pass_body(two), fetched=early),
        response(2, pass_body([GOLDEN_PASS]), fetched=late),
        response(2, pass_body([GOLDEN_PASS]), fetched=late),
        response(3, pass_body(two), fetched=dt.datetime(2022, 12, 26, 18, 0), status=500),
    ])
    rows = feeds.pass_feed_daily(df, d).collect()
    assert len(rows) == 1 and rows[0]["startutc"] == GOLDEN_PASS["startUTC"]
    assert (rows[0]["year"], rows[0]["month"], rows[0]["day"]) == ("2022", "12", "26")
    assert rows[0]["lat"] == -31.9522


def test_non_object_elements_keep_their_siblings(spark):
    from builders import GOLDEN_HOUR
    # Bodies below are made up for the test: arrays holding a non-object element.
    odd_passes = '{"info": {"satid": 1}, "passes": [{"startAz": 1.5}, null, "x"]}'
    odd_hours = '{"lat": 1, "hourly": [' + __import__("json").dumps(GOLDEN_HOUR) + ', 7]}'
    p = frame(spark, [response(1, odd_passes)])
    rows = passes_flatten(valid_responses(p, "passes")).collect()
    assert sorted((r["startaz"] is None, r["startaz"]) for r in rows) == [(False, 1.5), (True, None), (True, None)]
    w = frame(spark, [response(2, odd_hours)])
    assert dead_letters(w, "weather").count() == 0
    hours = weather_flatten(valid_responses(w, "weather")).collect()
    assert sorted(r["dt"] is None for r in hours) == [False, True]


def test_json_types_per_element_field(spark):
    from passcast.operators.reports import json_type_drift

    # The body below is made up for the test.
    body = ('{"info": {"satid": 1}, "passes": [{"mag": 0, "startAz": 1.5, "c": "N", "v": null, "o": {"a": 1}, '
            '"l": [1], "b": true, "e": 1e3}, {"mag": -0.5}]}')
    df = frame(spark, [response(1, body), response(1, body)])
    got = {(r["field"], r["json_type"]): r["occurrences"]
           for r in json_type_drift(valid_responses(df, "passes", shape_only=True), "passes").collect()}
    assert got == {("mag", "integer"): 1, ("mag", "number"): 1, ("startAz", "number"): 1, ("c", "string"): 1,
                   ("v", "null"): 1, ("o", "object"): 1, ("l", "array"): 1, ("b", "boolean"): 1, ("e", "number"): 1}
