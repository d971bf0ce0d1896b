import datetime as dt
import json

import pytest

from passcast.operators import queue
from passcast.sources import locations, messages

LOC_DDL = "city string, region string, country string, country_code string, latitude string, longitude string"


def test_validation_reports_each_problem_once_per_distinct_line(spark):
    # Location lines below are made up for the test.
    rows = [
        ("Perth", "WA", "AU", "AUS", "-31.95", "115.86"),
        ("Perth", "WA", "AU", "AUS", "-31.95", "115.86"),
        (" Perth", "WA", "AU", "AUS", "-31.95", "115.86"),
        ("Albany", "WA", "AU", "AUS", "-35,02", "117.88"),
        ("Esperance", "WA", "AU", "", "-33.86", "121.89"),
        ("Broome", "WA", "AU", "AUS", "95", "122.2"),
        ("Hawke’s Bay", "HB", "NZ", "NZL", "-39.6", "176.8"),
    ]
    got = {(r["city"], r["problem"]): r["n_rows"] for r in locations.validate(spark.createDataFrame(rows, LOC_DDL)).collect()}
    assert got == {
        ("Perth", "duplicate_location"): 2, (" Perth", "duplicate_location"): 1, (" Perth", "padded_text"): 1,
        ("Albany", "bad_coordinate"): 1, ("Esperance", "empty_field"): 1, ("Broome", "bad_coordinate"): 1,
    }


def test_coordinate_cast_keeps_every_row(spark):
    rows = [("a", "r", "c", "cc", " -31.9500 ", "1e2"), ("a", "r", "c", "cc", "1,5", ""), ("a", "r", "c", "cc", "x", "-0")]
    got = [(r["lat"], r["lon"]) for r in locations.coordinate_cast(spark.createDataFrame(rows, LOC_DDL)).collect()]
    assert got == [(-31.95, 100.0), (None, None), (None, -0.0)]


def _batch(spark, records, batch_id=1, queue_name="passes"):
    return spark.createDataFrame(
        [(batch_id, queue_name, dt.datetime(2026, 5, 4, 16, 0, 5, tzinfo=dt.timezone.utc), records)],
        "batch_id bigint, queue string, received_at timestamp, "
        "records array<struct<message_id string, body string, receive_count string, sent_timestamp string>>")


def test_decode_keeps_undecodable_messages_visible(spark):
    body = json.dumps({"city": "Perth", "region": "WA", "latitude": "-31.95", "longitude": "115.86",
                       "country": "AU", "country_code": "AUS"})
    recs = [("m1", body, "2", "1777910400000"), ("m2", '{"city": "Per', "x", None), ("m3", '{"city": "X"}', "1", "1")]
    rows = {r["message_id"]: r for r in messages.decode(messages.deliveries(_batch(spark, recs))).collect()}
    assert rows["m1"]["decodable"] and rows["m1"]["lat"] == "-31.95" and rows["m1"]["receive_count"] == 2
    assert not rows["m2"]["decodable"] and rows["m2"]["city"] is None and rows["m2"]["receive_count"] is None
    assert rows["m3"]["city"] == "X" and rows["m3"]["country_code"] is None


def test_fanout_body_round_trips(spark):
    rows = [("São Paulo", " SP ", "BR", "BRA", "-23.5500", "-46.63"), ("São Paulo", " SP ", "BR", "BRA", "-23.5500", "-46.63")]
    out = messages.encode_locations(spark.createDataFrame(rows, LOC_DDL)).collect()
    assert len(out) == 4
    for r in out:
        decoded = json.loads(r["body"])
        assert list(decoded) == ["city", "region", "latitude", "longitude", "country", "country_code"]
        assert decoded["city"] == "São Paulo" and decoded["region"] == " SP " and decoded["latitude"] == "-23.5500"


def test_dead_letter_reasons_in_order(spark):
    good = json.dumps({"city": "a"})
    decoded = messages.decode(messages.deliveries(_batch(spark, [
        ("m1", "{bad", "1", "0"), ("m2", good, "4", "0"), ("m3", good, "1", "0"), ("m4", good, "2", "0")])))
    answered = spark.createDataFrame([("passes", "m4"), ("passes", "m2")], "queue string, message_id string")
    got = {r["message_id"]: r["reason"] for r in queue.dead_letter_reasons(decoded, answered).collect()}
    assert got == {"m1": "undecodable", "m2": "too_many_receives", "m3": "no_valid_response", "m4": None}


def test_delivery_lag_skips_non_integer_send_times(spark):
    recs = [("m1", "{}", "1", "1777910400000"), ("m2", "{}", "1", "1777910399500"), ("m3", "{}", "1", "soon")]
    df = _batch(spark, recs)
    rows = queue.queue_delivery_lag(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["queue"], r["receive_date"], r["deliveries"]) == ("passes", dt.date(2026, 5, 4), 2)
    assert abs(r["max_lag_seconds"] - 5.5) < 1e-9 and abs(r["mean_lag_seconds"] - 5.25) < 1e-9


def test_csv_columns_are_bound_by_name_and_read_as_text(spark, tmp_path):
    # Location lines below are made up for the test.
    path = tmp_path / "cities.csv"
    path.write_text('﻿region,city,country,country_code,latitude,longitude\n'
                    'WA,"Perth, ""North""",AU,AUS,-31.950,115.860\n,Hawke’s Bay,NZ,NZL,,176.8\n', encoding="utf-8")
    got = sorted(map(tuple, locations.read_locations_csv(spark, str(path)).collect()))
    assert got == [("Hawke’s Bay", "", "NZ", "NZL", "", "176.8"),
                   ('Perth, "North"', "WA", "AU", "AUS", "-31.950", "115.860")]


def test_other_file_types_are_refused(spark):
    with pytest.raises(ValueError, match="csv"):
        locations.read_locations_csv(spark, "cities.json")
