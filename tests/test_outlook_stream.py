import datetime as dt
import os

from builders import GOLDEN_HOUR, GOLDEN_PASS, frame, pass_body, response, weather_body

from passcast.operators import feeds
from passcast.operators.outlook import pass_outlook, period_pass_report
from passcast.streaming.outlook import run_outlook_stream

D1, D2 = dt.date(2022, 12, 26), dt.date(2022, 12, 27)
HOUR = GOLDEN_PASS["startUTC"] // 3600 * 3600


def _arrive(spark, folder, number, rows):
    frame(spark, rows).coalesce(1).write.parquet(f"{folder}-{number}")
    part = next(f for f in os.listdir(f"{folder}-{number}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(f"{folder}-{number}", part), os.path.join(folder, f"{number}.parquet"))


def test_replaced_responses_leave_no_trace_across_restarts(spark, scratch):
    """Made-up responses: a pass is withdrawn, another comes again next day, and forecasts are revised and withdrawn."""
    at = lambda minute: dt.datetime(2022, 12, 26, 17, minute)
    later = dict(GOLDEN_PASS, startUTC=GOLDEN_PASS["startUTC"] + 7200, maxEl=60.0)
    hour = lambda start, temp: dict(GOLDEN_HOUR, dt=start, temp=temp)
    steps = [
        ([response(1, pass_body([GOLDEN_PASS, later]), D1, at(1))], [response(1, weather_body([hour(HOUR, 1.0)]), D1, at(1))]),
        ([response(2, pass_body([later]), D1, at(2))], [response(2, weather_body([hour(HOUR + 7200, 2.0)]), D2, at(2))]),
        ([response(3, pass_body([later, later]), D2, at(3))], [response(3, weather_body([hour(HOUR + 7200, 3.0)]), D1, at(3))]),
        ([response(1, pass_body([GOLDEN_PASS, later]), D1, at(1))], [response(4, weather_body([hour(HOUR, 4.0)]), D2, at(4))]),
        ([response(5, pass_body([]), D1, at(5))], [response(5, "no json", D2, at(5))]),
        ([response(6, pass_body([]), D2, at(6))], [response(6, weather_body([hour(HOUR, 5.0)]), D2, at(6))]),
    ]
    seen, found = ([], []), []
    for number, step in enumerate(steps):
        for feed, rows, all_rows in zip(("passes", "weather"), step, seen, strict=True):
            _arrive(spark, f"{scratch}/{feed}", number, rows)
            all_rows += rows
        got = run_outlook_stream(spark, f"{scratch}/passes", f"{scratch}/weather", f"{scratch}/out", f"{scratch}/checkpoint")
        want = pass_outlook(feeds.pass_feed_rows(frame(spark, seen[0])), feeds.weather_feed_rows(frame(spark, seen[1])))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        found.append({r["temp"] for r in got.collect()})
    assert found == [{1.0, None}, {2.0}, {2.0}, {3.0}, {3.0}, set()]


def test_periods_add_up_to_the_same_passes(spark):
    rows = [("A", "R", "X", s, None) for s in (0, 86_399, 86_400 * 4, -1, -62_135_596_800, 253_402_300_799, 253_402_300_800)]
    df = spark.createDataFrame([(*r, 10 * i) for i, r in enumerate(rows)],
                               "city string, region string, country string, startutc bigint, forecast_run_date date, clouds int")
    got = {(r["period"], str(r["period_start"])): r["passes"] for r in period_pass_report(df).collect()}
    assert got == {("week", "1969-12-29"): 3, ("week", "1970-01-05"): 1, ("month", "1970-01-01"): 3, ("month", "1969-12-01"): 1,
                   ("week", "0001-01-01"): 1, ("month", "0001-01-01"): 1, ("week", "9999-12-27"): 1, ("month", "9999-12-01"): 1}
