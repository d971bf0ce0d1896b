import datetime as dt

from passcast.operators import feeds, join

from builders import GOLDEN_HOUR, PERTH, frame, pass_body, response, weather_body


def _tables(spark, pass_rows, weather_rows, day):
    p = frame(spark, pass_rows)
    w = frame(spark, weather_rows)
    return feeds.pass_feed_rows(p, until=day), feeds.weather_feed_rows(w, run_date=day)


def test_pass_joins_its_truncated_utc_hour(spark):
    day = dt.date(2022, 12, 26)
    hours = [dict(GOLDEN_HOUR, dt=1672052400), dict(GOLDEN_HOUR, dt=1672056000, temp=1.0)]
    p, w = _tables(spark, [response(1, pass_body())], [response(2, weather_body(hours))], day)
    rows = join.pass_weather_table(p, w).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["start_time"], r["max_time"], r["end_time"]) == ("19:57:45", "20:02:55", "20:08:00")
    assert (r["start_date"], r["max_date"], r["end_date"]) == ("2022-12-26",) * 3
    assert r["temp"] == 19.55 and r["timezone"] == "Australia/Perth"
    assert (r["year"], r["month"], r["day"]) == ("2022", "12", "26")
    assert join.pass_weather_table(p, w).columns == join.FINAL_COLUMNS


def test_only_pass_days_up_to_the_run_date_take_part(spark):
    days = [dt.date(2022, 12, 25), dt.date(2022, 12, 26), dt.date(2022, 12, 27)]
    passes = [response(i, pass_body(), run_date=d) for i, d in enumerate(days)]
    weather = [response(10, weather_body([dict(GOLDEN_HOUR, dt=1672052400)]), run_date=days[1])]
    p, w = _tables(spark, passes, weather, days[1])
    assert join.pass_weather_table(p, w).count() == 2
    pairs = join.hour_bucket_join(p, w).collect()
    assert sorted(r["pass_run_date"] for r in pairs) == days[:2]
    assert all(r["weather_run_date"] == days[1] for r in pairs)


def test_same_town_in_another_region_does_not_match(spark):
    day = dt.date(2022, 12, 26)
    other = ("Perth", "Tasmania", "Australia", "AUS", "-41.57", "147.17")
    p, w = _tables(spark, [response(1, pass_body())],
                   [response(2, weather_body([dict(GOLDEN_HOUR, dt=1672052400)]), place=other)], day)
    assert join.pass_weather_table(p, w).count() == 0


def test_null_visibility_keeps_the_row_and_later_visibility_shows_later_time(spark):
    day = dt.date(2022, 12, 26)
    from builders import GOLDEN_PASS
    late_vis = dict(GOLDEN_PASS, startVisibility=1672056100)
    no_vis = dict(GOLDEN_PASS, startUTC=1672055000, startVisibility=None)
    p, w = _tables(spark, [response(1, pass_body([late_vis, no_vis]))],
                   [response(2, weather_body([dict(GOLDEN_HOUR, dt=1672052400)]))], day)
    rows = sorted(join.pass_weather_table(p, w).collect(), key=lambda r: r["start_time"] or "")
    assert len(rows) == 2
    assert rows[0]["start_time"] is None and rows[1]["start_time"] == "20:01:40"
    assert PERTH[0] == rows[0]["city"]
