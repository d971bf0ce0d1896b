import datetime as dt

from pyspark.sql import functions as F

from passcast.functions.keys import key_segment, landing_key, partition_values
from passcast.functions.text import decimal_or_null
from passcast.functions.timefmt import local_date, local_datetime_text, local_time, utc_date, utc_hour


def test_decimal_parsing_is_strict(spark):
    df = spark.createDataFrame(
        [("-33.8650",), (" 115.8589 ",), ("1e3",), ("1,5",), ("",), ("   ",), ("NaN",), ("1.5d",), ("0x1p3",),
         (None,), ("+.5",), ("abc",)], "s string")
    got = [r[0] for r in df.select(decimal_or_null("s")).collect()]
    assert got == [-33.865, 115.8589, 1000.0, None, None, None, None, None, None, None, 0.5, None]


def test_local_times_follow_each_rows_zone(spark):
    df = spark.createDataFrame(
        [(1672055865, "Australia/Adelaide"), (1672055865, "Pacific/Auckland"), (1680363000, "Australia/Sydney"),
         (1680366600, "Australia/Sydney"), (1672055865, None), (1672055865, "Mars/Olympus"), (None, "UTC")],
        "e bigint, tz string")
    text = local_datetime_text("e", "tz")
    got = [tuple(r) for r in df.select(local_date(text), local_time(text)).collect()]
    assert got == [("2022-12-26", "22:27:45"), ("2022-12-27", "00:57:45"), ("2023-04-02", "02:30:00"),
                   ("2023-04-02", "02:30:00"), (None, None), (None, None), (None, None)]


def test_local_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1678559400, "Australia/Perth")], "e bigint, tz string")
        assert df.select(local_datetime_text("e", "tz")).first()[0] == "2023-03-12 02:30:00"
        ts = spark.createDataFrame([(dt.datetime(2026, 5, 4, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert ts.select(utc_date("t")).first()[0] == dt.date(2026, 5, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_is_truncated(spark):
    df = spark.createDataFrame([(1672055865,), (1672052400,), (1672056000,)], "e bigint")
    assert [r[0] for r in df.select(utc_hour("e")).collect()] == [464459, 464459, 464460]


def test_landing_key_golden(spark):
    df = spark.createDataFrame([("CC", "region", "City", dt.date(2024, 1, 5))],
                               "country_code string, region string, city string, run_date date")
    key = df.select(landing_key("passes", "run_date")).first()[0]
    assert key == "passes/year=2024/month=01/day=05/passes-CC-region-2024_01_05-City-utc.json"
    parts = df.select(*partition_values("run_date")).first()
    assert tuple(parts) == ("2024", "01", "05")


def test_landing_key_is_null_with_a_null_part_and_keeps_text(spark):
    df = spark.createDataFrame([(None, "r", "c", dt.date(2024, 1, 5)), ("CC", " Hawke’s Bay ", "São Paulo", dt.date(2024, 1, 5))],
                               "country_code string, region string, city string, run_date date")
    keys = [r[0] for r in df.select(landing_key("weather", "run_date")).collect()]
    assert keys[0] is None
    assert keys[1] == "weather/year=2024/month=01/day=05/weather-CC- Hawke’s Bay -2024_01_05-São Paulo-utc.json"
    seg = df.select(key_segment(F.lit(keys[1]), "month")).first()[0]
    assert seg == "01"


def _reference_decimal(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def test_decimal_parsing_matches_its_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.text(alphabet="0123456789+-.eE ,\td", max_size=12),
                     st.sampled_from(["1e400", "NaN", "-0", "1.", ".5e-3", "Infinity"])))
    def collect(s):
        texts.append(s)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(decimal_or_null("s")).collect()]
    assert got == [_reference_decimal(t) for t in texts]
