import datetime as dt

from passcast.llm.url_lists import judge_captures


def day(n):
    return dt.datetime(2025, 1, n)


def test_captures_meet_the_entry_of_their_time(spark):
    entries = spark.createDataFrame([
        ("bad.example", "block", day(5)), ("bad.example", "allow", day(10)), ("bad.example", "block", day(10)),
        ("bad.example", None, day(20)), ("ok.bad.example", "allow", day(1)), ("site.example/ads/", "block", day(3)),
        (None, "block", day(1)), ("late.example", "block", None)], "pattern string, verdict string, listed_at timestamp")
    cases = [("http://bad.example/x", day(4), None), ("http://BAD.example/x", day(5), "block"),
             ("https://u:p@www.bad.example:80/x", day(12), "block"), ("http://bad.example/", day(20), None),
             ("http://ok.bad.example/", day(12), "allow"), ("http://notbad.example/", day(12), None),
             ("http://site.example/ads/1", day(4), "block"), ("http://site.example/news", day(4), None),
             ("http://late.example/", day(9), None), (None, day(9), None), ("no url", day(9), None),
             ("http://bad.example/x", None, None)]
    df = spark.createDataFrame([(i, u, t, "x") for i, (u, t, _) in enumerate(cases)],
                               "id int, url string, fetched_at timestamp, verdict string")
    out = judge_captures(df.unionByName(df), entries)
    got = sorted((r["id"], r["list_verdict"]) for r in out.collect() if r["list_verdict"])
    assert got == sorted((i, v) for i, (_, _, v) in enumerate(cases) for _ in range(2) if v)
    assert out.count() == 2 * len(cases) and judge_captures(df.limit(0), entries).count() == 0
