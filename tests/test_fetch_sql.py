import datetime as dt
import sys

from pyspark import cloudpickle

from passcast.operators import fetch
from passcast.sinks import stored_sql

# The transport below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _requests(spark):
    rows = [("a", "-31.95", "115.86"), ("b", "-35.02", "117.88"), ("c", "1", "2"), ("d", "3", "4")]
    return spark.createDataFrame(rows, "city string, lat string, lon string")


def scripted_transport():
    # Provider answers below are made up for the test: per city, the status of each attempt.
    script = {"a": [200], "b": [429, 503, 200], "c": [500, 500, 500, 200], "d": [None, 200]}

    def call(request, row):
        seen = row.setdefault("_calls", [0])
        status = script[row["city"]][seen[0]]
        seen[0] += 1
        return status, ('{"ok": true}' if status == 200 else None)

    return call


def test_fetch_retries_failed_calls_up_to_three_attempts(spark):
    req = _requests(spark).withColumn("request", fetch.pass_request_path())
    out = {r["city"]: r for r in fetch.fetch(req, "request", scripted_transport, partitions=2,
                                             calls_per_second=1000, backoff_seconds=0).collect()}
    assert (out["a"]["status"], out["a"]["attempts"], out["a"]["error"]) == (200, 1, None)
    assert (out["b"]["status"], out["b"]["attempts"]) == (200, 3)
    assert (out["c"]["status"], out["c"]["attempts"], out["c"]["error"]) == (500, 3, "status 500")
    assert (out["d"]["status"], out["d"]["attempts"]) == (200, 2)
    assert out["a"]["request"] == "25544/-31.95/115.86/0.0/1/60"


def test_forecast_query_defaults(spark):
    q = _requests(spark).select(fetch.weather_request_query().alias("q")).first()["q"]
    assert q == "lat=-31.95&lon=115.86&exclude=current,minutely,daily,alerts&units=metric"


def test_stored_statement_binds_table_and_values(spark, scratch):
    log = spark.createDataFrame([(1, dt.date(2026, 5, 4), 200), (1, dt.date(2026, 5, 4), 200), (2, dt.date(2026, 5, 4), 429),
                                 (3, dt.date(2026, 5, 5), 200)], "response_id bigint, run_date date, status int")
    out = stored_sql.run_statement(spark, stored_sql.stored_statement("responses_by_status"), {"calls": log},
                                   args={"table": "calls", "run_date": dt.date(2026, 5, 4)}, output=f"{scratch}/r")
    got = sorted((r["status"], r["rows_logged"], r["calls"]) for r in out.collect())
    assert got == [(200, 2, 1), (429, 1, 1)]
