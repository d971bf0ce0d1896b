"""History table, compaction and quantiles checked against direct Python computations at sf0.01."""

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from passcast import schemas as S
from passcast.operators import feeds
from passcast.plans import  reports
from passcast.sources.tables import InputTables
from pyspark.sql import functions as F


def _local(epoch, zone):
    if epoch is None or zone is None:
        return None
    try:
        tz = ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError):
        return None
    return dt.datetime.fromtimestamp(epoch, tz).strftime("%Y-%m-%d %H:%M:%S")


def test_quantiles_are_within_the_rank_tolerance(spark, sf001):
    rows = feeds.weather_feed_rows(InputTables(spark, sf001).read("weather_responses")).where(F.col("temp").isNotNull())
    groups = defaultdict(list)
    for r in rows.select("country", "run_date", "temp").collect():
        groups[(r["country"], r["run_date"])].append(r["temp"])
    out = {(r["country"], r["run_date"]): r for r in reports.forecast_temperature_quantiles(spark, sf001).collect()}
    assert set(out) == set(groups)
    for key, temps in groups.items():
        temps.sort()
        n = len(temps)
        assert out[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i + 1 for i, t in enumerate(temps) if sum(1 for x in temps if x <= t) >= q * n)
            value = out[key][col]
            ranks = [i + 1 for i, t in enumerate(temps) if t == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1 + 1e-9, (key, q)
            assert not math.isnan(value)
