"""SQL statements (DuckDB) of what the load, stream and suite queries leave
behind: partition rows, counts per day, registered partitions, verdicts."""

from passcast.plans.feeds_sql import (LATEST_RUN_DATE, PASS_ROWS, PASS_WEATHER_TABLE_SQL, PASSES_FLATTEN_SQL,
                                      VALID_PASSES, VALID_WEATHER, WEATHER_ROWS, WINNERS)
from passcast.plans.logs import FAILURE_ALARM_WINDOWS_SQL

_PASS_TABLE = ("city, lat, lon, region, country, satid, satname, transactionscount, passescount, startaz, "
               "startazcompass, startel, startutc, maxaz, maxazcompass, maxel, maxutc, endaz, endazcompass, endel, "
               "endutc, mag, duration, startvisibility, year, month, day")
_WEATHER_TABLE = ("city, lat, lon, region, country, timezone, timezone_offset, dt, temp, feels_like, pressure, "
                  "humidity, dew_point, uvi, clouds, visibility, wind_speed, wind_deg, wind_gust, pop, id, main, "
                  "description, icon, rain, snow, year, month, day")

PASS_FEED_DAILY_LOAD_SQL = f"SELECT {_PASS_TABLE} FROM ({PASS_ROWS}) WHERE run_date = {LATEST_RUN_DATE}"
WEATHER_FEED_DAILY_LOAD_SQL = f"SELECT {_WEATHER_TABLE} FROM ({WEATHER_ROWS}) WHERE run_date = {LATEST_RUN_DATE}"
FINAL_TABLE_DAILY_LOAD_SQL = PASS_WEATHER_TABLE_SQL
PASS_STREAM_INGEST_SQL = f"SELECT {_PASS_TABLE} FROM ({PASS_ROWS})"
WEATHER_STREAM_INGEST_SQL = f"SELECT {_WEATHER_TABLE} FROM ({WEATHER_ROWS})"
FAILURE_ALARM_STREAM_SQL = FAILURE_ALARM_WINDOWS_SQL

_DAYS = """
  SELECT t.table_name, d::DATE AS run_date
  FROM (VALUES ('passes'), ('weather'), ('final')) t(table_name),
       range((SELECT min(run_date) FROM (SELECT run_date FROM pass_responses UNION ALL SELECT run_date FROM weather_responses)),
             (SELECT max(run_date) FROM (SELECT run_date FROM pass_responses UNION ALL SELECT run_date FROM weather_responses))
             + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)"""

_FINAL_ALL_DAYS = f"""
  SELECT w.run_date, w.year, w.month, w.day FROM ({PASS_ROWS}) p JOIN ({WEATHER_ROWS}) w
    ON p.city = w.city AND p.region = w.region AND p.country = w.country
   AND floor(p.startutc / 3600) = floor(w.dt / 3600) AND p.run_date <= w.run_date"""

_COUNTS = f"""
  SELECT 'passes' AS table_name, run_date, count(*) AS n FROM ({PASS_ROWS}) GROUP BY ALL
  UNION ALL SELECT 'weather', run_date, count(*) FROM ({WEATHER_ROWS}) GROUP BY ALL
  UNION ALL SELECT 'final', run_date, count(*) FROM ({_FINAL_ALL_DAYS}) GROUP BY ALL"""

RUN_DATE_BACKFILL_SQL = f"""
SELECT d.table_name, d.run_date, coalesce(c.n, 0)::BIGINT AS rows
FROM ({_DAYS}) d LEFT JOIN ({_COUNTS}) c ON d.table_name = c.table_name AND d.run_date = c.run_date
"""

TABLE_REGISTER_SQL = f"""
SELECT DISTINCT table_name, strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day
FROM ({_COUNTS}) WHERE n > 0
"""

LANDING_JSON_SINK_SQL = f"""
WITH p AS ({WINNERS.format(valid='(' + VALID_PASSES + ')')}),
w AS ({WINNERS.format(valid='(' + VALID_WEATHER + ')')}),
o AS (
  SELECT 'passes' AS feed, run_date, country_code, region, city,
    greatest(1, CASE WHEN json_type(body, '$.passes') = 'ARRAY' THEN json_array_length(body, '$.passes') ELSE 0 END) AS records
  FROM p WHERE run_date = {LATEST_RUN_DATE}
  UNION ALL SELECT 'weather', run_date, country_code, region, city, json_array_length(body, '$.hourly')
  FROM w WHERE run_date = {LATEST_RUN_DATE}
)
SELECT feed,
  feed || '/year=' || strftime(run_date, '%Y') || '/month=' || strftime(run_date, '%m') || '/day=' ||
  strftime(run_date, '%d') || '/' || feed || '-' || country_code || '-' || region || '-' ||
  strftime(run_date, '%Y_%m_%d') || '-' || city || '-utc.json' AS landing_key,
  sum(records)::BIGINT AS records
FROM o GROUP BY ALL
"""

LANDED_KEY_PROGRESS_STREAM_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'passes' AS feed, run_date, country_code, region, city FROM ({VALID_PASSES})
  UNION ALL SELECT DISTINCT 'weather', run_date, country_code, region, city FROM ({VALID_WEATHER})
), c AS (SELECT feed, run_date, count(*)::BIGINT AS landed FROM v GROUP BY ALL),
e AS (SELECT count(*)::BIGINT AS n FROM city_list)
SELECT feed, run_date, landed, e.n AS expected,
  CASE WHEN landed = e.n THEN 'complete' WHEN landed < e.n THEN 'incomplete' ELSE 'excess' END AS status
FROM c, e
"""

APPROX_LOCATION_COVERAGE_SQL = f"""
WITH d AS (
  SELECT DISTINCT 'passes' AS table_name, run_date FROM pass_responses
  UNION ALL SELECT DISTINCT 'weather', run_date FROM weather_responses
), n AS (
  SELECT 'passes' AS table_name, run_date, count(DISTINCT (city, region)) AS k FROM ({PASS_ROWS}) GROUP BY ALL
  UNION ALL SELECT 'weather', run_date, count(DISTINCT (city, region)) FROM ({WEATHER_ROWS}) GROUP BY ALL
)
SELECT d.table_name, d.run_date, coalesce(n.k, 0)::DOUBLE AS approx_locations
FROM d LEFT JOIN n ON d.table_name = n.table_name AND d.run_date = n.run_date
"""

EPOCH_RANGE_CHECK_SQL = f"""
SELECT response_id, city, region, startutc, maxutc, endutc, startvisibility FROM ({PASSES_FLATTEN_SQL})
WHERE startutc > 2147483647 OR maxutc > 2147483647 OR endutc > 2147483647 OR startvisibility > 2147483647
"""

_P = f"(SELECT * FROM ({PASS_ROWS}) WHERE run_date = {LATEST_RUN_DATE})"
_W = f"(SELECT * FROM ({WEATHER_ROWS}) WHERE run_date = {LATEST_RUN_DATE})"
_WEATHER_REQUIRED = ["city", "lat", "lon", "region", "country", "timezone", "timezone_offset", "dt", "temp",
                     "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds", "visibility",
                     "wind_speed", "wind_deg", "wind_gust", "pop", "id", "main", "description", "icon"]
_PASS_REQUIRED = ["city", "lat", "lon", "region", "country", "satid", "satname", "transactionscount"]

DAILY_QUALITY_SUITE_SQL = f"""
WITH e AS (SELECT count(*)::BIGINT AS n FROM city_list),
o AS (
  SELECT 'passes' AS table_name, 'cities_input_and_output' AS check_name, count(DISTINCT (city, region))::BIGINT AS observed,
         (SELECT n FROM e) AS expected FROM {_P}
  UNION ALL SELECT 'weather', 'cities_input_and_output', count(DISTINCT (city, region))::BIGINT, (SELECT n FROM e) FROM {_W}
  UNION ALL SELECT 'passes', 'no_duplicates', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT 1 FROM {_P} GROUP BY city, region, startutc HAVING count(*) > 1)
  UNION ALL SELECT 'weather', 'no_duplicates', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT 1 FROM {_W} GROUP BY city, region, dt HAVING count(*) > 1)
  UNION ALL SELECT 'final', 'no_duplicates', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT 1 FROM ({PASS_WEATHER_TABLE_SQL}) GROUP BY city, region, start_time HAVING count(*) > 1)
  UNION ALL SELECT 'passes', 'null_values', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT 1 FROM {_P} WHERE {' OR '.join(c + ' IS NULL' for c in _PASS_REQUIRED)} GROUP BY city, region, startutc)
  UNION ALL SELECT 'weather', 'null_values', count(*)::BIGINT, 0::BIGINT FROM (
    SELECT 1 FROM {_W} WHERE {' OR '.join(c + ' IS NULL' for c in _WEATHER_REQUIRED)} GROUP BY city, region, dt)
)
SELECT table_name, check_name, observed, expected, observed = expected AS passed FROM o
"""

INGEST_COMPLETENESS_GATE_SQL = """
WITH k AS (
  SELECT DISTINCT split_part(landing_key, '/', 1) AS feed,
    regexp_extract(landing_key, '(^|/)year=([^/]*)', 2) AS year,
    regexp_extract(landing_key, '(^|/)month=([^/]*)', 2) AS month,
    regexp_extract(landing_key, '(^|/)day=([^/]*)', 2) AS day, landing_key
  FROM landed_lines
), inv AS (SELECT feed, year, month, day, count(*) AS n FROM k GROUP BY ALL),
b AS (SELECT min(TRY_CAST(year || '-' || month || '-' || day AS DATE)) AS lo,
             max(TRY_CAST(year || '-' || month || '-' || day AS DATE)) AS hi FROM inv),
g AS (SELECT f.feed, r.d::DATE AS run_date FROM (VALUES ('passes'), ('weather')) f(feed),
      range((SELECT lo FROM b), (SELECT hi FROM b) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
e AS (SELECT count(*)::BIGINT AS n FROM city_list)
SELECT g.feed, g.run_date, coalesce(inv.n, 0)::BIGINT AS landed, e.n AS expected,
  CASE WHEN coalesce(inv.n, 0) = e.n THEN 'complete' WHEN coalesce(inv.n, 0) < e.n THEN 'incomplete' ELSE 'excess' END AS status
FROM g CROSS JOIN e LEFT JOIN inv ON inv.feed = g.feed AND inv.year = strftime(g.run_date, '%Y')
  AND inv.month = strftime(g.run_date, '%m') AND inv.day = strftime(g.run_date, '%d')
"""

LOCATIONS_CSV_SCAN_SQL = """
SELECT coalesce(city, '') AS city, coalesce(region, '') AS region, coalesce(country, '') AS country,
       coalesce(country_code, '') AS country_code, coalesce(latitude, '') AS latitude,
       coalesce(longitude, '') AS longitude
FROM city_list
"""

TEMPLATED_SQL_QUERY_SQL = f"""
SELECT run_date, status, count(*)::BIGINT AS rows_logged, count(DISTINCT response_id)::BIGINT AS calls
FROM pass_responses WHERE run_date = {LATEST_RUN_DATE} GROUP BY run_date, status
"""

_SAMPLE_SOURCES = [
    ("passes", "no_duplicates", f"SELECT city, region, startutc, count(*) AS v FROM {_P} GROUP BY ALL HAVING count(*) > 1",
     ["city", "region", "startutc"]),
    ("passes", "null_values", f"SELECT city, region, startutc, count(*) AS v FROM {_P} WHERE "
     + " OR ".join(c + " IS NULL" for c in _PASS_REQUIRED) + " GROUP BY ALL", ["city", "region", "startutc"]),
    ("weather", "no_duplicates", f"SELECT city, region, dt, count(*) AS v FROM {_W} GROUP BY ALL HAVING count(*) > 1",
     ["city", "region", "dt"]),
    ("weather", "null_values", f"SELECT city, region, dt, count(*) AS v FROM {_W} WHERE "
     + " OR ".join(c + " IS NULL" for c in _WEATHER_REQUIRED) + " GROUP BY ALL", ["city", "region", "dt"]),
    ("final", "no_duplicates", f"SELECT city, region, start_time, count(*) AS v FROM ({PASS_WEATHER_TABLE_SQL}) "
     "GROUP BY ALL HAVING count(*) > 1", ["city", "region", "start_time"]),
]

QUALITY_REPORT_SAMPLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{t}' AS table_name, '{c}' AS check_name,
    CAST(row_number() OVER (ORDER BY {', '.join(k + ' NULLS FIRST' for k in keys)}) AS INTEGER) AS sample_rank,
    to_json({{{', '.join(f"'{k}': {k}" for k in keys)}}}) AS key, v::BIGINT AS violations
  FROM ({src})) WHERE sample_rank <= 100"""
    for t, c, src, keys in _SAMPLE_SOURCES)
