"""SQL statements (DuckDB) of the daily checks at the latest run date."""

from passcast.plans.feeds_sql import LATEST_RUN_DATE, PASS_ROWS, PASS_WEATHER_TABLE_SQL, WEATHER_ROWS

_P = f"(SELECT * FROM ({PASS_ROWS}) WHERE run_date = {LATEST_RUN_DATE})"
_W = f"(SELECT * FROM ({WEATHER_ROWS}) WHERE run_date = {LATEST_RUN_DATE})"
_F = f"({PASS_WEATHER_TABLE_SQL})"

LOCATION_COVERAGE_CHECK_SQL = f"""
WITH e AS (SELECT count(*)::BIGINT AS n FROM city_list),
o AS (
  SELECT 'passes' AS table_name, count(DISTINCT (city, region))::BIGINT AS observed FROM {_P}
  UNION ALL SELECT 'weather', count(DISTINCT (city, region))::BIGINT FROM {_W}
)
SELECT table_name, observed, e.n AS expected, observed = e.n AS passed FROM o, e
"""

PASSES_DUPLICATE_CHECK_SQL = f"""
SELECT city, region, startutc, count(*)::BIGINT AS duplicates FROM {_P}
GROUP BY city, region, startutc HAVING count(*) > 1
"""

WEATHER_DUPLICATE_CHECK_SQL = f"""
SELECT city, region, dt, count(*)::BIGINT AS duplicates FROM {_W}
GROUP BY city, region, dt HAVING count(*) > 1
"""

FINAL_DUPLICATE_CHECK_SQL = f"""
SELECT city, region, start_time, count(*)::BIGINT AS duplicates FROM {_F}
GROUP BY city, region, start_time HAVING count(*) > 1
"""

PASSES_NULL_CHECK_SQL = f"""
SELECT city, region, startutc, count(*)::BIGINT AS containing_nulls FROM {_P}
WHERE city IS NULL OR lat IS NULL OR lon IS NULL OR region IS NULL OR country IS NULL
   OR satid IS NULL OR satname IS NULL OR transactionscount IS NULL
GROUP BY city, region, startutc
"""

_WEATHER_REQUIRED = ["city", "lat", "lon", "region", "country", "timezone", "timezone_offset", "dt", "temp",
                     "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds", "visibility",
                     "wind_speed", "wind_deg", "wind_gust", "pop", "id", "main", "description", "icon"]

WEATHER_NULL_CHECK_SQL = f"""
WITH g AS (
  SELECT city, region, dt, count(*)::BIGINT AS containing_nulls FROM {_W}
  WHERE {' OR '.join(c + ' IS NULL' for c in _WEATHER_REQUIRED)}
  GROUP BY city, region, dt
)
SELECT city, region, dt, containing_nulls, (SELECT count(*) FROM g)::BIGINT AS violating_groups
FROM g ORDER BY city NULLS FIRST, region NULLS FIRST, dt NULLS FIRST LIMIT 3
"""
