"""SQL statements (DuckDB) of report queries over the response logs."""

from passcast.plans.feeds_sql import (HOUR_ELEMENTS, PASS_ROWS, PASS_WEATHER_TABLE_SQL, VALID_PASSES,
                                      VALID_WEATHER, WEATHER_ROWS, WINNERS, _dbl, _decimal, _int)

_PASS_WINNERS = "(" + WINNERS.format(valid="(" + VALID_PASSES + ")") + ")"
_WEATHER_WINNERS = "(" + WINNERS.format(valid="(" + VALID_WEATHER + ")") + ")"

FETCH_HEALTH_DAILY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) 'passes' AS feed, * FROM pass_responses
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (response_id) 'weather' AS feed, * FROM weather_responses)
), c AS (
  SELECT *, status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND (
      (feed = 'passes' AND json_type(body, '$.info') IS NOT DISTINCT FROM 'OBJECT') OR
      (feed = 'weather' AND json_type(body, '$.hourly') IS NOT DISTINCT FROM 'ARRAY'
                        AND json_array_length(body, '$.hourly') > 0)) AS ok
  FROM r
)
SELECT feed, run_date, count(*)::BIGINT AS calls, count_if(ok)::BIGINT AS ok,
  count_if(status IS NULL OR status <> 200)::BIGINT AS http_errors,
  count_if(status = 200 AND NOT ok)::BIGINT AS bad_bodies,
  count_if(attempt > 1)::BIGINT AS retried,
  count_if(CAST(timezone('UTC', fetched_at) AS DATE) > run_date)::BIGINT AS late
FROM c GROUP BY feed, run_date
"""

PASS_COUNT_CONSISTENCY_SQL = f"""
WITH w AS {_PASS_WINNERS},
c AS (SELECT *, CASE WHEN json_type(body, '$.passes') = 'ARRAY' THEN json_array_length(body, '$.passes') ELSE 0 END::INTEGER AS passes,
             {_int('body', '$.info.passescount')} AS reported FROM w)
SELECT response_id, run_date, city, region, country, passes, reported, passes = 0 AS placeholder,
       coalesce(reported <> passes, true) AS mismatch
FROM c
"""

WEATHER_CONDITION_GAPS_SQL = f"""
WITH w AS {_WEATHER_WINNERS}, e AS ({HOUR_ELEMENTS.format(source='w')})
SELECT run_date, count(*)::BIGINT AS hours,
  count_if(json_type(h, '$.weather') = 'ARRAY' AND json_array_length(h, '$.weather') >= 2)::BIGINT AS multi_condition_hours,
  count_if(json_type(h, '$.weather') IS DISTINCT FROM 'ARRAY' OR json_array_length(h, '$.weather') = 0)::BIGINT AS no_condition_hours
FROM e GROUP BY run_date
"""

COORDINATE_DRIFT_SQL = f"""
WITH w AS {_WEATHER_WINNERS},
c AS (SELECT response_id, run_date, city, region, {_decimal('latitude')} AS request_lat, {_decimal('longitude')} AS request_lon,
             {_dbl('body', '$.lat')} AS response_lat, {_dbl('body', '$.lon')} AS response_lon FROM w)
SELECT * FROM c
WHERE request_lat IS NOT NULL AND request_lon IS NOT NULL AND response_lat IS NOT NULL AND response_lon IS NOT NULL
  AND (abs(request_lat - response_lat) > 0.00005 OR abs(request_lon - response_lon) > 0.00005)
"""

REPEATED_PASS_FETCHES_SQL = f"""
WITH p AS ({PASS_ROWS})
SELECT city, region, country, startutc, count(DISTINCT run_date)::BIGINT AS partitions,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM p WHERE city IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND startutc IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT run_date) >= 2
"""

FORECAST_HORIZON_COVERAGE_SQL = f"""
WITH w AS ({WEATHER_ROWS})
SELECT city, region, country, run_date, count(*)::BIGINT AS hours,
  count(DISTINCT floor(dt / 3600))::BIGINT AS distinct_hours, min(dt) AS first_dt, max(dt) AS last_dt,
  (floor(max(dt) / 3600) - floor(min(dt) / 3600) + 1 - count(DISTINCT floor(dt / 3600)))::BIGINT AS missing_hours
FROM w GROUP BY city, region, country, run_date
"""

FORECAST_REVISION_DRIFT_SQL = f"""
WITH w AS ({WEATHER_ROWS}),
s AS (SELECT city, region, country, dt, run_date, max(temp) AS temp FROM w
      WHERE temp IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND dt IS NOT NULL
      GROUP BY ALL)
SELECT city, region, country, dt, count(*)::BIGINT AS snapshots, min(run_date) AS first_run_date,
  max(run_date) AS last_run_date, arg_min(temp, run_date) AS first_temp, arg_max(temp, run_date) AS last_temp,
  arg_max(temp, run_date) - arg_min(temp, run_date) AS temp_change
FROM s GROUP BY city, region, country, dt HAVING count(*) >= 2
"""

CONDITION_AT_PASS_SUMMARY_SQL = f"""
SELECT country, main, count(*)::BIGINT AS passes, avg(clouds) AS mean_clouds FROM ({PASS_WEATHER_TABLE_SQL})
GROUP BY country, main
"""

BEST_PASS_PER_LOCATION_SQL = f"""
WITH f AS ({PASS_WEATHER_TABLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY city, region, country ORDER BY clouds NULLS LAST, mag NULLS LAST,
        start_date NULLS LAST, start_time NULLS LAST, main NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY city, region, country) AS passes FROM f)
SELECT city, region, country, start_date, start_time, clouds, mag, main, passes::BIGINT AS passes FROM r WHERE rn = 1
"""

PASS_VISIBILITY_LOCAL_HOUR_SQL = f"""
SELECT country, CAST(substr(start_time, 1, 2) AS INTEGER) AS local_hour, count(*)::BIGINT AS passes,
       count_if(clouds < 25)::BIGINT AS clear_passes, avg(clouds) AS mean_clouds
FROM ({PASS_WEATHER_TABLE_SQL}) GROUP BY ALL
"""

PASS_OUTLOOK_SQL = f"""
WITH p AS (
  SELECT city, region, country, startutc, run_date, max(maxel) AS maxel, max(mag) AS mag FROM ({PASS_ROWS})
  WHERE city IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL AND startutc IS NOT NULL
  GROUP BY city, region, country, startutc, run_date
  QUALIFY row_number() OVER (PARTITION BY city, region, country, startutc ORDER BY run_date DESC) = 1
), w AS (
  SELECT city, region, country, floor(dt / 3600) AS hour, run_date, max(temp) AS temp, max(clouds) AS clouds, max(main) AS main
  FROM ({WEATHER_ROWS}) GROUP BY city, region, country, floor(dt / 3600), run_date
  QUALIFY row_number() OVER (PARTITION BY city, region, country, floor(dt / 3600) ORDER BY run_date DESC) = 1
)
SELECT p.city, p.region, p.country, p.startutc, p.run_date AS pass_run_date, p.maxel, p.mag,
       w.run_date AS forecast_run_date, w.temp, w.clouds, w.main
FROM p LEFT JOIN w ON p.city = w.city AND p.region = w.region AND p.country = w.country AND floor(p.startutc / 3600) = w.hour
"""

PERIOD_PASS_REPORT_SQL = f"""
WITH o AS (
  SELECT *, DATE '1970-01-01' + floor(startutc / 86400)::INTEGER AS d FROM ({PASS_OUTLOOK_SQL})
  WHERE startutc BETWEEN -62135596800 AND 253402300799
)
SELECT period, date_trunc(period, d)::DATE AS period_start, country, region, count(*)::BIGINT AS passes,
       count(DISTINCT city)::BIGINT AS locations, count(forecast_run_date)::BIGINT AS forecast_passes, avg(clouds) AS mean_clouds
FROM o, (VALUES ('week'), ('month')) t(period) GROUP BY ALL
"""

LOCATION_RUN_TRACE_SQL = f"""
WITH p AS ({PASS_ROWS}), w AS ({WEATHER_ROWS}),
d AS (SELECT run_date FROM pass_responses UNION SELECT run_date FROM weather_responses),
l AS (SELECT DISTINCT city, region, country, run_date FROM city_list, d),
j AS (SELECT DISTINCT w.city, w.region, w.country, w.run_date FROM p JOIN w ON p.city = w.city AND p.region = w.region
      AND p.country = w.country AND floor(p.startutc / 3600) = floor(w.dt / 3600) AND p.run_date <= w.run_date)
SELECT city, region, country, run_date, CASE
  WHEN (city, region, country, run_date) IN (SELECT (city, region, country, run_date) FROM j) THEN 'joined'
  WHEN (city, region, country, run_date) NOT IN (SELECT (city, region, country, run_date) FROM pass_responses WHERE city IS NOT NULL) THEN 'passes_not_called'
  WHEN (city, region, country, run_date) NOT IN (SELECT (city, region, country, run_date) FROM p) THEN 'passes_invalid'
  WHEN (city, region, country, run_date) NOT IN (SELECT (city, region, country, run_date) FROM weather_responses WHERE city IS NOT NULL) THEN 'weather_not_called'
  WHEN (city, region, country, run_date) NOT IN (SELECT (city, region, country, run_date) FROM w) THEN 'weather_invalid'
  WHEN (city, region, country, run_date) NOT IN (SELECT (city, region, country, run_date) FROM p WHERE startutc IS NOT NULL) THEN 'no_pass'
  ELSE 'outside_forecast' END AS outcome
FROM l
"""
