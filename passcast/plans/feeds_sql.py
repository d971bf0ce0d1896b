"""SQL statements (DuckDB dialect, input tables as views under their names)
of what the feed queries return.  They restate the rules independently of
the DataFrame code: validity, last-write-wins winners, flattening with
per-field type conversion, local time rendering and the hour-bucket join."""


def _int(doc: str, path: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS {sql_type}) END")


def _dbl(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS DOUBLE) END")


def _str(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def _decimal(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _local(epoch: str, zone: str) -> str:
    return (f"CASE WHEN {zone} IN (SELECT name FROM pg_timezone_names()) AND {epoch} IS NOT NULL "
            f"THEN strftime(timezone({zone}, to_timestamp({epoch})), '%Y-%m-%d %H:%M:%S') END")


PASS_FIELDS = [("startAz", "D"), ("startAzCompass", "S"), ("startEl", "D"), ("startUTC", "L"),
               ("maxAz", "D"), ("maxAzCompass", "S"), ("maxEl", "D"), ("maxUTC", "L"),
               ("endAz", "D"), ("endAzCompass", "S"), ("endEl", "D"), ("endUTC", "L"),
               ("mag", "D"), ("duration", "I"), ("startVisibility", "L")]
HOUR_FIELDS = [("temp", "D"), ("feels_like", "D"), ("pressure", "I"), ("humidity", "I"), ("dew_point", "D"),
               ("uvi", "D"), ("clouds", "I"), ("visibility", "I"), ("wind_speed", "D"), ("wind_deg", "I"),
               ("wind_gust", "D"), ("pop", "D")]


def _typed(doc: str, path: str, kind: str) -> str:
    return {"D": _dbl, "S": _str, "I": _int}.get(kind, lambda d, p: _int(d, p, "BIGINT"))(doc, path)


VALID_PASSES = """
  SELECT DISTINCT ON (response_id) * FROM pass_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.info') = 'OBJECT'"""

VALID_WEATHER = """
  SELECT DISTINCT ON (response_id) * FROM weather_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.hourly') = 'ARRAY' AND json_array_length(body, '$.hourly') > 0"""

WINNERS = """
  SELECT * FROM {valid} QUALIFY row_number() OVER (
    PARTITION BY run_date, country_code, region, city ORDER BY fetched_at DESC, response_id DESC) = 1"""

PASS_ELEMENTS = """
  SELECT r.*, unnest(CASE WHEN json_type(body, '$.passes') = 'ARRAY' AND json_array_length(body, '$.passes') > 0
                          THEN json_extract(body, '$.passes')::JSON[] ELSE [NULL::JSON] END) AS p
  FROM {source} r"""

HOUR_ELEMENTS = """
  SELECT r.*, unnest(json_extract(body, '$.hourly')::JSON[]) AS h FROM {source} r"""

PASS_COLUMNS = ",\n  ".join(
    [_int("body", "$.info.satid") + " AS satid", _str("body", "$.info.satname") + " AS satname",
     _int("body", "$.info.transactionscount") + " AS transactionscount",
     _int("body", "$.info.passescount") + " AS passescount"]
    + [_typed("p", "$." + n, k) + f" AS {n.lower()}" for n, k in PASS_FIELDS])

HOUR_COLUMNS = ",\n  ".join(
    [_dbl("body", "$.lat") + " AS lat", _dbl("body", "$.lon") + " AS lon", _str("body", "$.timezone") + " AS timezone",
     _int("body", "$.timezone_offset") + " AS timezone_offset", _int("h", "$.dt", "BIGINT") + " AS dt"]
    + [_typed("h", "$." + n, k) + f" AS {n}" for n, k in HOUR_FIELDS]
    + [_int("h", "$.weather[0].id") + " AS id", _str("h", "$.weather[0].main") + " AS main",
       _str("h", "$.weather[0].description") + " AS description", _str("h", "$.weather[0].icon") + " AS icon",
       "CASE WHEN json_type(h, '$.rain') = 'OBJECT' THEN {'1h': " + _dbl("h", "$.rain.1h") + "} END AS rain",
       "CASE WHEN json_type(h, '$.snow') = 'OBJECT' THEN {'1h': " + _dbl("h", "$.snow.1h") + "} END AS snow"])

PARTS = "strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month, strftime(run_date, '%d') AS day"

LATEST_RUN_DATE = "(SELECT max(run_date) FROM (SELECT run_date FROM pass_responses UNION ALL SELECT run_date FROM weather_responses))"

PASSES_FLATTEN_SQL = f"""
WITH v AS ({VALID_PASSES}), e AS ({PASS_ELEMENTS.format(source='v')})
SELECT response_id, city, latitude AS lat, longitude AS lon, region, country,
  {PASS_COLUMNS}
FROM e
"""

WEATHER_FLATTEN_SQL = f"""
WITH v AS ({VALID_WEATHER}), e AS ({HOUR_ELEMENTS.format(source='v')})
SELECT response_id, city, region, country,
  {HOUR_COLUMNS}
FROM e
"""

PASS_ROWS = f"""
  SELECT run_date, city, {_decimal('latitude')} AS lat, {_decimal('longitude')} AS lon, region, country,
    {PASS_COLUMNS}, {PARTS}
  FROM ({PASS_ELEMENTS.format(source='(' + WINNERS.format(valid='(' + VALID_PASSES + ')') + ')')})"""

WEATHER_ROWS = f"""
  SELECT run_date, city, region, country, {HOUR_COLUMNS}, {PARTS}
  FROM ({HOUR_ELEMENTS.format(source='(' + WINNERS.format(valid='(' + VALID_WEATHER + ')') + ')')})"""

PASS_WEATHER_TABLE_SQL = f"""
WITH p AS ({PASS_ROWS}), w AS ({WEATHER_ROWS})
SELECT p.city, p.lat, p.lon, p.region, p.country, w.timezone,
  substr({_local('p.startvisibility', 'w.timezone')}, 12, 8) AS start_time,
  substr({_local('p.startvisibility', 'w.timezone')}, 1, 10) AS start_date,
  p.startaz, p.startazcompass, p.startel, p.maxaz, p.maxazcompass, p.maxel,
  substr({_local('p.maxutc', 'w.timezone')}, 12, 8) AS max_time,
  substr({_local('p.maxutc', 'w.timezone')}, 1, 10) AS max_date,
  p.endaz, p.endazcompass,
  substr({_local('p.endutc', 'w.timezone')}, 12, 8) AS end_time,
  substr({_local('p.endutc', 'w.timezone')}, 1, 10) AS end_date,
  p.mag, p.duration, w.temp, w.feels_like, w.pressure, w.humidity, w.dew_point, w.clouds, w.visibility,
  w.wind_speed, w.wind_deg, w.wind_gust, w.pop, w.main, w.description, w.rain, w.snow, w.year, w.month, w.day
FROM p JOIN w
  ON p.city = w.city AND p.region = w.region AND p.country = w.country
 AND floor(p.startutc / 3600) = floor(w.dt / 3600)
WHERE p.run_date <= {LATEST_RUN_DATE} AND w.run_date = {LATEST_RUN_DATE}
"""

HOUR_BUCKET_JOIN_SQL = f"""
WITH p AS ({PASS_ROWS}), w AS ({WEATHER_ROWS})
SELECT p.city, p.region, p.country, p.startutc, p.startvisibility, w.dt,
       p.run_date AS pass_run_date, w.run_date AS weather_run_date
FROM p JOIN w
  ON p.city = w.city AND p.region = w.region AND p.country = w.country
 AND floor(p.startutc / 3600) = floor(w.dt / 3600)
WHERE p.run_date <= {LATEST_RUN_DATE} AND w.run_date = {LATEST_RUN_DATE}
"""

LOCAL_TIME_COLUMNS_SQL = f"""
WITH w AS ({WEATHER_ROWS})
SELECT city, region, dt, timezone,
  substr({_local('dt', 'timezone')}, 1, 10) AS local_date,
  substr({_local('dt', 'timezone')}, 12, 8) AS local_time
FROM w WHERE run_date = {LATEST_RUN_DATE}
"""

LATEST_RESPONSES_SQL = f"""
WITH v AS (
  SELECT 'passes' AS feed, * FROM ({VALID_PASSES})
  UNION ALL SELECT 'weather' AS feed, * FROM ({VALID_WEATHER})
)
SELECT feed, run_date, country_code, region, city,
  arg_max(response_id, (fetched_at, response_id)) AS response_id,
  timezone('UTC', max(fetched_at)) AS fetched_at,
  (count(*) - 1)::BIGINT AS superseded
FROM v GROUP BY feed, run_date, country_code, region, city
"""

RESPONSE_DEAD_LETTERS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) 'passes' AS feed, response_id, message_id, run_date, city, region, status, body
  FROM pass_responses
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (response_id) 'weather' AS feed, response_id, message_id, run_date, city, region,
    status, body FROM weather_responses)
), c AS (
  SELECT *, CASE
    WHEN status IS NULL OR status <> 200 THEN 'http_status'
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
    WHEN feed = 'passes' AND json_type(body, '$.info') IS DISTINCT FROM 'OBJECT' THEN 'missing_info'
    WHEN feed = 'weather' AND (json_type(body, '$.hourly') IS DISTINCT FROM 'ARRAY'
                               OR json_array_length(body, '$.hourly') = 0) THEN 'missing_hourly'
  END AS reason FROM r
)
SELECT feed, response_id, message_id, run_date, city, region, status, reason FROM c WHERE reason IS NOT NULL
"""
