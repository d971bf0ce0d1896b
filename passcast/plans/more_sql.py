"""SQL statements (DuckDB) of location list, message, key, alarm-state and
JSON type queries."""

from passcast.plans.feeds_sql import LATEST_RUN_DATE, VALID_PASSES, VALID_WEATHER, _decimal
from passcast.plans.logs import FAILURE_ALARM_WINDOWS_SQL

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


COORDINATE_CAST_SQL = f"""
SELECT city, region, latitude, longitude, {_decimal('latitude')} AS lat, {_decimal('longitude')} AS lon
FROM city_list
"""

CITY_LIST_VALIDATION_SQL = f"""
WITH l AS (
  SELECT city, region, country, country_code, latitude, longitude, count(*)::BIGINT AS n_rows
  FROM city_list GROUP BY ALL
), p AS (
  SELECT {_trim('city')} AS tc, {_trim('region')} AS tr, count(*) AS pair_rows FROM city_list GROUP BY ALL
), x AS (
  SELECT l.*, p.pair_rows FROM l JOIN p ON {_trim('l.city')} IS NOT DISTINCT FROM p.tc
                                    AND {_trim('l.region')} IS NOT DISTINCT FROM p.tr
), probs AS (
  SELECT *, 'empty_field' AS problem FROM x
  WHERE coalesce({_trim('city')} = '', true) OR coalesce({_trim('region')} = '', true)
     OR coalesce({_trim('country')} = '', true) OR coalesce({_trim('country_code')} = '', true)
     OR coalesce({_trim('latitude')} = '', true) OR coalesce({_trim('longitude')} = '', true)
  UNION ALL SELECT *, 'padded_text' FROM x WHERE city <> {_trim('city')} OR region <> {_trim('region')}
  UNION ALL SELECT *, 'bad_coordinate' FROM x
  WHERE NOT coalesce({_decimal('latitude')} BETWEEN -90 AND 90 AND {_decimal('longitude')} BETWEEN -180 AND 180, false)
  UNION ALL SELECT *, 'duplicate_location' FROM x WHERE pair_rows > 1
)
SELECT city, region, country, country_code, latitude, longitude, problem, n_rows FROM probs
"""

LOCATION_MESSAGE_DECODE_SQL = """
WITH d AS (SELECT batch_id, queue, received_at, unnest(records) AS r FROM queue_batches),
c AS (SELECT *, json_valid(r.body) AND json_type(r.body) = 'OBJECT' AS ok FROM d)
SELECT batch_id, queue, timezone('UTC', received_at) AS received_at, r.message_id AS message_id,
  CASE WHEN regexp_full_match(regexp_replace(r.receive_count, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(r.receive_count, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS receive_count,
  coalesce(ok, false) AS decodable,
  CASE WHEN ok THEN json_extract_string(r.body, '$.city') END AS city,
  CASE WHEN ok THEN json_extract_string(r.body, '$.latitude') END AS lat,
  CASE WHEN ok THEN json_extract_string(r.body, '$.longitude') END AS lon,
  CASE WHEN ok THEN json_extract_string(r.body, '$.region') END AS region,
  CASE WHEN ok THEN json_extract_string(r.body, '$.country') END AS country,
  CASE WHEN ok THEN json_extract_string(r.body, '$.country_code') END AS country_code
FROM c
"""

MESSAGE_DEAD_LETTERS_SQL = f"""
WITH d AS (SELECT queue, unnest(records) AS r FROM queue_batches),
m AS (
  SELECT queue, r.message_id AS message_id,
    max(CASE WHEN regexp_full_match(regexp_replace(r.receive_count, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(r.receive_count, '^\\s+|\\s+$', '', 'g') AS INTEGER) END) AS receives,
    bool_and(coalesce(json_valid(r.body) AND json_type(r.body) = 'OBJECT', false)) AS decodable
  FROM d GROUP BY ALL
), a AS (
  SELECT DISTINCT 'passes' AS queue, message_id FROM ({VALID_PASSES})
  UNION SELECT DISTINCT 'weather', message_id FROM ({VALID_WEATHER})
), c AS (
  SELECT m.*, CASE WHEN NOT decodable THEN 'undecodable'
                   WHEN coalesce(receives > 3, false) THEN 'too_many_receives'
                   WHEN a.message_id IS NULL THEN 'no_valid_response' END AS reason
  FROM m LEFT JOIN a ON m.queue = a.queue AND m.message_id = a.message_id
)
SELECT queue, message_id, receives, reason FROM c WHERE reason IS NOT NULL
"""

LANDING_KEY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) 'passes' AS feed, response_id, run_date, country_code, region, city FROM pass_responses
  UNION ALL SELECT * FROM (SELECT DISTINCT ON (response_id) 'weather' AS feed, response_id, run_date, country_code,
    region, city FROM weather_responses)
)
SELECT feed, response_id, strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
  strftime(run_date, '%d') AS day,
  feed || '/year=' || strftime(run_date, '%Y') || '/month=' || strftime(run_date, '%m') || '/day=' ||
  strftime(run_date, '%d') || '/' || feed || '-' || country_code || '-' || region || '-' ||
  strftime(run_date, '%Y_%m_%d') || '-' || city || '-utc.json' AS landing_key
FROM r
"""

RUN_DAY_FILTER_SQL = """
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM weather_responses
WHERE run_date = (SELECT max(run_date) FROM weather_responses)
"""

ALARM_STATE_CHANGES_SQL = f"""
WITH w AS ({FAILURE_ALARM_WINDOWS_SQL}),
s AS (SELECT source, window_start, CASE WHEN alarm THEN 'ALARM' ELSE 'OK' END AS state FROM w),
l AS (SELECT *, lag(state) OVER (PARTITION BY source ORDER BY window_start) AS previous_state FROM s)
SELECT source, window_start, state, previous_state FROM l
WHERE (previous_state IS NULL AND state = 'ALARM') OR (previous_state IS NOT NULL AND state <> previous_state)
"""

COVERAGE_SET_DIFF_SQL = f"""
WITH v AS (
  SELECT 'passes' AS feed, city, region FROM ({VALID_PASSES}) WHERE run_date = {LATEST_RUN_DATE}
  UNION ALL SELECT 'weather', city, region FROM ({VALID_WEATHER}) WHERE run_date = {LATEST_RUN_DATE}
), t AS (
  SELECT f.feed, c.city, c.region, true AS listed, false AS loaded
  FROM city_list c, (VALUES ('passes'), ('weather')) f(feed)
  UNION ALL SELECT feed, city, region, false, true FROM v
), g AS (SELECT feed, city, region, bool_or(listed) AS listed, bool_or(loaded) AS loaded FROM t GROUP BY ALL)
SELECT feed, city, region, CASE WHEN listed THEN 'missing' ELSE 'unexpected' END AS side
FROM g WHERE listed <> loaded
"""

JSON_TYPE_DRIFT_SQL = f"""
WITH b AS (
  SELECT 'passes' AS feed, unnest(json_extract(body, '$.passes')::JSON[]) AS e FROM ({VALID_PASSES})
  WHERE json_type(body, '$.passes') = 'ARRAY'
  UNION ALL SELECT 'weather', unnest(json_extract(body, '$.hourly')::JSON[]) FROM ({VALID_WEATHER})
), f AS (
  SELECT feed, unnest(map_entries(from_json(e, '"MAP(VARCHAR, JSON)"'))) AS kv FROM b WHERE json_type(e) = 'OBJECT'
), t AS (
  SELECT feed, kv.key AS field, CASE WHEN kv.value IS NULL THEN 'NULL' ELSE json_type(kv.value) END AS jt FROM f
)
SELECT feed, field,
  CASE jt WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE lower(jt) END AS json_type,
  count(*)::BIGINT AS occurrences
FROM t GROUP BY ALL
"""
