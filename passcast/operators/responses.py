"""Provider responses: parsing, validation, dead letters and winner selection.

Every provider call is one row of a response log (``response_id``,
``message_id``, request location, ``run_date``, ``fetched_at``, ``status``,
``attempt``, ``body``).  A response is valid when the call returned HTTP 200
and its body is a JSON object with an ``info`` object (passes) or a non-empty
``hourly`` array (weather).  Per feed, run date and landing key
``(country_code, region, city)`` the valid response with the greatest
``(fetched_at, response_id)`` wins: the last write wins, as when a redelivered
message rewrites the same landed object.

Bodies are parsed once, map-side, with a fixed schema and partial results
(an unconvertible field is NULL, the rest of the record survives).  The winner
is picked with ``max_by`` in a grouped aggregation, so each map task sends at
most one candidate per key to the shuffle: a location re-fetched every few
minutes all day (a hot key) costs one row per task, not all its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S
from passcast.functions.jsontext import is_json_object, is_one_object

FEEDS = ("passes", "weather")
LANDING_KEY = ["country_code", "region", "city"]
REQUEST_COLUMNS = [
    "response_id", "message_id", "city", "region", "country", "country_code",
    "latitude", "longitude", "run_date", "fetched_at", "status", "attempt",
]


def body_schema(feed: str, shape_only: bool = False):
    if shape_only:
        return S.PASS_BODY_SHAPE if feed == "passes" else S.WEATHER_BODY_SHAPE
    return S.PASS_BODY if feed == "passes" else S.WEATHER_BODY


def parse_body(feed: str, body="body", shape_only: bool = False) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, body_schema(feed, shape_only), {
        "columnNameOfCorruptRecord": S.CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def with_validity(responses: DataFrame, feed: str, shape_only: bool = False) -> DataFrame:
    """Add ``parsed`` (typed body) and ``reason`` (NULL when valid).

    reason is the first that applies: ``http_status`` (status NULL or not
    200), ``unparseable`` (body NULL or not a JSON object), then
    ``missing_info`` for passes or ``missing_hourly`` for weather.

    With ``shape_only`` the body is parsed with a minimal schema, enough to
    decide validity; jobs that need the content parse the full schema.
    The body is parsed once.  ``reason`` is produced by a one-row generator
    over the parsed column: a filter on it cannot be pushed below the
    generator, so the optimizer does not copy the parse into the filter.
    """
    field = "passes" if feed == "passes" else "hourly"
    df = responses.withColumn("parsed", parse_body(feed, shape_only=shape_only))
    # The typed parse nulls a whole array when one element is not an object;
    # such arrays are re-read element by element (only when that happened).
    schema = body_schema(feed, shape_only)
    if field in schema.fieldNames():
        raw_length = F.json_array_length(F.get_json_object("body", f"$.{field}"))
        broken = F.col(f"parsed.{field}").isNull() & F.coalesce(raw_length > 0, F.lit(False))
        texts = F.from_json("body", f"struct<`{field}`: array<string>>").getField(field)
        per_element = F.transform(texts, lambda e: F.from_json(e, schema[field].dataType.elementType))
        df = df.withColumn("parsed", F.col("parsed").withField(
            field, F.when(broken, per_element).otherwise(F.col(f"parsed.{field}"))))
        if feed == "weather" and not shape_only:
            df = df.withColumn("parsed", with_first_conditions())
    # A corrupt-record value also appears when one field fails to convert, so
    # the full object test only runs for those rows (OR short-circuits).
    is_object = F.col("parsed").isNotNull() & F.coalesce(is_one_object(F.col("body")), F.lit(False)) & (
        F.col("parsed").getField(S.CORRUPT).isNull() | is_json_object("body")
    )
    if feed == "passes":
        content_missing = F.col("parsed.info").isNull()
        content_reason = "missing_info"
    else:
        content_missing = F.coalesce(F.size("parsed.hourly") <= 0, F.lit(True))
        content_reason = "missing_hourly"
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(F.col("body").isNull() | ~is_object, F.lit("unparseable"))
        .when(content_missing, F.lit(content_reason))
    )
    return df.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))


def with_first_conditions() -> Column:
    """The parsed forecast with the first condition of hours whose condition list could not be typed.

    One element that is no object nulls the whole list; its first element is
    then read on its own.
    """
    hours = F.col("parsed.hourly")
    texts = F.from_json("body", "struct<hourly: array<string>>").getField("hourly")

    def first(hour, i):
        text = F.get_json_object(F.get(texts, i), "$.weather[0]")
        return hour.withField("weather", F.when(hour["weather"].isNull() & text.isNotNull(), F.array(
            F.from_json(text, S.CONDITION))).otherwise(hour["weather"]))

    untyped = F.coalesce(F.exists(hours, lambda h: h["weather"].isNull()), F.lit(False))
    return F.col("parsed").withField("hourly", F.when(untyped, F.transform(hours, first)).otherwise(hours))


def valid_responses(responses: DataFrame, feed: str, shape_only: bool = False) -> DataFrame:
    """Valid responses with their parsed body; invalid ones are dropped."""
    answered = responses.where(F.col("status") == 200)
    return with_validity(answered, feed, shape_only).where(F.col("reason").isNull())


def dead_letters(responses: DataFrame, feed: str, keep_body: bool = False) -> DataFrame:
    """One row per distinct invalid response_id, with the reason."""
    cols = ["response_id", "message_id", "run_date", "city", "region", "status", "reason"]
    if keep_body:
        cols = cols + ["body"]
    bad = with_validity(responses, feed, shape_only=True).where(F.col("reason").isNotNull()).select(*cols)
    return bad.dropDuplicates(["response_id"]).select(F.lit(feed).alias("feed"), *cols)


def latest_valid(valid: DataFrame, carry: list[str]) -> DataFrame:
    """Winning response per (run_date, landing key) with the ``carry`` columns.

    NULL key parts group together.  Identical copies of a row cannot change
    the winner, so no deduplication is needed here.
    """
    keys = ["run_date"] + LANDING_KEY
    order = F.struct("fetched_at", "response_id")
    value = F.struct(*[c for c in carry if c not in keys])
    won = valid.groupBy(*keys).agg(F.max_by(value, order).alias("w"))
    return won.select(*keys, "w.*")


def latest_with_superseded(valid: DataFrame, feed: str) -> DataFrame:
    """Winner per landing key and the number of other valid response ids.

    Rows are first reduced to distinct response ids (a uniform hash shuffle on
    the id) so that counting per key is a plain partial aggregation, even for
    a key that holds a large share of all calls.
    """
    keys = ["run_date"] + LANDING_KEY
    slim = valid.select(*keys, "response_id", "fetched_at").dropDuplicates(["response_id"])
    won = slim.groupBy(*keys).agg(
        F.max_by(F.struct("response_id", "fetched_at"), F.struct("fetched_at", "response_id")).alias("w"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )
    return won.select(
        F.lit(feed).alias("feed"), "run_date", "country_code", "region", "city",
        "w.response_id", "w.fetched_at", "superseded",
    )
