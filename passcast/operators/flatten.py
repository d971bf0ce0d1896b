"""Flattening of nested provider responses into table rows.

Passes: one row per element of ``passes``; a response without passes (key
absent, null, not an array or empty) gives one placeholder row with the 15 pass
columns NULL, whatever ``passescount`` says.  ``inline_outer`` expresses both
cases.  Placeholders matter: they are what lets a location without a visible
pass still count as covered.

Weather: one row per element of ``hourly``; only the hour's first condition is
kept (``get`` gives NULL for an empty list instead of failing), and the
response's own coordinates, not the request's text, describe the place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast import schemas as S

PASS_COLUMNS = [n.lower() for n, _ in S.PASS_FIELDS]
INFO_COLUMNS = [f.name for f in S.PASS_INFO.fields]
HOUR_COLUMNS = ["dt"] + [n for n, _ in S.HOUR_MEASURES]
CONDITION_COLUMNS = [f.name for f in S.CONDITION.fields]


def explode_passes(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per pass (or placeholder) with ``keep`` columns, info and pass fields.

    ``parsed`` holds a ``parsed`` column typed as the pass body.
    """
    info = [F.col("parsed.info").getField(c).alias(c) for c in INFO_COLUMNS]
    rows = parsed.select(*keep, *info, F.inline_outer(F.col("parsed.passes")))
    return rows.select(*keep, *INFO_COLUMNS, *[F.col(n).alias(n.lower()) for n, _ in S.PASS_FIELDS])


def explode_hours(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per forecast hour with ``keep`` columns, response header and hour fields.

    Header columns ``lat``, ``lon``, ``timezone``, ``timezone_offset`` come
    from the response body; ``keep`` must not contain them.
    """
    header = [F.col("parsed").getField(c).alias(c) for c in ("lat", "lon", "timezone", "timezone_offset")]
    hours = parsed.select(*keep, *header, F.explode(F.col("parsed.hourly")).alias("h"))
    first = F.get(F.col("h.weather"), 0)
    return hours.select(
        *keep, "lat", "lon", "timezone", "timezone_offset",
        *[F.col("h").getField(c).alias(c) for c in HOUR_COLUMNS],
        *[first.getField(c).alias(c) for c in CONDITION_COLUMNS],
        F.col("h.rain").alias("rain"), F.col("h.snow").alias("snow"),
    )


def passes_flatten(valid: DataFrame) -> DataFrame:
    """Flatten distinct valid pass responses, all run dates.

    Columns: response_id, city, lat, lon (request text, unchanged), region,
    country, the info fields and the 15 lower-cased pass fields.
    """
    distinct = valid.dropDuplicates(["response_id"])
    located = distinct.select(
        "response_id", "city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        "region", "country", "parsed",
    )
    return explode_passes(located, ["response_id", "city", "lat", "lon", "region", "country"])


def weather_flatten(valid: DataFrame) -> DataFrame:
    """Flatten distinct valid weather responses, all run dates, one row per hour."""
    distinct = valid.dropDuplicates(["response_id"])
    rows = explode_hours(distinct, ["response_id", "city", "region", "country"])
    return rows.select(
        "response_id", "city", "lat", "lon", "region", "country", "timezone", "timezone_offset",
        *HOUR_COLUMNS, *CONDITION_COLUMNS, "rain", "snow",
    )
