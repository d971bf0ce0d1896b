"""Partition values and landing object names.

A landed object is named
``{feed}/year=YYYY/month=MM/day=DD/{feed}-{country_code}-{region}-{YYYY_MM_DD}-{city}-utc.json``
with every part inserted unchanged.  ``concat`` (not ``concat_ws``) is used so
that a NULL part gives a NULL key instead of silently dropping the part.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_values(run_date) -> list[Column]:
    """year, month, day of a DATE column or literal as zero-padded text."""
    run_date = F.col(run_date) if isinstance(run_date, str) else run_date
    return [
        F.date_format(run_date, "yyyy").alias("year"),
        F.date_format(run_date, "MM").alias("month"),
        F.date_format(run_date, "dd").alias("day"),
    ]


def landing_key(feed, run_date, country_code="country_code", region="region", city="city") -> Column:
    """The landing object name of a response; ``feed`` is a literal feed name or a Column."""
    feed_c = feed if isinstance(feed, Column) else F.lit(feed)
    d = _col(run_date)
    return F.concat(
        feed_c, F.lit("/year="), F.date_format(d, "yyyy"),
        F.lit("/month="), F.date_format(d, "MM"),
        F.lit("/day="), F.date_format(d, "dd"),
        F.lit("/"), feed_c, F.lit("-"), _col(country_code), F.lit("-"), _col(region),
        F.lit("-"), F.date_format(d, "yyyy_MM_dd"), F.lit("-"), _col(city), F.lit("-utc.json"),
    )


def key_feed(key) -> Column:
    """Feed of a landing key: the part before the first '/'."""
    return F.substring_index(key, "/", 1)


def key_segment(key, name: str) -> Column:
    """Value of a ``name=`` path segment of a landing key, NULL when absent."""
    key = _col(key)
    pattern = rf"(?:^|/){name}=([^/]*)"
    return F.when(key.rlike(pattern), F.regexp_extract(key, pattern, 1)).alias(name)
