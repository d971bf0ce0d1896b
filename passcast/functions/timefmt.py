"""Time expressions that never depend on the session time zone.

* Epoch seconds become ``TIMESTAMP_NTZ`` by adding seconds to the NTZ epoch,
  are shifted into a row's own IANA zone with ``convert_timezone`` and are
  rendered by casting to text.  ``date_format`` is avoided on purpose: it
  consults the session zone and moves wall-clock times inside a DST gap.
* A zone name must be one of the IANA names, aliases included; any other name,
  offsets such as '+05:00' included, gives NULL text instead of an error.
* Calendar dates and window starts of ``TIMESTAMP`` columns are computed from
  ``unix_micros``, which is the same in every session zone.
"""

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


@lru_cache
def iana_zones() -> tuple[str, ...]:
    """IANA zone names and aliases that Spark can convert to."""
    jvm = SparkSession.active()._jvm
    names = {str(n) for n in jvm.java.time.ZoneId.getAvailableZoneIds() if not str(n).startswith("SystemV/")}
    return tuple(sorted(names | {"EST", "HST", "MST"}))


def zone_is_known(zone: str) -> Column:
    """True when the column ``zone`` holds an IANA name."""
    # As SQL text, the 600 names take one call to the JVM instead of one each.
    names = ", ".join(f"'{name}'" for name in iana_zones())
    return F.expr(f"coalesce(`{zone}` IN ({names}), false)")


def known_zone(zone: str) -> Column:
    """The zone in the column ``zone``, or NULL if it is no IANA name."""
    return F.when(zone_is_known(zone), F.col(zone))


def clock_text(epoch, zone) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of an epoch-seconds instant on a clock in ``zone``, a ``known_zone``; NULL if either is."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    instant = F.timestamp_add("SECOND", epoch, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.col(zone) if isinstance(zone, str) else zone, instant).cast("string")


def local_datetime_text(epoch, zone: str) -> Column:
    """``clock_text`` in the zone that the column ``zone`` names; NULL if it is unknown."""
    return clock_text(epoch, known_zone(zone))


def local_date(text) -> Column:
    """Date part of a local date-time text."""
    return F.substring(text, 1, 10)


def local_time(text) -> Column:
    """Clock-time part (HH:MM:SS) of a local date-time text."""
    return F.substring(text, 12, 8)


def utc_hour(epoch) -> Column:
    """Hour bucket of an epoch: the hour is truncated, never rounded, in UTC."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.floor(epoch / F.lit(3600))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP column, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a TIMESTAMP column, rounded down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND))


def aligned_window_start(ts, period_seconds) -> Column:
    """Start of the epoch-aligned window of ``period_seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    period = (F.col(period_seconds) if isinstance(period_seconds, str) else period_seconds).cast("bigint")
    period_us = period * F.lit(MICROS_PER_SECOND)
    start_us = F.floor(F.unix_micros(ts) / period_us) * period_us
    return F.timestamp_micros(start_us)
