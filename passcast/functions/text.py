"""Strict text handling: white-space trimming and decimal parsing.

Spark's own string-to-double cast accepts Java literals such as ``1.5d``,
``0x1p3`` or ``NaN``; location coordinates must only accept plain or exponent
decimal notation with '.' as the decimal mark, so the cast is gated by a
regular expression.  Everything stays a JVM expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation, optional sign, '.' as decimal mark.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_space(col) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_or_null(col) -> Column:
    """Read text as a double after trimming; NULL when empty or not decimal."""
    trimmed = trim_space(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def int_or_null(col) -> Column:
    """Read text as a 32-bit integer; NULL when it is not one."""
    trimmed = trim_space(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def long_or_null(col) -> Column:
    """Read text as a 64-bit integer; NULL when it is not one."""
    trimmed = trim_space(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
