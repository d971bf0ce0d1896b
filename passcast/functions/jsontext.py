"""JSON helpers: object detection and printed-dict conversion.

Landed files written by older producers hold printed Python dicts (single
quotes, ``None``, ``True``, ``\\xa0`` escapes) instead of JSON.  Spark's JSON
reader turns such a line into an all-NULL row, which compaction would then
store as an empty record.  ``record_json`` normalises every line to JSON text
or NULL (junk), so the typed read happens in the JVM with ``from_json`` and
junk is quarantined instead of becoming empty rows.
"""

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_SPACE = " \t\r\n"

# Executors may not have this package installed: ship the functions of this
# module with the task instead of importing them by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_json_object(text) -> Column:
    """True when the whole text is one JSON object in strict syntax (NULL text gives false).

    Single quotes, text after the object and further objects don't count.
    """
    text = F.col(text) if isinstance(text, str) else text
    strict = F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(is_one_object(text) & strict, F.lit(False))


def is_one_object(text: Column) -> Column:
    """Whether the text begins like an object and holds nothing besides one value; NULL if it is no JSON."""
    return F.ltrim(text, F.lit(JSON_SPACE)).startswith("{") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)


def _as_json_record(line):
    if line is None:
        return None
    try:
        value = json.loads(line)
        return line if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        pass
    try:
        value = ast.literal_eval(line.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    try:
        return json.dumps(value, skipkeys=True, default=lambda _: None)
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def _record_json_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_as_json_record, na_action="ignore")


def record_json(line) -> Column:
    """JSON text of a line that is a JSON object or a printed Python dict; else NULL.

    Only lines that are not JSON are sent to Python.
    """
    line = F.col(line) if isinstance(line, str) else line
    is_json = is_json_object(line)
    return F.coalesce(F.when(is_json, line), _record_json_udf(F.when(~is_json, line)))
