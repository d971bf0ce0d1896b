"""Stored SQL statements run against named tables with bound values.

Statements are Spark SQL text kept as ``.sql`` files.  Table names are bound
with ``IDENTIFIER(:name)`` and values with named parameters, so nothing is
spliced into the text.  The result is saved as Parquet for later reading.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

STORED = os.path.join(os.path.dirname(__file__), "stored")


def stored_statement(name: str) -> str:
    """Text of a statement shipped with the package, by file name without '.sql'."""
    with open(os.path.join(STORED, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def run_statement(spark: SparkSession, statement: str, tables: dict[str, DataFrame],
                  args: dict | None = None, output: str | None = None) -> DataFrame:
    """Run ``statement`` with ``tables`` visible under their names.

    With ``output`` the result is written there as Parquet (replacing earlier
    output) and read back, so later readers see exactly the saved rows;
    without it the result stays lazy and the views stay registered.
    """
    views = {}
    for name, df in tables.items():
        view = f"{name}_{uuid.uuid4().hex[:8]}"
        df.createOrReplaceTempView(view)
        views[name] = view
    bound = dict(args or {})
    for key, value in list(bound.items()):
        if isinstance(value, str) and value in views:
            bound[key] = views[value]
    try:
        result = spark.sql(statement, args=bound)
        if output is None:
            return result
        result.write.mode("overwrite").parquet(output)
        saved = spark.read.parquet(output)
    finally:
        if output is not None:
            for view in views.values():
                spark.catalog.dropTempView(view)
    return saved
