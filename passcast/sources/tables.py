"""Input tables kept as one Parquet dataset per table under a folder.

``InputTables(spark, folder).read("pass_responses")`` reads
``{folder}/pass_responses.parquet``.  Reads are lazy, so filters and column
selections of the jobs reach the Parquet scan.
"""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class InputTables:
    """Lazy access to the Parquet input tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames = {}  # finding a table's files and schema takes a while, so it is done once

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def latest_run_date(self, *names: str) -> dt.date | None:
        """Latest ``run_date`` over the named response logs: the default run date.

        This is one scalar aggregate over a single column.
        """
        names = names or ("pass_responses", "weather_responses")
        frames = [self.read(n).select("run_date") for n in names]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        return union.agg(F.max("run_date")).first()[0]

    def run_date_range(self, *names: str) -> tuple[dt.date | None, dt.date | None]:
        """Earliest and latest ``run_date`` over the named response logs."""
        names = names or ("pass_responses", "weather_responses")
        frames = [self.read(n).select("run_date") for n in names]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        row = union.agg(F.min("run_date"), F.max("run_date")).first()
        return row[0], row[1]
