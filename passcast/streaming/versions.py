"""Which response currently wins each landing key, kept up to date batch by batch.

Three append-only datasets per feed carry the state of a stream from one
micro-batch to the next:

* ``index``: one short row per valid response;
* ``changes``: the landing keys whose winner changed in a batch, with the
  response that won before;
* ``rows``: the flattened rows of every response that has ever won.

A batch parses only its own responses, and in full only those that win.  It
reads the index of the run dates it touches, never the bodies of earlier
batches.  Each dataset has a folder per run date and batch that a replayed
batch replaces, so replaying changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passcast import schemas as S
from passcast.operators import feeds
from passcast.operators.responses import LANDING_KEY, valid_responses
from passcast.session import exists

_KEY = [T.StructField(c, T.StringType()) for c in LANDING_KEY]
_PLACED = [T.StructField("run_date", T.DateType()), T.StructField("batch", T.LongType())]
INDEX = T.StructType([*_KEY, T.StructField("message_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                      T.StructField("response_id", T.LongType()), *_PLACED])
CHANGES = T.StructType([*_KEY, T.StructField("response_id", T.LongType()), T.StructField("replaced_id", T.LongType()), *_PLACED])


class ResponseVersions:
    """The state of one feed under ``folder``."""

    def __init__(self, spark: SparkSession, feed: str, folder: str):
        self.spark, self.feed, self.folder = spark, feed, folder
        table = S.PASSES_TABLE if feed == "passes" else S.WEATHER_TABLE
        own = [T.StructField("response_id", T.LongType()), T.StructField("country_code", T.StringType()), *table.fields]
        self.schemas = {"index": INDEX, "changes": CHANGES, "rows": T.StructType([*own, *_PLACED])}

    def _write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        columns = [f.name for f in self.schemas[name].fields]
        (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).select(*columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "batch").parquet(f"{self.folder}/{name}"))

    def read(self, name: str, days=None) -> DataFrame:
        """One of the datasets, or its rows of some run dates (then only their folders are read)."""
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        rows = self.spark.read.schema(self.schemas[name]).parquet(path)
        return rows if days is None else rows.where(F.col("run_date").isin(list(days)))

    def add(self, responses: DataFrame, batch_id: int) -> list:
        """Take in a batch's responses; returns the run dates on which another response wins now.

        ``responses`` is read several times, so it should come from storage.
        Responses without a run date are left out.
        """
        own = responses.where("run_date is not null")
        valid = valid_responses(own, self.feed, shape_only=True)
        self._write("index", valid.select(*LANDING_KEY, "message_id", "fetched_at", "response_id", "run_date").distinct(), batch_id)
        touched = [r[0] for r in self.read("index").where(F.col("batch") == batch_id).select("run_date").distinct().collect()]
        # Of copies of a response the first batch counts, so that a repeated answer is no change.
        order = F.struct("fetched_at", "response_id", (-F.col("batch")).alias("since"))
        best = (self.read("index", touched).where(F.col("batch") <= batch_id).groupBy("run_date", *LANDING_KEY)
                .agg(F.max(order).alias("now"), F.max(F.when(F.col("batch") < batch_id, order)).alias("before")))
        self._write("changes", best.where(F.col("now.since") == -batch_id).select(
            "run_date", *LANDING_KEY, "now.response_id", F.col("before.response_id").alias("replaced_id")), batch_id)
        changes = self.changes(batch_id)
        winners = feeds.winning(own.join(changes.select("response_id"), "response_id", "left_semi"), self.feed)
        flat = feeds.pass_rows_of_winners if self.feed == "passes" else feeds.weather_rows_of_winners
        self._write("rows", flat(winners), batch_id)
        return sorted(r[0] for r in changes.select("run_date").distinct().collect())

    def changes(self, batch_id: int) -> DataFrame:
        """Landing keys whose winner changed in a batch."""
        return self.read("changes").where(F.col("batch") == batch_id)

    def current(self, days=None) -> DataFrame:
        """Rows of the responses that win now, as the daily loads define them, with ``run_date``."""
        latest = self.read("changes", days).groupBy("run_date", *LANDING_KEY).agg(F.max_by("response_id", "batch").alias("response_id"))
        return self.read("rows", days).join(latest.select("run_date", "response_id"), ["run_date", "response_id"], "left_semi")
