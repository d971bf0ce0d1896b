"""Shared pieces of the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``batch=<id>``, replacing a replayed batch."""
    path = f"{folder}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_versions(spark: SparkSession, log, keys: list[str]) -> DataFrame:
    """Current rows of an update log (a folder or a DataFrame with ``batch``):
    per key, the row of the greatest batch."""
    log = spark.read.parquet(log) if isinstance(log, str) else log
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, "v.*")


def run_to_end(writer, trigger_once: bool = True):
    """Start a stream writer, process everything available and wait for it."""
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query
