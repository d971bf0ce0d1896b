"""Notifications that are sent once: a table that holds every notification by its key."""

from pyspark.sql import DataFrame

from passcast.session import exists


def notify_once(rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Append the rows whose keys have no notification yet; returns all notifications.

    A sender reads the table and forwards what is new.  Running a job again, or
    restarting it, adds nothing for what has been notified.  Of several rows
    with one key only one is kept.  One job at a time may write to a folder.
    """
    spark = rows.sparkSession
    new = rows.dropDuplicates(keys)
    if exists(spark, folder):
        sent = spark.read.schema(rows.schema).parquet(folder)
        new = new.join(sent.select(keys), keys, "left_anti")
    new.select(rows.columns).write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
