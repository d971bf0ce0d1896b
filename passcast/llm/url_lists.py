"""Filtering of web captures by the URL lists that were in force when they were fetched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.llm.groups import saved

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
REST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which each list entry holds: from its date until the pattern's next entry.

    ``entries`` has ``pattern`` (a domain, with a path prefix or none),
    ``verdict`` and ``listed_at``.  Of several entries of a pattern at one
    time the greatest verdict counts.  Entries without a pattern or a time are
    void; one without a verdict ends the pattern's listing.
    """
    each = (entries.where("pattern is not null and listed_at is not null")
            .groupBy(F.lower("pattern").alias("pattern"), "listed_at").agg(F.max("verdict").alias("verdict")))
    until = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return (each.select("pattern", "verdict", F.col("listed_at").alias("since"), until.alias("until"))
            .where("verdict is not null"))


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """The captures with the verdict of the list entry in force when each was fetched.

    Adds ``list_verdict`` and ``list_pattern``, null where no entry holds.  A
    pattern covers its domain and all domains below it; of several the
    longest domain counts, then the longest path.  An entry holds from its
    time on, that moment included.

    Captures without a readable host or without a time have no verdict.
    Repeated rows are judged each; all columns are kept.  Each host is matched
    with its patterns once, so captures are joined on their host alone, and a
    host with very many captures is split over tasks.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), HOST, 1))
    parts = F.split("host", r"\.")
    depth = F.size(parts)
    hosts = (captures.select(host.alias("host")).where("host != ''").distinct()
             .select("host", F.explode(F.transform(F.sequence(F.lit(1), depth), lambda i: F.array_join(
                 F.slice(parts, i, depth), "."))).alias("domain")))
    cut = F.instr("pattern", "/")
    intervals = validity_intervals(entries).withColumns({
        "domain": F.when(cut > 0, F.substring("pattern", F.lit(1), cut - 1)).otherwise(F.col("pattern")),
        "path": F.when(cut > 0, F.substring("pattern", cut, F.length("pattern"))).otherwise("")})
    applying = saved(hosts.join(intervals, "domain").groupBy(F.col("host").alias("_host")).agg(F.collect_list(F.struct(
        F.length("domain").alias("depth"), F.length("path").alias("reach"), "pattern", "verdict", "path", "since",
        "until")).alias("_listed")))
    path = F.lower(F.regexp_extract(F.col(url_col), REST, 1))
    active = F.filter("_listed", lambda e: (e["since"] <= F.col(time_col)) & (e["until"].isNull() | (
        F.col(time_col) < e["until"])) & F.startswith(path, e["path"]))
    return (captures.withColumn("_at", host).join(applying, F.col("_at") == F.col("_host"), "left")
            .withColumn("_entry", F.array_max(active))
            .select(*captures.columns, F.col("_entry.verdict").alias("list_verdict"),
                    F.col("_entry.pattern").alias("list_pattern")))
