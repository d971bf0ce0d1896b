"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
reads; ``run`` writes every result as Parquet in the shared checkpoint folder
in between, so a lost executor costs one stage's tasks at most.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.decontamination import contained_items
from passcast.llm.line_dedup import without_repeated_lines
from passcast.llm.ngram_join import near_duplicates
from passcast.llm.packing import pack_documents
from passcast.llm.toxicity import score_toxicity
from passcast.session import shared_root
from passcast.sources.tables import InputTables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = score_toxicity(docs, InputTables(spark, tables_dir).read("labels"))
    return scored.where(~F.col("is_toxic")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with one occurrence of each repeated line; those of which nothing is left go."""
    left = without_repeated_lines(docs).where("n_removed = 0 or text rlike '[\\\\p{L}\\\\p{N}]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``row_key``, which tells texts apart that share an id or have none; copies share it."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and one of repeated rows."""
    rows = keyed(docs)
    others = near_duplicates(rows, "row_key").where("row_key != class_id").select("row_key").distinct()
    left = rows.join(others, "row_key", "left_anti")
    repeated = rows.groupBy("row_key").count().where("count > 1").select("row_key")
    once = left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return left.join(repeated, "row_key", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = keyed(docs)
    leaks = contained_items(rows, InputTables(spark, tables_dir).read("benchmark"), "row_key")
    return rows.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences for training."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = f"{shared_root(spark)}/passcast/corpus-{uuid.uuid4().hex}"
    docs = InputTables(spark, tables_dir).read("documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
