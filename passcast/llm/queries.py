"""The operators applied to whole tables of a folder.

Every function takes ``(spark, tables_dir)``, where the folder holds one
Parquet dataset per table: documents, labels, benchmark, pages, embeddings.
Tokenizer files are read from ``tokenizer_dir``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast.llm.collocations import mine_phrases
from passcast.llm.decontamination import contained_items
from passcast.llm.html_text import extract_main_text
from passcast.llm.licenses import scan_licenses
from passcast.llm.line_dedup import without_repeated_lines
from passcast.llm.ngram_join import near_duplicates
from passcast.llm.packing import pack_documents
from passcast.llm.quality import score_quality
from passcast.llm.token_counts import count_tokens, read_pieces
from passcast.llm.toxicity import score_toxicity
from passcast.llm.vector_search import top_k
from passcast.sources.tables import InputTables


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best matches by inner product for every vector whose id is divisible by 50."""
    return top_k(InputTables(spark, tables_dir).read("embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = extract_main_text(InputTables(spark, tables_dir).read("pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    tables = InputTables(spark, tables_dir)
    return contained_items(tables.read("documents"), tables.read("benchmark"))


def held_out(doc_id):
    """A fifth of all ids, by their checksum, on which the classifier is measured."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from documents that aren't held out."""
    tables = InputTables(spark, tables_dir)
    scored = score_toxicity(tables.read("documents"), tables.read("labels"), learn_from=lambda i: ~held_out(i))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words are most tied together."""
    return mine_phrases(InputTables(spark, tables_dir).read("documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from documents outside a fourth that is held out."""
    tables = InputTables(spark, tables_dir)
    aside = lambda doc_id: F.crc32(doc_id.cast("string")) % 4 == 2
    scored = score_quality(tables.read("documents"), tables.read("labels"), learn_from=lambda i: ~aside(i))
    return scored.select("doc_id", aside(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into training sequences, with a checksum of their token ids."""
    pieces = pack_documents(InputTables(spark, tables_dir).read("documents"),
                            tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(InputTables(spark, tables_dir).read("documents"), pieces).select("doc_id", "n_tokens")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or carried by every document, and the places of the names."""
    found = scan_licenses(InputTables(spark, tables_dir).read("documents"))
    names = F.filter("places", lambda p: p["is_name"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"),
        F.array_min(names["start"]).alias("first_word"), F.array_max(names["start"]).alias("last_word"),
        joined(names).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(InputTables(spark, tables_dir).read("documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere."""
    return without_repeated_lines(InputTables(spark, tables_dir).read("documents")).select(
        "doc_id", "text", "n_lines", "n_removed")
