"""Licence scan of texts through a positional index of rare licence words.

The licence words of each text and their places are looked up once.  The words
that are rarest over all texts name the templates a text may hold; their
places, less the word's place in the template, must agree on one start.  A
template counts if its mandatory phrase stands there in full.  Everything runs
as Spark expressions and joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.llm.groups import join_few, saved

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice; ``phrase`` must stand in it, word by word."""

    label: str
    text: str
    phrase: str


# Short names by which licences are mentioned; every place of them is counted.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)

# Notices that tell licences and versions apart.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  names: tuple[Template, ...] = NAMES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licences that each text names or carries, and where.

    Returns one row per input row: ``id_col``, ``n_words``, ``places`` (array
    of label, start word, whether it is a mere name, and the share of the
    template's words found in place, ordered by start) with one entry per
    place.  Words are runs of letters, digits and non-ASCII characters,
    counted from 0, whatever their case.

    A null or empty text has no words and no places, and so has a text without
    licences.  Repeated rows are scanned each; ids may be null.  Other columns
    play no part.
    """
    spark = docs.sparkSession
    postings = [(number, template.label, len(template.text.split()), number < len(names), word, at,
                 _phrase_start(template) <= at < _phrase_start(template) + len(template.phrase.split()),
                 len(template.phrase.split()), _phrase_start(template))
                for number, template in enumerate((*names, *notices))
                for at, word in enumerate(template.text.split())]
    vocabulary = sorted({p[4] for p in postings})

    words = F.split(F.lower(F.coalesce(text_col, F.lit(""))), NOT_IN_WORDS, -1)
    split = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    lead, trail = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0), F.when(F.element_at("words", -1) == "", 1).otherwise(0)
    hit = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at"))))
    texts = saved(split.select("id", F.greatest(F.size("words") - lead - trail, F.lit(0)).alias("n_words"),
                               lead.alias("lead"), F.filter(hit, lambda h: h.isNotNull()).alias("hits"))
                  .withColumn("row", F.monotonically_increasing_id()))

    counts = {r["word"]: r["n"] for r in texts.select(F.explode(F.array_distinct("hits.word")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarest = {min((counts.get(w, 0), w) for w in template.phrase.split())[1] for template in (*names, *notices)}

    index = spark.createDataFrame(postings, "template int, label string, length int, is_name boolean, word string, "
                                  "offset int, in_phrase boolean, phrase_length int, phrase_start int")
    found = (texts.where(F.exists("hits.word", lambda w: w.isin(sorted(rarest))))
             .select("row", "lead", F.explode("hits").alias("hit"))
             .select("row", (F.col("hit.at") - F.col("lead")).alias("at"), "hit.word")
             .join(F.broadcast(index), "word")
             .groupBy("row", "template", "label", "is_name", "length", "phrase_length", "phrase_start",
                      (F.col("at") - F.col("offset")).alias("start"))
             .agg(F.count(F.lit(1)).alias("matched"), F.count_if("in_phrase").alias("of_phrase"))
             .where("of_phrase = phrase_length")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("start") + F.col("phrase_start")).cast("bigint").alias("start"), "label", "is_name",
                 (F.col("matched") / F.col("length")).alias("share")))).alias("places")))
    none = F.array().cast("array<struct<start:bigint,label:string,is_name:boolean,share:double>>")
    return (join_few(texts.select("id", "n_words", "row"), saved(found), "row", "left")
            .select(F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"),
                    F.coalesce("places", none).alias("places")))


def _phrase_start(template: Template) -> int:
    """Place of the mandatory phrase among the template's words."""
    text, phrase = template.text.split(), template.phrase.split()
    return next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
