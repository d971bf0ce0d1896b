import random

from pyspark.sql import functions as F

from passcast.llm.quality import score_quality


def sample_texts(n, seed):
    """Made-up prose and junk: shouting, tables, one word over and over."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        own = draw.choices(words, k=draw.randint(20, 200))
        junk = [" ".join(w.upper() + "!!" for w in own), " | ".join(own), " ".join(w for w in own[:10] for _ in range(9))]
        rows.append((i, " ".join(own).capitalize() + ".", 1) if i % 4 else (i, junk[i // 4 % 3], 0))
    return rows


def test_accuracy_on_texts_held_out(spark):
    rows = spark.createDataFrame(sample_texts(600, 3), "doc_id bigint, text string, quality int")
    scored = score_quality(rows.drop("quality").withColumn("label", F.lit("x")), rows.drop("text"), learn_from=lambda i: i < 400)
    held = scored.join(rows.select("doc_id", "quality"), "doc_id").where("doc_id >= 400")
    assert scored.columns == ["doc_id", "text", "label", "quality_score"] and scored.count() == 600
    right = held.where((F.col("quality_score") >= 0.7) == (F.col("quality") == 1)).count()
    assert right >= 195
    assert held.where("quality_score between 0 and 1").count() == 200


def test_accuracy_on_labelled_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    aside = lambda i: i % 3 == 0
    scored = score_quality(read("documents"), read("labels"), learn_from=lambda i: ~aside(i))
    held = scored.where(aside(F.col("doc_id"))).join(read("labels").select("doc_id", "quality"), "doc_id")
    counts = {tuple(r)[:2]: r["count"] for r in held.groupBy("quality", (F.col("quality_score") >= 0.7).alias("good")).count().collect()}
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0))


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "a b c", 1), (3, "a b c", 1), (None, "d", 1), (4, "D!! D!!", 0),
                                  (5, "x" * 100_000, 7), (6, " " * 100_000, None)], "doc_id bigint, text string, quality int")
    got = {(r["doc_id"], r["text"]): r["quality_score"] for r in score_quality(rows, rows).collect()}
    assert len(got) == 7 and all(0 <= s <= 1 for s in got.values())
    assert got[1, None] == got[2, ""] == got[6, " " * 100_000] == 0.5 and got[3, "a b c"] > 0.5 > got[4, "D!! D!!"]
    assert {r["quality_score"] for r in score_quality(rows, rows.where("quality = 1")).collect()} == {0.5}
    assert score_quality(rows.limit(0), rows).count() == 0
