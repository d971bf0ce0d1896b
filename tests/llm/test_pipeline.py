"""The corpus pipeline on small tables; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 9))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", None if text is None else len(text)) for i, text in rows], COLUMNS)


def kept(frame):
    assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    toxic = lambda i: i % 3 == 0
    rows = [(i, prose(i).replace(" ", " scumbag ", 4) if toxic(i) else prose(i)) for i in range(300)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(toxic(i))) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(1000, 20)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_toxic_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {i for i, _ in kept(pipeline.drop_toxic(spark, docs, tables))}
    clean = {i for i in range(300) if i % 3}
    assert len(left & clean) >= 0.97 * len(clean) and len(left - clean) <= 5


def test_each_line_stays_once(spark, tables):
    line, other = prose(1, 12), prose(2, 12)
    docs = documents(spark, [(1, f"{line}\n{other}"), (2, f"{line.upper()}!\n{prose(3)}"), (3, other), (4, None), (5, ""), (None, line)])
    assert kept(pipeline.cut_repeated_lines(spark, docs, tables)) == sorted(
        [(1, f"{line}\n{other}"), (2, prose(3)), (4, None), (5, ""), (None, line)], key=str)


def test_one_document_of_each_class_stays(spark, tables):
    text, near = prose(1, 200), prose(1, 200).replace(prose(1, 3), "other words here")
    docs = documents(spark, [(1, text), (2, near), (3, prose(2)), (3, prose(4)), (5, prose(5)), (5, prose(5)), (None, prose(6)), (7, None), (8, None)])
    left = kept(pipeline.keep_one_of_each_class(spark, docs, tables))
    assert [r for r in left if r[0] in (1, 2)] in ([(1, text)], [(2, near)])
    assert [r for r in left if r[0] not in (1, 2)] == sorted(
        [(3, prose(2)), (3, prose(4)), (5, prose(5)), (None, prose(6)), (7, None), (8, None)], key=str)


def test_documents_with_benchmark_items_go(spark, tables):
    item = prose(1000, 20)
    docs = documents(spark, [(1, f"{prose(1)} {item} {prose(2)}"), (2, prose(3)), (2, item), (None, item), (None, prose(4)), (5, None)])
    assert kept(pipeline.drop_benchmark_leaks(spark, docs, tables)) == sorted([(2, prose(3)), (None, prose(4)), (5, None)], key=str)


def test_pieces_hold_every_token_once(spark, tables):
    docs = documents(spark, [(i, prose(i, 900)) for i in range(5)] + [(6, None)])
    pieces = pipeline.pack(spark, docs, tables).collect()
    for i in (0, 1, 2, 3, 4, 6):
        own = [p for p in pieces if p["doc_id"] == i]
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"]


def test_stages_take_an_empty_table(spark, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).count() == 0


def test_whole_run(spark, tables):
    packed = {r[0] for r in pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    clean = {i for i in range(300) if i % 3}
    assert len(packed & clean) >= 0.97 * len(clean) and len(packed - clean) <= 5
