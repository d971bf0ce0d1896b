import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from passcast.llm import hard_negatives, vector_search
from passcast.llm.hard_negatives import AnchorTree, mine_hard_negatives
from passcast.llm.vector_search import top_k


def best(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(
        x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries & whole.keys():
        scores = sorted(((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                         if i != q and len(v) == len(whole[q])))
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [7, 1000])
def test_equals_all_inner_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    # Made-up vectors with ties, repeated rows, nulls, bad components and another length.
    rows = [(i, [math.sin(i * (j + 1)) for j in range(12)]) for i in range(120)]
    rows += [(200 + i, [0.5] * 12) for i in range(20)] + rows[:5]
    rows += [(300, None), (301, [None] * 12), (302, [math.nan] * 12), (303, [math.inf] * 12), (None, [1.0] * 12),
             (304, []), (310, [1.0, -1.0]), (311, [0.25, 2.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("x"))
    got = {tuple(r)[:4] for r in top_k(df, F.col("vec_id") % 10 == 0, k=5).collect()}
    assert got == best(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert top_k(df, F.col("vec_id") % 2 == 0).collect() == []


def negatives_of_all_pairs(rows, anchors, k=5):
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for own in whole:
        if own[0] not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own[2], v)), i, label) for i, label, v in whole - {own}
                        if len(v) == len(own[2]))
        for positive, i, _ in [s for s in scored if s[2] == own[1]][:k]:
            inside = [s for s in scored if s[2] != own[1] and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            out += [(own[0], i, n, j, -positive, -s) for n, (s, j, _) in enumerate(inside[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [9, 1000])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", size)
    monkeypatch.setattr(hard_negatives, "LEAST_SHARD_ROWS", 1)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", size)
    # Made-up vectors in loose groups, with ties, repeated rows, nulls, bad components and another length.
    rows = [(i, [math.sin(i % 9 * (j + 1)) + 0.2 * math.cos(i * j) for j in range(12)], i % 4) for i in range(150)]
    rows += [(200 + i, [0.5] * 12, i % 3) for i in range(20)] + rows[:20] + [(10, [0.25] * 12, 1), (20, [-1.0] * 12, 9)]
    rows += [(300, None, 1), (310, [None] * 12, 1), (320, [math.nan] * 12, 1), (330, [math.inf] * 12, 1), (None, [1.0] * 12, 1),
             (340, [], 1), (350, [1.0] * 12, None), (360, [1.0, -1.0], 1), (361, [0.25, 2.0], 1), (362, [1.5, -0.5], 2),
             (370, [1e6, -1e6], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("score", F.lit("x"))
    got = sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert got == negatives_of_all_pairs(rows, {i for i, *_ in rows if i is not None and i % 10 == 0})
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_scores_far_beyond_the_wanted_ones_are_not_computed():
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 100, (10, 16))
    near = lambda n: np.floor(centres[draw.integers(0, 10, n)] + draw.normal(0, 1, (n, 16)))
    anchors, rows = near(40), near(5_000)
    computed = 0
    for at, picked, scores in AnchorTree(anchors).walk(rows, lambda at, low, high: np.flatnonzero(high >= 140_000)):
        exact = rows @ anchors[at]
        assert set(np.flatnonzero(exact >= 140_000)) <= set(picked) and (scores == exact[picked]).all()
        computed += len(picked)
    assert computed < 40 * 5_000 / 4
