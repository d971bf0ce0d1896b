"""Exact top-k search by integer inner product over a whole table of vectors.

Dimensions are the terms of an inverted index.  MaxScore splits a query's
terms by the most that each can add: the essential ones are traversed, the
others are probed only for vectors that can still reach the best k.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.llm.groups import in_batches, saved, sorted_groups

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_ROWS = 1_024
QUERY_ROWS = 4_096
PROBED_AT_ONCE = 8


class Shard:
    """Postings of one shard: for each dimension, the values of its vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.highest = self.postings.max(axis=1)
        self.lowest = self.postings.min(axis=1)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own, ties to smaller ids.

        The half of the terms with the widest bounds is essential and read for
        every vector.  The rest is probed in order of its bounds, and only for
        vectors whose score so far plus all bounds still to come reaches the
        k-th best complete score known by then, so the result is exact.
        """
        most = np.maximum(query * self.highest, query * self.lowest)
        least = np.minimum(query * self.highest, query * self.lowest)
        terms = np.argsort(least - most, kind="stable")
        others = self.ids != own_id
        sample = np.flatnonzero(others[:8 * k])
        floor = np.sort(query @ self.postings[:, sample])[-k] if len(sample) >= k else None
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
        score, left = np.zeros(len(self.ids), np.int64), np.flatnonzero(others)
        essential = len(terms) // 2
        part = terms[:essential]
        score += query[part] @ self.postings[part]
        if len(left) > 4 * k:
            likely = left[np.argpartition(-score[left], 2 * k)[:2 * k]]
            floor = max(floor, np.sort(query @ self.postings[:, likely])[-k])
        for start in range(essential, len(terms), PROBED_AT_ONCE):
            if floor is not None:
                left = left[score[left] + rest[start] >= floor]
            part = terms[start:start + PROBED_AT_ONCE]
            score[left] += query[part] @ self.postings[np.ix_(part, left)]
        best = left[np.lexsort((self.ids[left], -score[left]))[:k]]
        return self.ids[best], score[best]


def top_k(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 5,
          scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for every query vector.

    ``is_query`` is a condition that picks the queries from ``vectors``; all
    rows but the query's own id are searched.  Each component x counts as
    floor(scale * x), so scores are exact integers; ties go to the smaller id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  Vectors of different lengths are not
    compared.  Repeated rows are searched once.  Queries go to the shards in
    blocks, never as a whole table to a task.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    found = (vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0)).where(sound)
             .select(F.col(id_col).cast("bigint").alias("id"), F.size(x).alias("size"), whole.alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")))
    found = saved(found.groupBy("id", "size").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    counts = {r["asks"]: r["n"] for r in found.groupBy("asks").agg(F.count(F.lit(1)).alias("n")).collect()}
    shards = max(1, -(-sum(counts.values()) // SHARD_ROWS))
    blocks = max(1, -(-counts.get(True, 0) // QUERY_ROWS))

    place = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    slim = found.select("id", "size", "vector")
    searched = slim.select("*", F.lit(False).alias("asks"), place(1, shards).alias("shard"), each(blocks).alias("block"))
    asking = found.where("asks").select("id", "size", "vector", "asks", place(2, blocks).alias("block"),
                                        each(shards).alias("shard"))
    keys = ["shard", "block", "size"]
    best = (searched.unionByName(asking).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_searcher(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(k):
    def run(batches):
        for group in sorted_groups(batches, ["shard", "block", "size"]):
            ids = group.column("id").to_numpy()
            values = pc.list_flatten(group.column("vector")).to_numpy().reshape(len(ids), -1)
            asks = group.column("asks").to_numpy()
            if asks.all() or not asks.any():
                continue
            shard = Shard(ids[~asks], values[~asks])
            for own, query in zip(ids[asks].tolist(), values[asks], strict=True):
                found, scores = shard.search(own, query, k)
                yield from ((own, i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True))
    return lambda batches: in_batches(run(batches), ["query_id", "vec_id", "score"], [pa.int64()] * 3)
