"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are joined by a minimum spanning tree.  A row's score at one anchor,
plus or minus the length of the edge times the row's norm, bounds its score at
the next one, so only rows whose bounds reach the wanted scores are scored
again.  Scores are integer inner products over the whole table.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passcast.llm.groups import in_batches, saved, sorted_groups

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_ROWS = 32_768
ANCHOR_ROWS = 4_096
LEAST_SHARD_ROWS = 1_024


class AnchorTree:
    """Minimum spanning tree of anchors by distance, in an order that keeps few open branches."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        points = anchors.astype(np.float64)
        self.norms = np.sqrt((points ** 2).sum(axis=1))
        self.parent, self.length = np.full(len(points), -1), np.zeros(len(points))
        near, link = np.full(len(points), np.inf), np.full(len(points), -1)
        left, at, joined = np.ones(len(points), bool), 0, []
        while True:
            left[at] = False
            joined.append(at)
            self.parent[at], self.length[at] = link[at], near[at] if link[at] >= 0 else 0.0
            if not left.any():
                break
            distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
            closer = left & (distance < near)
            near[closer], link[closer] = distance[closer], at
            at = int(np.argmin(np.where(left, near, np.inf)))
        size = np.ones(len(points), np.int64)
        self.children = [[] for _ in points]
        for child in reversed(joined[1:]):
            size[self.parent[child]] += size[child]
            self.children[self.parent[child]].append(child)
        for own in self.children:
            own.sort(key=size.__getitem__)  # the largest branch last, when its parent's bounds are needed no more

    def walk(self, rows: np.ndarray, choose):
        """For every anchor, yield its number, the rows picked by ``choose`` and their exact scores.

        ``choose(anchor, low, high)`` gets bounds of the scores of all rows and
        returns the numbers of those that it needs exactly.
        """
        norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
        todo = [(0, None)]
        while todo:
            at, bounds = todo.pop()
            if bounds is None:
                exact = rows @ self.anchors[at]
                low = high = exact
            else:
                reach = norms * self.length[at]
                reach += 1 + 1e-9 * norms * (self.length[at] + self.norms[at])  # more than floats lose by rounding
                low, high = bounds[0] - reach, bounds[1] + reach
            picked = choose(at, low, high)
            if bounds is None:
                scores = exact[picked]
            elif 4 * len(picked) > len(rows):  # scoring all is as cheap, and tightens the bounds of the next anchors
                low = high = rows @ self.anchors[at]
                scores = low[picked]
            else:
                scores = rows[picked] @ self.anchors[at]
                low[picked] = high[picked] = scores
            yield at, picked, scores
            todo += [(child, (low, high)) for child in reversed(self.children[at])]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", *, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256) -> DataFrame:
    """The best-scoring negatives of every anchor and positive that score at most as high as the positive.

    ``is_anchor`` is a condition that picks the anchors from ``vectors``.  An
    anchor's positives are the ``positives`` other rows of its label with the
    highest inner product.  For each, the ``negatives`` highest rows of other
    labels are returned whose score lies between ``least_percent`` percent of
    the positive's score and that score; a positive below 0 has none.  Each
    component x counts as floor(scale * x), so scores are exact integers, which
    must fit 64 bits; ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id or label, and vectors that are null, empty or hold a
    null or non-finite component, take no part.  Vectors of different lengths
    are not compared.  Repeated rows count once; rows that share an id but not
    their content count as rows of their own.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    found = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & (F.size(x) > 0))
             .where(sound)
             .select(F.col(id_col).cast("bigint").alias("id"), F.size(x).alias("size"), whole.alias("vector"),
                     F.col(label_col).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    found = found.withColumns({"label": F.xxhash64("label"), "row": F.xxhash64("id", "label", "vector")})
    found = saved(found.groupBy("row").agg(*(F.first(c).alias(c) for c in ("id", "size", "vector", "label")),
                                           F.max("asks").alias("asks")))
    counts = {r["asks"]: r["n"] for r in found.groupBy("asks").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    even = -(-total // (2 * vectors.sparkSession.sparkContext.defaultParallelism))
    shards = max(1, -(-total // min(SHARD_ROWS, max(LEAST_SHARD_ROWS, even))))
    blocks = max(1, -(-counts.get(True, 0) // ANCHOR_ROWS))

    def searched(anchors, search, schema):
        """Each block of anchors meets each shard of rows in a group of its own."""
        place = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        columns = ["row", "id", "size", "vector", "label"]
        shard = found.select(*columns, F.lit(None).cast("array<bigint>").alias("reached"), F.lit(False).alias("asks"),
                             place(1, shards).alias("shard"), each(blocks).alias("block"))
        asking = anchors.select(*columns, "reached", F.lit(True).alias("asks"), each(shards).alias("shard"),
                                place(2, blocks).alias("block"))
        keys = ["shard", "block", "size"]
        return (shard.unionByName(asking).repartition(*keys).sortWithinPartitions(*keys)
                .mapInArrow(lambda batches: _searched(batches, search), schema))

    def best(rows, keys, most):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = found.where("asks")
    schema = "anchor bigint, reach bigint, row bigint, id bigint, score bigint"
    near = saved(best(searched(anchors.withColumn("reached", F.lit(None).cast("array<bigint>")), _positives(positives), schema),
                      ["anchor"], positives))
    reached = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_set("score")).alias("reached"))
    close = best(searched(anchors.join(reached, "row"), _negatives(negatives, least_percent), schema),
                 ["anchor", "reach"], negatives)
    return (near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("reach"))
            .join(close.select("anchor", "reach", "rank", F.col("id").alias("negative_id"), "score"), ["anchor", "reach"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", F.col("reach").alias("positive_score"),
                    F.col("score").alias("negative_score")))


def _searched(batches, search):
    def run():
        for group in sorted_groups(batches, ["shard", "block", "size"]):
            asks = group.column("asks").to_numpy()
            if asks.all() or not asks.any():
                continue
            values = pc.list_flatten(group.column("vector")).to_numpy().reshape(len(asks), -1)
            most = max(abs(int(values.max())), abs(int(values.min())))
            if most ** 2 * values.shape[1] < 2 ** 53:  # then floats hold every score exactly, and multiply faster
                values = values.astype(np.float64)
            own, others = (group.filter(pa.array(m)) for m in (asks, ~asks))
            columns = lambda t: {k: t.column(k).to_numpy() for k in ("row", "id", "label")}
            yield from search(AnchorTree(values[asks]), columns(own), own.column("reached").to_pylist(), values[~asks], columns(others))
    return in_batches(run(), ["anchor", "reach", "row", "id", "score"], [pa.int64()] * 5)


def _first(scores, ids, rows, k):
    return np.lexsort((rows, ids, -scores))[:k]


def _positives(k):
    """The k highest rows of each anchor's label; the k-th highest lower bound is the least score that can be among them."""
    def search(tree, own, _, vectors, others):
        def choose(at, low, high):
            alike = np.flatnonzero((others["label"] == own["label"][at]) & (others["row"] != own["row"][at]))
            if len(alike) > k:
                floor = np.partition(low[alike], len(alike) - k)[len(alike) - k]
                alike = alike[high[alike] >= floor]
            return alike
        for at, picked, scores in tree.walk(vectors, choose):
            scores = scores.astype(np.int64)
            for i in _first(scores, others["id"][picked], others["row"][picked], k).tolist():
                row = picked[i]
                yield int(own["row"][at]), 0, int(others["row"][row]), int(others["id"][row]), int(scores[i])
    return search


def _negatives(k, least_percent):
    """The k highest rows of other labels below each score that an anchor's positives reached, down to a share of it."""
    def search(tree, own, reached, vectors, others):
        def choose(at, low, high):
            least, most = reached[at][0] * least_percent / 100, reached[at][-1]
            return np.flatnonzero((high >= least - 1) & (low <= most) & (others["label"] != own["label"][at]))
        for at, picked, scores in tree.walk(vectors, choose):
            scores = scores.astype(np.int64)
            order = _first(scores, others["id"][picked], others["row"][picked], None)
            falling = -scores[order]
            for reach in reached[at]:
                if reach < 0:
                    continue
                start = np.searchsorted(falling, -reach)
                end = np.searchsorted(falling, reach * least_percent // -100, side="right")
                for i in order[start:min(end, start + k)].tolist():
                    row = picked[i]
                    yield int(own["row"][at]), reach, int(others["row"][row]), int(others["id"][row]), int(scores[i])
    return search
