"""Buckets of candidates, cut into blocks of bounded size, and their connected groups."""

import sys
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.session import shared_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 256
SALTS = 8
BROADCAST_ROWS = 100_000
BROADCAST_BUCKETS = 250_000  # rows of two numbers
EDGES_A_TASK = 250_000


def saved(frame: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder, without their lineage."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(frame.sparkSession))
    return frame.checkpoint()


def join_few(many: DataFrame, few: DataFrame, on, how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a saved table, which is broadcast only if it is counted to have at most ``most`` rows."""
    return many.join(F.broadcast(few) if few.count() <= most else few, on, how)


def shared_buckets(members: DataFrame, node: str = "node", bucket: str = "bucket") -> DataFrame:
    """One row per node with the buckets in which it meets another node.

    ``members`` holds one row per node and bucket.  Buckets with the same
    members are one, so copies that agree in every band meet once.  Returns
    ``node`` and ``met``, an array of (bucket, size), no longer than the
    number of buckets per node.
    """
    crowded = saved(members.groupBy(bucket)
                    .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64(node)).alias("who"))
                    .where("size > 1").groupBy("size", "who").agg(F.min(bucket).alias(bucket)).select(bucket, "size"))
    return (join_few(members.select(node, bucket), crowded, bucket, most=BROADCAST_BUCKETS)
            .groupBy(node).agg(F.collect_list(F.struct(F.col(bucket).alias("bucket"), "size")).alias("met")))


def in_blocks(rows: DataFrame, node: str = "node", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Send each row of ``shared_buckets`` to every pair of blocks in which it meets others.

    A bucket is cut into blocks of about ``block_rows`` nodes; each pair of
    blocks is a group of its own, so no bucket ends up in one task.  Adds
    ``bucket``, ``first``, ``second`` (the pair of blocks) and ``block``.
    """
    blocks = F.ceil(F.col("here.size") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), node), F.col("blocks")).cast("int")
    return (rows.withColumn("here", F.explode("met"))
            .withColumn("blocks", blocks)
            .withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("bucket", F.col("here.bucket"))
            .withColumn("first", F.least("block", "other"))
            .withColumn("second", F.greatest("block", "other"))
            .drop("here", "blocks", "other"))


def met_before(met: list[list[dict]], bucket: int) -> np.ndarray | None:
    """Which rows of a group also meet in a smaller bucket, as a square matrix; None if none do."""
    numbers = {}
    earlier = [[numbers.setdefault(m["bucket"], len(numbers)) for m in own if m["bucket"] < bucket] for own in met]
    if not numbers:
        return None
    held = np.zeros((len(met), len(numbers)), np.float32)
    for i, at in enumerate(earlier):
        held[i, at] = 1
    return held @ held.T > 0


def sorted_groups(batches, keys):
    """Yield one Arrow table per run of equal keys over a partition sorted by them."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [np.asarray(table.column(k).to_numpy()) for k in keys]
        changed = np.zeros(table.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows]
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns, strict=True)):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            part = table.slice(start, end - start)
            yield pa.concat_tables([*held, part]) if held else part
            held = []
        held.append(table.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)


def in_batches(rows, names, types, size: int = 20_000):
    """Arrow batches of an iterator of row tuples."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=names)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected groups of a graph: ``node`` and ``component``, its smallest node.

    Each task first connects what its own edges connect, ``EDGES_A_TASK`` of
    them, which settles a small graph.  Others alternate the large-star and
    small-star steps (Kiveris et al., 2014), each an aggregate and a join; every
    step's edges go to the checkpoint folder.  Nodes without an edge do not
    appear.  Joins are salted, so a node with very many edges is spread over tasks.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = saved(edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")))
    before = None
    while True:
        tasks = max(1, -(-edges.count() // EDGES_A_TASK))
        edges = saved(edges.coalesce(tasks).mapInArrow(_stars, edges.schema))
        if tasks == 1:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("lowest").alias("v")).distinct()
        star = _with_lowest(large)
        small = (star.where("v != lowest").select(F.col("v").alias("u"), F.col("lowest").alias("v"))
                 .unionByName(star.select("u", F.col("lowest").alias("v"))).distinct())
        edges = saved(small)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def united(classes: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Join the classes of linked members; returns the links that joined two, and each member's class, its smallest member."""
    parent, links = classes.tolist(), []

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i
    for i, j in zip(first.tolist(), second.tolist(), strict=True):
        a, b = top(i), top(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((i, j))
    classes = np.array(parent, np.int64)
    while (classes[classes] != classes).any():
        classes = classes[classes]
    return links, classes


def _stars(batches):
    """Edges from each node to the smallest one that a partition's edges connect it with."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    nodes, number = np.unique(np.concatenate([table.column(k).to_numpy() for k in ("u", "v")]), return_inverse=True)
    _, classes = united(np.arange(len(nodes)), *np.split(number, 2))
    others = np.flatnonzero(classes != np.arange(len(nodes)))
    yield pa.record_batch([pa.array(nodes[others], table.schema.field("u").type), pa.array(nodes[classes[others]], table.schema.field("v").type)],
                          names=["u", "v"])


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Edges with the smallest node among ``u`` and its neighbours."""
    lowest = (edges.groupBy("u").agg(F.min("v").alias("lowest"))
              .select("u", F.least("u", "lowest").alias("lowest"),
                      F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")).join(lowest, ["u", "salt"])
