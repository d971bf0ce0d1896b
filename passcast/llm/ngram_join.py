"""Near-duplicate documents: a Jaccard join on word n-grams.

MinHash signatures are cut into bands; documents that agree in a band are
candidates, and each pair of candidates is verified on the full n-gram sets.
Rows of a band and pairs of blocks are the only things that Spark shuffles;
texts with the same n-grams count as one until the end.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from passcast.llm.groups import components, in_batches, in_blocks, join_few, met_before, saved, shared_buckets, sorted_groups
from passcast.llm.words import SHINGLE_WORDS, few_rows, mix, shingle_set, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS_AT_ONCE = 8192


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band that find a pair at the threshold with the target recall.

    Takes the most selective choice (the most rows) within ``most_hashes``.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        miss = 1 - threshold ** rows
        if miss == 1:
            break  # too selective to ever find a pair
        bands = 1 if miss <= 0 else int(np.ceil(np.log(1 - recall) / np.log(miss)))
        if bands * rows <= most_hashes:
            best = (max(1, bands), rows)
    if best is None:
        raise ValueError("no choice of bands reaches this recall; allow more hashes")
    return best


def band_hashes(grams: np.ndarray, bands: int, rows: int, factors: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of the MinHash signature of a non-empty n-gram set."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), 4096):
        part = factors[:, :1] * low[None, start:start + 4096] + factors[:, 1:]
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(least, part.min(axis=1), out=least)
    value = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + column)
    return value.view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = SHINGLE_WORDS,
                    threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word runs is at least ``threshold``; a class is a connected
    group.  Returns one row per input row: ``id_col``, ``class_id`` (smallest
    id of the class), ``n_links`` (other documents it is linked with, exact
    copies included) and ``n_copies`` (documents with the same n-grams).

    Null, empty and wordless texts are alone: their own class, no links.
    Texts shorter than ``width`` words are one run and match equal texts only.
    Repeated rows are copies of each other.  Different texts under one id
    belong to one class.  A row without an id gets the class of its text, null
    if no copy has an id.  Other columns of ``docs`` play no part.
    """
    bands, rows = choose_bands(threshold, recall)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    sketches = saved(slim.mapInArrow(_sketcher(width, bands, rows), f"id {kind}, content binary, bands array<bigint>"))
    texts = saved(sketches.where("content is not null").groupBy("content")
             .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n_copies"), F.min("bands").alias("bands")))

    met = shared_buckets(texts.where("node is not null").select("node", F.explode("bands").alias("bucket")).distinct())
    wanted = saved(met.join(texts.groupBy("node").agg(F.sum("n_copies").alias("n_copies")), "node")
                   .withColumnRenamed("node", "id"))
    grams = (join_few(slim, wanted, "id")
             .mapInArrow(_gram_sets(width), f"node {kind}, n_copies bigint, "
                         "met array<struct<bucket:bigint,size:bigint>>, grams binary"))
    keys = ["bucket", "first", "second"]
    found = saved(in_blocks(grams).repartition(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(_verifier(threshold, to_arrow_type(slim.schema["id"].dataType)), f"a {kind}, b {kind}, links bigint"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = components(found)
    by_text = (texts.join(classes, "node", "left").join(links, "node", "left")
               .select("content", F.coalesce("component", "node").alias("class_id"), "n_copies",
                       (F.col("n_copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (sketches.select("id", "content").join(by_text, "content", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("content").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("n_copies", F.lit(1).cast("bigint")).alias("n_copies")))


def _grams_of_texts(texts, width):
    words, places = word_hashes(texts)
    return (shingle_set(words[start:end], width) for start, end in pairwise(places.tolist()))


def _sketcher(width, bands, rows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(20240607)
        factors = draw.integers(1, 2 ** 32, (bands * rows, 2), dtype=np.uint32) | np.uint32(1)
        for batch in few_rows(batches):
            contents, values = [], []
            for grams in _grams_of_texts(batch.column("text"), width):
                contents.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                values.append(band_hashes(grams, bands, rows, factors) if len(grams) else None)
            yield pa.record_batch([batch.column("id"), pa.array(contents, pa.binary()),
                                   pa.array(values, pa.list_(pa.int64()))], names=["id", "content", "bands"])
    return run


def _gram_sets(width):
    def run(batches):
        for batch in few_rows(batches):
            sets = [grams.tobytes() for grams in _grams_of_texts(batch.column("text"), width)]
            yield pa.record_batch([batch.column("id"), batch.column("n_copies"), batch.column("met"),
                                   pa.array(sets, pa.binary())], names=["node", "n_copies", "met", "grams"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets, as a square matrix."""
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def lowest_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels[None, :], len(labels)).min(axis=1))
        if (lower == labels).all():
            return labels
        labels = lower


def _verifier(threshold, kind):
    def run(batches):
        for group in sorted_groups(batches, ["bucket", "first", "second"]):
            bucket, first, second = (group.column(k)[0].as_py() for k in ("bucket", "first", "second"))
            rows = {(node, grams): (copies, met, block) for node, copies, met, grams, block in zip(
                *(group.column(k).to_pylist() for k in ("node", "n_copies", "met", "grams", "block")), strict=True)}
            names = sorted(rows, key=lambda k: k[0])
            nodes = np.unique([n for n, _ in names], return_inverse=True)[1]
            blocks = np.array([rows[k][2] for k in names])
            here = nodes[:, None] != nodes[None, :]
            if first != second:
                here &= blocks[:, None] != blocks[None, :]
            before = met_before([rows[k][1] for k in names], bucket)
            if before is not None:
                here &= ~before
            some = np.flatnonzero(here.any(axis=1))
            if not len(some):
                continue
            here, names = here[np.ix_(some, some)], [names[i] for i in some]
            sets = [np.frombuffer(grams, np.uint64) for _, grams in names]
            common, sizes = shared_counts(sets), np.array([len(s) for s in sets])
            close = here & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9)
            links = close @ np.array([rows[k][0] for k in names])
            found = np.flatnonzero(links)
            if len(found):
                labels = lowest_labels(close)
                yield from ((names[i][0], names[labels[i]][0], int(links[i])) for i in found)
    return lambda batches: in_batches(run(batches), ["a", "b", "links"], [kind, kind, pa.int64()])
