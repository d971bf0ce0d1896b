"""Removal of repeated lines, exact and fuzzy, across all documents.

Lines are compared as their normalised words.  MinHashes of a line's words, in
which a word counts by its length, are cut into bands; lines that agree in a
band and in most bits of a sketch are candidates.  These are verified by edit
similarity, and each connected group keeps one occurrence.
"""

import sys
import uuid
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passcast.llm.edits import similar_pairs
from passcast.llm.groups import BLOCK_ROWS, components, in_batches, in_blocks, join_few, shared_buckets, united
from passcast.llm.ngram_join import choose_bands
from passcast.llm.words import few_rows, numbered_words, word_hashes
from passcast.session import shared_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines that share half of their letters in equal words differ in 21 of 64 bits or fewer, nine times in ten.
MOST_BITS = 20
SKETCH_BITS = 64


HOT_SHARE = 1_000  # a line with more than this part of all occurrences is hot, so there are fewer hot lines than this


def stored(frame: DataFrame) -> DataFrame:
    """The rows, written compressed to the shared checkpoint folder, without their lineage."""
    folder = f"{shared_root(frame.sparkSession)}/passcast/lines-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def bands_for(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows a band that find lines of this edit similarity with the target recall.

    If exchanged words had no letter in common, the share of letters in equal
    words would be similarity / (2 - similarity); it is squared as an edited
    word counts as changed whole.
    """
    return choose_bands((similarity / (2 - similarity)) ** 2, recall, SKETCH_BITS)


def line_sketches(hashes: np.ndarray, lengths: np.ndarray, numbers: np.ndarray, starts: np.ndarray, bands: int,
                  rows: int) -> tuple[np.ndarray, np.ndarray]:
    """64 bits and one 32-bit value per band for each run of word numbers; runs begin at ``starts`` and are not empty."""
    draw = np.random.default_rng(20240611)
    low, shares = (hashes >> np.uint64(32)).astype(np.uint32), (1 / np.maximum(lengths, 1)).astype(np.float32)
    numbers = numbers.astype(np.intp)
    bits, values = np.zeros(len(starts), np.uint64), np.zeros((bands, len(starts)), np.uint32)
    for k in range(SKETCH_BITS):
        factor, shift = draw.integers(1, 2 ** 32, 2, dtype=np.uint32) | np.uint32(1)
        order = low * factor + shift
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x2C1B3C6D)
        order ^= order >> np.uint32(13)
        # Floats that are not negative are ordered as their bits are.
        least = np.minimum.reduceat((order.astype(np.float32) * shares).view(np.uint32)[numbers], starts)
        least *= np.uint32(0x9E3779B1)
        least ^= least >> np.uint32(15)
        least *= np.uint32(0x85EBCA6B)
        bits |= (least >> np.uint32(31)).astype(np.uint64) << np.uint64(k)
        if k < bands * rows:
            value = values[k // rows]
            value *= np.uint32(0x01000193)
            value ^= least
            value ^= value >> np.uint32(16)
    return bits.view(np.int64), values.T.view(np.int32)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                           similarity: float = 0.9, recall: float = 0.95) -> DataFrame:
    """The documents with repeated lines removed, and ``n_lines`` and ``n_removed`` added.

    Equal lines (same words, whatever their case, punctuation and spacing),
    and lines whose edit similarity is at least ``similarity``, form connected
    groups over all documents.  Pairs that differ in whole words are found with
    at least the chance ``recall``; many single letters changed all over a line
    leave few equal words, and such pairs can be missed.  Each group keeps its occurrence in the document with the
    smallest id, there the first; all others are cut out.  Lines without a
    letter or digit always stay.

    A null text stays null, with 0 lines.  Rows with the same id count as one
    document and keep the same lines; rows without an id are returned as they
    are and remove nothing.  Other columns are kept.  Lines are told apart by
    64-bit hashes of their words.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = slim.schema["id"].dataType.simpleString()
    bands = bands_for(similarity, recall)
    lines = stored(slim.mapInArrow(_line_hasher(*bands), f"id {kind}, line bigint, bits bigint, at int, again boolean, "
                                  "bands array<int>"))
    first = lines.where("not again")
    distinct = stored(first.groupBy("line").agg(F.min("id").alias("id"), F.min_by("at", "id").alias("at"),
                                               F.max("bits").alias("bits"), F.count(F.lit(1)).alias("n")))

    # How many lines a bucket holds is estimated from some of them; it only decides into how many parts it is cut.
    one_in = max(1, BLOCK_ROWS // 4)
    some = first.where(F.pmod(F.xxhash64(F.lit(3), "bits"), F.lit(one_in)) == 0)
    crowded = stored(_in_buckets(some).distinct().groupBy("bucket").agg((F.count(F.lit(1)) * one_in).alias("n"))
                    .where(F.col("n") > BLOCK_ROWS).select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    # Plain numbers are combined by hash, an array would have to be sorted.
    each = first.groupBy("bits").agg(*(F.min(F.get("bands", F.lit(i))).alias(f"band{i}") for i in range(bands[0])))
    banded = each.select("bits", F.array(*(f"band{i}" for i in range(bands[0]))).alias("bands"))
    spread = _in_parts(_in_buckets(banded), crowded, "bits")
    same_bits = distinct.groupBy("bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    near = stored(spread.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
                 .mapInArrow(_near_in_bits, "bits bigint, bucket bigint").distinct()
                 .unionByName(same_bits.select("bits", F.col("bits").alias("bucket"))))
    met = stored(shared_buckets(join_few(distinct.select(F.col("line").alias("node"), "bits"), near, "bits")
                               .select("node", "bucket").distinct()))
    wanted = stored(join_few(distinct.select(F.col("line").alias("node"), "id", "at", "bits"), met, "node"))
    asked = wanted.groupBy("id").agg(F.collect_list(F.struct("node", "at")).alias("lines"))
    texts = join_few(slim, stored(asked), "id").mapInArrow(_texts_of_lines, "node bigint, text string")
    rows = join_few(texts.dropDuplicates(["node"]), wanted.select("node", "bits", "met"), "node")
    keys = ["bucket", "first", "second"]
    alike = (in_blocks(rows, block_rows=BLOCK_ROWS).repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_verifier(similarity, bands[0]), "a bigint, b bigint"))
    classes = stored(components(alike))

    fuzzy = stored(join_few(distinct.withColumnRenamed("line", "node"), classes, "node"))
    chosen = stored(fuzzy.groupBy("component").agg(F.min(F.struct("id", F.col("node").alias("line"))).alias("kept")))
    kept = (join_few(fuzzy, chosen, "component").select(F.col("node").alias("same"), "kept", "n")
            .unionByName(distinct.where("n > 1").join(classes, F.col("line") == F.col("node"), "left_anti")
                         .select(F.col("line").alias("same"), F.struct("id", "line").alias("kept"), "n")))
    # Occurrences of hot lines are joined where they are, so that no task gets all of them.
    kept = stored(kept)
    least = (kept.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
    hot, others = F.broadcast(kept.where(F.col("n") > least)), kept.where(F.col("n") <= least)
    once = lines.where("not again").select("id", "line", "at").join(hot.select("same", F.col("kept").alias("hot")), F.col("line") == F.col("same"), "left")
    found = (once.where("hot is not null").select("id", "line", "at", F.col("hot").alias("kept"))
             .unionByName(once.where("hot is null").drop("same", "hot").join(others, F.col("line") == F.col("same"))
                          .select("id", "line", "at", "kept")))
    cut = (lines.where("again").select("id", "at")
           .unionByName(found.where((F.col("id") != F.col("kept.id")) | (F.col("line") != F.col("kept.line"))).select("id", "at"))
           .groupBy("id").agg(F.collect_set("at").alias("_cut")))

    cut = cut.withColumnRenamed("id", "_cut_id")
    all_lines = F.split(F.col(text_col), "\n", -1)
    left = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("_cut", i)), "\n"))
    return (docs.join(cut, docs[id_col] == cut["_cut_id"], "left")
            .withColumns({"n_lines": F.coalesce(F.size(all_lines), F.lit(0)),
                          "n_removed": F.coalesce(F.size("_cut"), F.lit(0)), text_col: left})
            .select(*docs.columns, "n_lines", "n_removed"))


def _in_buckets(rows):
    """A row for each band: ``bits`` and the bucket, which is the number of the band and its value."""
    return (rows.select("bits", F.posexplode("bands").alias("band", "value"))
            .select("bits", F.shiftleft(F.col("band").cast("bigint"), 32)
                    .bitwiseOR(F.col("value").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("bucket")))


def _in_parts(rows, crowded, key):
    """Adds ``part``: a crowded bucket is cut into blocks by ``key``, and each pair of its blocks is a part."""
    own = F.pmod(F.xxhash64(F.lit(7), key), F.col("blocks"))
    return (join_few(rows, crowded, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("part", F.least(own, "other") * F.col("blocks") + F.greatest(own, "other"))
            .drop("blocks", "other"))


def _line_hash(words):
    return xxhash.xxh3_64_intdigest(words) - (1 << 63)


def _line_hasher(bands, rows):
    def run(batches):
        for batch in few_rows(batches):
            lines = pc.split_pattern(batch.column("text").fill_null(""), "\n")
            hashes, lengths, numbers, places = numbered_words(lines.flatten())
            full = np.flatnonzero(np.diff(places))
            if not len(full):
                continue
            counts = pc.list_value_length(lines).to_numpy()
            owner = np.repeat(np.arange(len(counts)), counts)[full]
            at = full - (np.cumsum(counts) - counts)[owner]
            words = hashes[numbers]
            names = [_line_hash(words[start:end]) for start, end in zip(places[full], places[full + 1], strict=True)]
            again = np.ones(len(full), bool)
            again[np.unique(np.array([owner, names]), axis=1, return_index=True)[1]] = False
            bits, values = line_sketches(hashes, lengths, numbers, places[full], bands, rows)
            values = pa.ListArray.from_arrays(np.arange(0, values.size + 1, bands, dtype=np.int32), values.ravel())
            yield pa.record_batch([batch.column("id").take(pa.array(owner)), pa.array(names, pa.int64()), pa.array(bits),
                                   pa.array(at.astype(np.int32)), pa.array(again), values],
                                  names=["id", "line", "bits", "at", "again", "bands"])
    return run


def _near_in_bits(batches):
    """Sketches within ``MOST_BITS`` of another in their bucket."""
    held = np.empty((3, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, [batch.column(k).to_numpy() for k in ("bits", "bucket", "part")]], axis=1)
        changes = np.flatnonzero((held[1:, 1:] != held[1:, :-1]).any(axis=0)) + 1
        end = held.shape[1] if batch is None else changes[-1] if len(changes) else 0
        bits, bucket = held[:2, :end]
        group = np.searchsorted(changes, np.arange(end), side="right")
        held = held[:, end:].copy()
        near, left, step = np.zeros(end, bool), np.arange(end), 0
        while len(left):
            step += 1
            left = left[left + step < end]
            left = left[group[left] == group[left + step]]
            met = left[np.bitwise_count((bits[left] ^ bits[left + step]).view(np.uint64)) <= MOST_BITS]
            near[met] = near[met + step] = True
        if near.any():
            yield pa.record_batch([pa.array(bits[near]), pa.array(bucket[near])], names=["bits", "bucket"])


def _texts_of_lines(batches):
    """The asked lines; a place that holds another line (of a second text under the id) is passed over."""
    def run():
        for batch in few_rows(batches):
            nodes, own = [], []
            for text, asked in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                nodes += [line["node"] for line in asked]
                own += [lines[line["at"]] if line["at"] < len(lines) else "" for line in asked]
            words, places = word_hashes(pa.array(own, pa.string()))
            yield from ((node, " ".join(line.lower().split())) for node, line, (start, end)
                        in zip(nodes, own, pairwise(places), strict=True) if _line_hash(words[start:end]) == node)
    return in_batches(run(), ["node", "text"], [pa.int64(), pa.string()])


def _whole_groups(batches, keys):
    """Arrow tables of whole groups of equal keys, from a partition sorted by them, with each row's group number."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if held is None or not held.num_rows:
            continue
        values = np.array([held.column(k).to_numpy() for k in keys], np.int64)
        changes = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        end = held.num_rows if batch is None else changes[-1] if len(changes) else 0
        if end:
            yield held.slice(0, end), np.searchsorted(changes, np.arange(end), side="right")
            held = held.slice(end)


def _buckets_by_band(met, bands):
    """A row of buckets for each list of ``shared_buckets``, ordered by band, so that equal buckets stand in one column."""
    lists = met.combine_chunks()
    buckets = pc.struct_field(lists.flatten(), "bucket").to_numpy()
    band = buckets >> 32
    table = np.full((len(lists), bands + 1), np.iinfo(np.int64).max)
    table[np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
          np.where((band >= 0) & (band < bands), band, bands)] = buckets
    return table


def _candidates(table, group, sizes, similarity, bands):
    """Pairs of rows of a group whose sketches and sizes are close and that meet in no smaller bucket."""
    bits, bucket, block = (table.column(k).to_numpy() for k in ("bits", "bucket", "block"))
    across = table.column("first").to_numpy() != table.column("second").to_numpy()
    met, left, step, found = _buckets_by_band(table.column("met"), bands), np.arange(len(group)), 0, []
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        i = left[np.bitwise_count((bits[left] ^ bits[left + step]).view(np.uint64)) <= MOST_BITS]
        j = i + step
        near = np.abs(sizes[i] - sizes[j]) <= (1 - similarity) * np.maximum(sizes[i], sizes[j]) + 1e-9
        near &= ~across[i] | (block[i] != block[j])
        i, j = i[near], j[near]
        new = ~((met[i] == met[j]) & (met[i] < bucket[i][:, None])).any(axis=1)
        found.append((i[new], j[new]))
    first, second = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(first, kind="stable")
    return first[order], second[order]


def _verifier(similarity, bands):
    """Links between similar lines: as many as connect the lines of each group that are connected by similar pairs."""
    def run(batches):
        for table, group in _whole_groups(batches, ["bucket", "first", "second"]):
            sizes = pc.utf8_length(table.column("text")).to_numpy().astype(np.int64)
            first, second = _candidates(table, group, sizes, similarity, bands)
            if not len(first):
                continue
            alike = similar_pairs(table.column("text").to_pylist(), similarity)
            nodes, number = np.unique(table.column("node").to_numpy(), return_inverse=True)
            classes, most = np.arange(len(nodes)), 1
            while len(first):
                # Lines that are connected by now need no look; each other line is compared with some more.
                apart = classes[number[first]] != classes[number[second]]
                first, second = first[apart], second[apart]
                now = np.arange(len(first)) - np.searchsorted(first, first) < most
                a, b = first[now], second[now]
                close = alike(a, b)
                links, classes = united(classes, number[a[close]], number[b[close]])
                yield from ((int(nodes[i]), int(nodes[j])) for i, j in links)
                first, second, most = first[~now], second[~now], most * 4
    return lambda batches: in_batches(run(batches), ["a", "b"], [pa.int64(), pa.int64()])
