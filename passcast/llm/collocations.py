"""Phrases whose words stand together far more often than their parts suggest.

Words and pairs are counted first; longer phrases only where all their pairs
can be frequent.  The frequent phrases are then read in two orders, by first
and by last words.  In the first, a phrase follows all of its beginnings and
comes before its extensions; in the second the same holds for its endings.  One pass over
each order so gives the counts of all parts and extensions, without lookups,
and a merge of both gives the scores.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passcast.llm.groups import in_batches, saved
from passcast.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 4
BREAK = "\n"
BYTES_AT_ONCE = 2 << 20
FILTER_BITS = 26  # of the number of bits that mark frequent pairs: 8 MB, whatever the input
SALTS = 16
_COUNTED = "lang string, phrase string, count bigint"


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, least: int = 30,
                 top: int = 2_000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of every language that are most tied together.

    A to Z are lower-cased.  Texts are cut into pieces at ``.,;:!?`` and line
    breaks (also vertical tab, form feed and carriage return), and pieces into
    words at spaces and tabs.  A phrase needs ``least`` occurrences.  Cut in
    two, a phrase with count a whose parts have counts l and r scores
    floor(2000000 * a / (l + r)); its weakest cut counts, ties to the earliest.
    A phrase is dropped if a longer one that holds it has at least
    ``absorbed_percent`` percent of its count.  Returns ``lang``, ``rank`` (from
    1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; ties in score go to the higher count, then to the phrase.

    Null texts count as empty, null languages as ``und``.  Repeated rows count
    each.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    total = lambda counted: counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    # The empty phrase occurs at every word, so its count is n.
    short = saved(total(texts.mapInArrow(_count_short, _COUNTED)).where((F.col("count") >= least) | (F.col("phrase") == "")))
    frequent = texts.sparkSession.sparkContext.broadcast(_pair_filter(short))
    long = saved(total(texts.mapInArrow(lambda batches: _count_long(batches, frequent.value), _COUNTED))
                 .where(F.col("count") >= least))

    phrases = short.where("phrase != ''").unionByName(long).select("lang", F.split("phrase", " ").alias("words"), "count")
    starts = _with_parts(phrases, "words").select("lang", "phrase", "count", F.col("parts").alias("firsts"), "longer")
    ends = _with_parts(phrases.withColumn("words", F.reverse("words")), "words").select(
        "lang", F.array_join(F.reverse(F.split("phrase", " ")), " ").alias("phrase"), F.col("parts").alias("lasts"),
        F.col("longer").alias("longer_before"))
    both = starts.hint("merge").join(ends, ["lang", "phrase"])
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    kept = both.where(F.greatest(exact("longer"), exact("longer_before")) * 100 < exact("count") * absorbed_percent)
    # The cut after k words leaves the first k and the last size - k; parts are ordered from the shortest.
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), F.posexplode(F.arrays_zip("firsts", F.reverse("lasts").alias("lasts")))
                       .alias("k", "cut")).select("lang", "phrase", "a", "k", F.col("cut.firsts").alias("l"), F.col("cut.lasts").alias("r"))
    scored = cuts.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000BD div (cast(l as decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return (ranked.join(short.where("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


class Words:
    """Words of some texts in order, each as a number that also tells its language."""

    def __init__(self, batch: pa.RecordBatch):
        text = pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), r"[.,;:!?\x0A-\x0D]+", f" {BREAK} ")
        parts = pc.split_pattern(pc.replace_substring(text, "\t", " "), " ")
        tokens = parts.flatten().dictionary_encode()
        self.words, at = tokens.dictionary, tokens.indices.to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(parts).to_numpy())
        full = pc.not_equal(self.words, "").to_numpy(zero_copy_only=False)[at]
        at, owner = at[full], owner[full]
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.is_word = pc.not_equal(self.words, BREAK).to_numpy(zero_copy_only=False)[at]
        # Whether the next word belongs to the same piece of the same text.
        self.goes_on = np.append(self.is_word[1:] & self.is_word[:-1] & (owner[1:] == owner[:-1]), False) if len(at) else self.is_word
        self.numbers, kinds = pd.factorize(langs.indices.to_numpy()[owner].astype(np.int64) * len(self.words) + at)
        self.lang_of, self.word_of = kinds // max(len(self.words), 1), kinds % max(len(self.words), 1)

    def counted(self, places: np.ndarray, keys: np.ndarray, size: int) -> pa.RecordBatch:
        """Phrases of ``size`` words that begin at ``places``, equal where their keys are, with their counts."""
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        first = places[first]
        words = [self.words.take(pa.array(self.word_of[self.numbers[first + i]])) for i in range(size)]
        phrases = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
        return self.batch(self.lang_of[self.numbers[first]], phrases, counts)

    def batch(self, langs, phrases, counts):
        return pa.record_batch([self.langs.take(pa.array(langs)), phrases, pa.array(counts.astype(np.int64))],
                               names=["lang", "phrase", "count"])


def _some_texts(batches):
    """Words of about ``BYTES_AT_ONCE`` bytes of texts at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BYTES_AT_ONCE, side="right")))
            found = Words(batch.slice(start, end - start))
            if len(found.numbers):
                yield found
            start = end


def _count_short(batches):
    for found in _some_texts(batches):
        places = np.flatnonzero(found.is_word)
        by_lang = np.bincount(found.lang_of[found.numbers[places]], minlength=len(found.langs))
        yield found.batch(np.arange(len(by_lang)), pa.array([""] * len(by_lang)), by_lang)
        yield found.counted(places, found.numbers[places], 1)
        places = np.flatnonzero(found.goes_on)
        yield found.counted(places, found.numbers[places] * len(found.word_of) + found.numbers[places + 1], 2)


def _count_long(batches, frequent):
    for found in _some_texts(batches):
        hashes, langs = _hashes(found.words), _hashes(found.langs)
        first, second = hashes[found.word_of] * np.uint64(3) + langs[found.lang_of], hashes[found.word_of]
        places = np.flatnonzero(found.goes_on)
        slots = _slots(first[found.numbers[places]], second[found.numbers[places + 1]])
        pair = np.zeros(len(found.numbers) + LONGEST, bool)
        pair[places] = frequent[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1) == 1
        places = np.flatnonzero(pair)
        names = np.zeros(len(found.numbers), np.int64)
        names[places] = pd.factorize(found.numbers[places] * len(found.word_of) + found.numbers[places + 1])[0]
        for size in range(3, LONGEST + 1):
            places = places[pair[places + size - 2]]
            keys = names[places] * len(found.word_of) + found.numbers[places + size - 1]
            yield found.counted(places, keys, size)
            names[places] = pd.factorize(keys)[0]


def _hashes(texts):
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def _slots(first, second):
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _pair_filter(short):
    """Bits that are set for every frequent pair, and by chance for some others, which are counted in vain."""
    def slots(batches):
        for batch in batches:
            words = [pc.list_element(batch.column("words"), i) for i in range(2)]
            found = _slots(_hashes(words[0]) * np.uint64(3) + _hashes(batch.column("lang")), _hashes(words[1]))
            yield pa.record_batch([pa.array(found)], names=["slot"])
    pairs = short.select("lang", F.split("phrase", " ").alias("words")).where("size(words) = 2")
    bits = (pairs.mapInArrow(slots, "slot bigint").groupBy(F.expr("slot div 64").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas())
    marks = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    marks[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def _with_parts(phrases, words):
    """Phrases of two words or more with the counts of their beginnings and of their most frequent extension by a word.

    A frequent first word is spread over tasks by the second.
    """
    second = F.pmod(F.xxhash64(F.get(F.col(words), 1)), F.lit(SALTS)).cast("int")
    everywhere = F.sequence(F.lit(0), F.lit(SALTS - 1))
    return (phrases.withColumn("salt", F.explode(F.when(F.size(words) == 1, everywhere).otherwise(F.array(second))))
            .repartition("lang", F.col(words)[0], "salt").sortWithinPartitions("lang", words)
            .select("lang", F.col(words).alias("words"), "count")
            .mapInArrow(_scan, "lang string, phrase string, count bigint, parts array<bigint>, longer bigint"))


def _scan(batches):
    def run():
        open_, lang = [], None  # the phrase just read and its beginnings: words, count, count of the best extension

        def close():
            words, count, longer = open_.pop()
            if len(words) > 1:
                yield lang, " ".join(words), count, [own for _, own, _ in open_], longer
        for batch in batches:
            for own, words, count in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "count")), strict=True):
                while open_ and (own != lang or len(open_[-1][0]) >= len(words) or words[:len(open_[-1][0])] != open_[-1][0]):
                    yield from close()
                lang = own
                if open_:
                    open_[-1][2] = max(open_[-1][2], count)
                open_.append([words, count, 0])
        while open_:
            yield from close()
    return in_batches(run(), ["lang", "phrase", "count", "parts", "longer"],
                      [pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()])
