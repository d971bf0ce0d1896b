"""Quality of texts by their nearest labelled neighbours in a latent-semantic space.

A text is described by how often it uses its words, and words of its shapes
(case, digits, marks) and repeated words.  A truncated singular value
decomposition of labelled texts turns this into a short vector.  Every text is
compared with all labelled vectors, and its nearest ones vote by similarity.
"""

import operator
import re
import sys
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast.llm.groups import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BUCKETS = 4_096
SHAPE_BUCKETS = 1_024
WORD_WEIGHT = 0.5  # of the words against the shapes, which tell more about quality
SIZE = 32
NEIGHBOURS = 15
SHARPNESS = 4
LEARNT_PER_CLASS = 2_000
TEXTS_AT_ONCE = 512
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 64
_LETTERS = re.compile(r"\w+")


def shape(word: str) -> str:
    """Case, digits and marks of a word, without its letters."""
    case = "A" if word.isupper() else "a" if word.islower() else "Aa" if word.istitle() else "?"
    marks = "".join(sorted(set(_LETTERS.sub("", word))))
    return f"{case} {any(map(str.isdigit, word))} {marks}"


def _bucket(text, buckets):
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) % buckets


class Features(dict):
    """Remembers the buckets of words; ``of`` describes a text by buckets and weights."""

    def __missing__(self, word):
        found = _bucket(word.lower(), WORD_BUCKETS), WORD_BUCKETS + 1 + _bucket(shape(word), SHAPE_BUCKETS - 1)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of a text's words, then those of its shapes, and their weights; the first shape is repetition."""
        words = (text or "").split()
        counts = np.zeros(WORD_BUCKETS + SHAPE_BUCKETS)
        if words:
            found = Counter(words)
            times = np.fromiter(found.values(), np.float64, len(found))
            buckets = np.array([self[w] for w in found])
            counts[:] = np.bincount(buckets.T.ravel(), np.tile(times, 2), len(counts))
            counts[WORD_BUCKETS] = sum(map(operator.eq, words, words[1:]))
        at = np.flatnonzero(counts)
        return at, np.where(at < WORD_BUCKETS, 1 + np.log(np.maximum(counts[at], 1)), np.sqrt(counts[at]))


@dataclass
class Voters:
    """Labelled vectors, and what turns a text into a vector of the same space."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(cls, described: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> "Voters":
        """Fit the space to labelled texts by a randomised decomposition (Halko et al., 2011)."""
        seen = np.bincount(np.concatenate([at for at, _ in described]).astype(np.int64), minlength=WORD_BUCKETS + SHAPE_BUCKETS)
        rarity = np.log((1 + len(described)) / (1 + seen)).astype(np.float32)
        table = np.zeros((len(described), len(rarity)), np.float32)
        for row, (at, weights) in zip(table, described, strict=True):
            row[at] = _balanced(at, weights * rarity[at])
        basis = np.random.default_rng(seed).normal(size=(len(table), min(SIZE + 10, len(table)))).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(table @ (table.T @ basis))[0]
        axes = np.linalg.svd(basis.T @ table, full_matrices=False)[2][:SIZE].T
        classes = np.bincount(labels, minlength=2)
        return cls(rarity, np.ascontiguousarray(axes), _unit(table @ axes), (1 / classes)[labels], labels)

    def score(self, described: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Share of the good neighbours in the votes, from 0 to 1; 0.5 for a text that is like none."""
        vectors = np.zeros((len(described), self.axes.shape[1]), np.float32)
        for row, (at, weights) in zip(vectors, described, strict=True):
            row[:] = _balanced(at, weights * self.rarity[at]) @ self.axes[at]
        likeness = _unit(vectors) @ self.vectors.T
        most = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-likeness, most - 1, axis=1)[:, :most]
        votes = np.maximum(np.take_along_axis(likeness, nearest, 1), 0).astype(np.float64) ** SHARPNESS * self.votes[nearest]
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300), 0.5)


def _balanced(at, weights):
    """The weights with words and shapes each scaled to their share."""
    split = np.searchsorted(at, WORD_BUCKETS)
    words, shapes = weights[:split], weights[split:]
    return np.concatenate([WORD_WEIGHT * words / max(np.linalg.norm(words), 1e-9), shapes / max(np.linalg.norm(shapes), 1e-9)])


def _unit(vectors):
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", *, learn_from: Column | None = None,
                  per_class: int = LEARNT_PER_CLASS) -> DataFrame:
    """The documents with ``quality_score`` (0 to 1, higher is better) added.

    The neighbours are at most ``per_class`` labelled documents of each class,
    picked by a hash of their ids among those that meet ``learn_from`` (a
    condition on ``id_col``); this bounds what each task compares with.  Both
    classes have the same say, however many were picked.  The score sees
    nothing but the whole text.

    Texts without words, null ones too, and all texts if the labels lack a
    class, get 0.5.  Labels other than 0 and 1, and rows without an id, teach
    nothing.  Repeated rows are scored each.  All columns of ``docs`` are kept.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    known = known.where(learn_from(F.col("id"))) if learn_from is not None else known
    order = F.xxhash64(F.lit(7), F.col("id"))
    picked = known.where("label = 0").orderBy(order, "id").limit(per_class).unionByName(
        known.where("label = 1").orderBy(order, "id").limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("struct<at: array<int>, weights: array<double>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        features = Features()
        return pd.DataFrame([features.of(t) for t in texts], columns=["at", "weights"])

    # At most 2 * per_class ids, and as many descriptions of bounded length.
    sample = (texts.join(F.broadcast(saved(picked)), "id").select("id", "label", described("text").alias("d"))
              .orderBy("id", "label", "d.at").limit(2 * per_class).collect())
    marks = np.array([r["label"] for r in sample], np.int64)
    if len(set(marks.tolist())) < 2:
        return docs.withColumn("quality_score", F.lit(0.5))
    voters = Voters.learn([(np.array(r["d"]["at"], np.int64), np.array(r["d"]["weights"])) for r in sample], marks)
    # Plain arrays, as executors may not have this package to unpack its classes.
    sent = docs.sparkSession.sparkContext.broadcast(vars(voters))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        features, found, voters = Features(), [], Voters(**sent.value)
        for start in range(0, len(text), TEXTS_AT_ONCE):
            found.append(voters.score([features.of(t) for t in text[start:start + TEXTS_AT_ONCE]]))
        return pd.Series(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn("quality_score", score(text_col))
