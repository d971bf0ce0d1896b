"""Toxicity of texts by a small convolutional network, trained and run in numpy.

A word's vector is the sum of hashed embeddings of the word and its first
letters, so unseen endings of a known stem still count.  Filters of several
widths slide over the words; each keeps its strongest response anywhere in the
text, and a logistic layer turns these into a score.
"""

import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast.llm.groups import BROADCAST_BUCKETS, join_few, saved
from passcast.llm.words import plain_word

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 16
SIZE = 16
FILTERS = 8
WIDTHS = (1, 2, 3)
STEMS = (4, 5)
LEARNT_PER_CLASS = 2_000
REMEMBERED_WORDS = 100_000
SCORE_BINS = 1_000


def features(word: str) -> list[int]:
    """Embedding rows of a word: itself and its first letters; row 0 means none."""
    plain = plain_word(word)
    if not plain:
        return [0] * (1 + len(STEMS))
    parts = [plain, *(f"{n}:{plain[:n]}" for n in STEMS)]
    return [1 + zlib.crc32(p.encode("utf-8", "surrogatepass")) % (BUCKETS - 1) for p in parts]


class WordTable(dict):
    """Numbers words as they appear; 0 is kept for the end of a text."""

    def __missing__(self, word):
        number = self[word] = len(self) + 1
        return number


@dataclass
class TextCNN:
    """Weights of the network; ``filters`` has one (width, SIZE, FILTERS) array per width."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float

    @classmethod
    def start(cls, seed: int = 1) -> "TextCNN":
        draw = np.random.default_rng(seed)
        embeddings = draw.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        embeddings[0] = 0
        filters = [draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        count = FILTERS * len(WIDTHS)
        return cls(embeddings, filters, np.zeros(count, np.float32), draw.normal(0, 0.3, count).astype(np.float32), 0.0)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """What each word, by its feature rows, adds to every filter at every offset."""
        vectors = self.embeddings[rows].sum(axis=1)
        return np.concatenate([vectors @ f[j] for f in self.filters for j in range(len(f))], axis=1)

    def score_texts(self, texts) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; null texts count as empty."""
        known, table = WordTable(), np.zeros((1, FILTERS * sum(WIDTHS)), np.float32)
        pooled = np.zeros((len(texts), FILTERS * len(WIDTHS)), np.float32)
        for i, text in enumerate(texts):
            words = text.split() if isinstance(text, str) else []
            if not words:
                continue
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                table = table[:1]
            before = len(known)
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            if len(known) > before:
                new = sorted((n, w) for w, n in zip(words, at.tolist(), strict=True) if n > before)
                rows = np.array([features(w) for n, w in dict(new).items()])
                if len(known) >= len(table):
                    table = np.concatenate([table, np.zeros((max(len(table), len(rows)), table.shape[1]), np.float32)])
                table[before + 1:len(known) + 1] = self.responses(rows)
            pooled[i] = self._strongest(table, at)
        return 1 / (1 + np.exp(-(np.maximum(pooled + self.biases, 0) @ self.output + self.intercept).astype(np.float64)))

    @staticmethod
    def _strongest(table, at):
        out, slot = [], 0
        padded = np.append(at, [0] * (max(WIDTHS) - 1))
        for width in WIDTHS:
            total = table[padded[:len(at)], slot:slot + FILTERS]
            for j in range(1, width):
                total += table[padded[j:j + len(at)], slot + j * FILTERS:slot + (j + 1) * FILTERS]
            out.append(total.max(axis=0))
            slot += width * FILTERS
        return np.concatenate(out)


def train(texts: list[str], toxic: np.ndarray, *, steps: int = 1_200, batch: int = 32, rate: float = 0.05,
          seed: int = 1) -> TextCNN:
    """Fit the network to labelled texts by Adagrad on the logistic loss, in about ``steps`` batches."""
    model, known, draw = TextCNN.start(seed), WordTable(), np.random.default_rng(seed)
    pad = [0] * (max(WIDTHS) - 1)
    numbered = [np.array([known[w] for w in (t or "").split()] + pad + [0], np.int64) for t in texts]
    rows = np.zeros((len(known) + 1, 1 + len(STEMS)), np.int64)
    for word, number in known.items():
        rows[number] = features(word)
    squares = [np.full(p.shape, 1e-6, np.float32) for p in (model.embeddings, *model.filters, model.biases, model.output)]
    intercept_square = 1e-6
    for _ in range(-(-steps * batch // len(texts))):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            at = np.concatenate([numbered[i] for i in chosen])
            sizes = np.array([len(numbered[i]) for i in chosen])
            begins = np.cumsum(sizes) - sizes
            used = rows[at]
            vectors = np.append(model.embeddings[used].sum(axis=1), np.zeros((max(WIDTHS), SIZE), np.float32), axis=0)
            tail = (begins + sizes)[:, None] - 1 - np.arange(max(WIDTHS) - 1)
            pooled, places = [], []
            for f in model.filters:
                total = sum(vectors[j:j + len(at)] @ f[j] for j in range(len(f)))
                total[tail.ravel()] = -np.inf
                best = np.maximum.reduceat(total, begins, axis=0)
                hit = total == np.repeat(best, sizes, axis=0)
                index = np.where(hit, np.arange(len(at))[:, None], len(at))
                places.append(np.minimum.reduceat(index, begins, axis=0))
                pooled.append(best)
            pooled = np.concatenate(pooled, axis=1) + model.biases
            active = np.maximum(pooled, 0)
            score = 1 / (1 + np.exp(-np.clip(active @ model.output + model.intercept, -30, 30)))
            error = ((score - toxic[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * model.output * (pooled > 0)
            moves = [None, *(np.zeros_like(f) for f in model.filters), back.sum(axis=0), active.T @ error]
            touched, pulls = [], []
            for k, f in enumerate(model.filters):
                pull, place = back[:, k * FILTERS:(k + 1) * FILTERS], places[k]
                for j in range(len(f)):
                    moves[1 + k][j] = np.einsum("dfs,df->sf", vectors[place + j], pull)
                    inside = np.minimum(place + j, len(at) - 1)
                    touched.append(used[inside].reshape(-1, used.shape[1]))
                    pulls.append((pull[:, :, None] * f[j].T[None]).reshape(-1, SIZE))
            touched, pulls = np.concatenate(touched), np.concatenate(pulls)
            ids, inverse = np.unique(touched, return_inverse=True)
            gradient = np.zeros((len(ids), SIZE), np.float32)
            np.add.at(gradient, inverse.reshape(touched.shape), pulls[:, None, :])
            squares[0][ids] += gradient ** 2
            model.embeddings[ids] -= rate * gradient / np.sqrt(squares[0][ids])
            model.embeddings[0] = 0
            for value, square, move in zip((*model.filters, model.biases, model.output), squares[1:], moves[1:], strict=True):
                square += move ** 2
                value -= rate * move / np.sqrt(square)
            intercept_square += float(error.sum()) ** 2
            model.intercept -= rate * float(error.sum()) / intercept_square ** 0.5
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the least weighted error, midway to the next score; 0.5 without both labels."""
    if len(set(toxic.tolist())) < 2:
        return 0.5
    order = np.argsort(scores)
    scores, toxic, weights = scores[order], toxic[order], weights[order]
    errors = np.append(0, np.cumsum(np.where(toxic == 1, weights, -weights)))
    errors[1:-1][scores[1:] == scores[:-1]] = np.inf  # equal scores stay on one side
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.concatenate([[0], (scores[1:] + scores[:-1]) / 2, [1]])
    return float(edges[best[np.argmin(np.abs(edges[best] - 0.5))]])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", label_col: str = "toxic", *, learn_from: Column | None = None,
                   per_class: int = LEARNT_PER_CLASS) -> DataFrame:
    """The documents with ``toxicity`` (0 to 1) and ``is_toxic`` added.

    The network learns from at most ``per_class`` labelled documents of each
    class, picked by a hash of their ids among those that meet ``learn_from``
    (a condition on ``id_col``); this bound keeps training on one machine.
    One in five of them is left out of training.  All labelled documents that
    meet ``learn_from`` and weren't trained on set the thresholds: one for each
    language in which both classes occur there, and 0.5 for all others.  The
    score itself sees nothing but the text.

    Null and empty texts get the score of a text without words.  Without
    labels of both classes every score is 0.5 and nothing is toxic.  Labels
    other than 0 and 1, and rows without an id, teach nothing.  Repeated rows
    are scored each.  All columns of ``docs`` are kept.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    known = known.where(learn_from(F.col("id"))) if learn_from is not None else known
    order = F.xxhash64(F.lit(5), F.col("id"))
    picked = known.where("label = 0").orderBy(order, "id").limit(per_class).unionByName(
        known.where("label = 1").orderBy(order, "id").limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # At most 2 * per_class ids.
    sample = (texts.join(F.broadcast(saved(picked)), "id").orderBy("id", "label", "text").limit(2 * per_class)
              .toPandas())
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic = sample["label"].to_numpy(np.int64)
    if len(set(toxic.tolist())) < 2:
        return docs.withColumns({"toxicity": F.lit(0.5), "is_toxic": F.lit(False)})
    aside = np.arange(len(toxic)) % 5 == 4
    model = train(sample["text"][~aside].tolist(), toxic[~aside])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score_texts(text.tolist()))

    trained = docs.sparkSession.createDataFrame([(i,) for i in sample["id"][~aside].drop_duplicates().tolist()],
                                                f"id {texts.schema['id'].dataType.simpleString()}")
    others = saved(known.join(F.broadcast(trained), "id", "left_anti"))
    bins = (join_few(texts, others, "id", most=BROADCAST_BUCKETS)
            .select("lang", "label", F.least(F.floor(score("text") * SCORE_BINS), F.lit(SCORE_BINS - 1)).alias("bin"))
            .groupBy("lang", "label", "bin").agg(F.count(F.lit(1)).alias("n")).toPandas())
    # Training took more of the rarer class; each class weighs as much as all of its labels.
    left = bins.groupby("label")["n"].sum()
    bins["weight"] = bins["n"] * bins["label"].map(lambda c: counts[c] / left[c])
    thresholds = {lang: best_threshold((own["bin"].to_numpy() + 0.5) / SCORE_BINS, own["label"].to_numpy(), own["weight"].to_numpy())
                  for lang, own in bins.groupby("lang") if own["label"].nunique() == 2}
    threshold = F.lit(0.5)
    if thresholds:
        by_lang = F.create_map(*(F.lit(x) for pair in sorted(thresholds.items()) for x in pair))
        threshold = F.coalesce(F.try_element_at(by_lang, F.col(lang_col)), threshold)
    return docs.withColumn("toxicity", score(text_col)).withColumn("is_toxic", F.col("toxicity") >= threshold)
