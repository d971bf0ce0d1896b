"""Number of tokens of a text under a unigram vocabulary, without the tokens.

An Aho-Corasick automaton finds all vocabulary entries in a word; a Viterbi
pass carries the best score and the number of pieces that reach each place.
"""

import math
import sys
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece vocabulary with unigram scores from their ranks.

    Merge vocabularies are ordered by frequency but have no probabilities;
    Zipf's law gives the piece of rank r a probability in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    pieces = [vocabulary.IdToPiece(i) for i in range(len(vocabulary))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


class TokenCounter(dict):
    """Tokens of words that begin with the space mark, remembered for repeated words.

    Ties go to the piece that starts first.  A character that no piece covers
    alone may be unknown, at the lowest score less a penalty; it counts as its
    UTF-8 bytes if the vocabulary has them all, else runs of unknown
    characters count as one token.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in dict(pieces).items():
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.has_bytes = [f"<0x{b:02X}>" in names for b in range(256)]

    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.count_word(word)
        return count

    def count_word(self, word: str) -> int:
        size = len(word)
        ending = [[] for _ in range(size + 1)]
        for end, match in self.matches.iter(word):
            ending[end + 1].append(match)
        scores, counts, runs = [0.0] * (size + 1), [0] * (size + 1), [None] * (size + 1)
        for end in range(1, size + 1):
            best, alone = -math.inf, False
            for length, score in ending[end]:
                alone |= length == 1
                if (total := scores[end - length] + score) > best:
                    best, counts[end] = total, counts[end - length] + 1
            if not alone and (total := scores[end - 1] + self.unknown) > best:
                best = total
                before = runs[end - 1] or (counts[end - 1], end - 1)
                runs[end] = before
                counts[end] = before[0] + self.count_unknown(word[before[1]:end])
            scores[end] = best
        return counts[size]

    def count_unknown(self, text: str) -> int:
        encoded = text.encode("utf-8", "surrogatepass")
        return len(encoded) if all(self.has_bytes[b] for b in encoded) else 1

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, (SPACE + text.removeprefix(" ").replace(" ", " " + SPACE)).split(" ")))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text") -> DataFrame:
    """The rows with ``n_tokens`` added: the exact length of the text's unigram tokenisation.

    A space begins a new word, marked by ``SPACE``, and so does the start of a
    text.  Null and empty texts have 0 tokens.  Texts are counted whole;
    repeated rows are counted each, and other columns are kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(sent.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts.tolist()], dtype="int64")

    return docs.withColumn("n_tokens", count(text_col))
