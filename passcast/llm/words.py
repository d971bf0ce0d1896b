"""Word and shingle hashes of texts, computed in Arrow and numpy inside Spark tasks.

A word is a run of characters between white space, lower-cased, with
everything but letters and digits removed; runs without a letter or digit are
no words.
"""

import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
ROWS_AT_ONCE = 500
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NOT_IN_WORDS = re.compile(r"[\W_]+")


def plain_word(word: str) -> str:
    """The letters and digits of a word, lower-cased."""
    word = word.lower()
    return word if word.isalnum() else _NOT_IN_WORDS.sub("", word)


def few_rows(batches):
    """The batches in slices of ``ROWS_AT_ONCE`` rows, which bounds what their words take."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes and lengths of different words, the number of each word of all texts in order, and the places.

    Places are where each text's words begin and end, one more than texts; a
    null text has no words.
    """
    parts = pc.utf8_split_whitespace(texts.fill_null(""))
    distinct = parts.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(distinct.dictionary), r"[^\p{L}\p{N}]+", "")
    hashes = np.maximum(pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False), np.uint64(1))
    hashes[pc.equal(plain, "").to_numpy(zero_copy_only=False)] = 0
    numbers = distinct.indices.to_numpy()
    found = hashes[numbers] != 0
    ends = np.cumsum(np.append(0, pc.list_value_length(parts).to_numpy()))
    return hashes, pc.utf8_length(plain).to_numpy(), numbers[found], np.append(0, np.cumsum(found))[ends]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and the places where each text's words begin and end."""
    hashes, _, numbers, places = numbered_words(texts)
    return hashes[numbers], places


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the final steps of a multiply-xorshift hash)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    runs = words[:count].copy()
    for i in range(1, width):
        runs *= _MULTIPLIER
        runs += words[i:i + count]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
