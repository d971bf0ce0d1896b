"""Packing of tokenised documents into training sequences of fixed size.

Each task packs the documents it reads, one after another.  Full windows are
cut off; what is left goes, by the sum-of-squares rule, to the fill level that
keeps the counts of open windows at all levels small and even.
"""

import base64
import os
import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 1024
END_OF_TEXT = "<|endoftext|>"
LONGEST_SPACE = 50_000  # the fast encoder overflows its stack on much longer white space
LONG_SPACE = re.compile(rf"\s{{{LONGEST_SPACE}}}")
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_bpe(folder: str):
    """Encoder of the byte-level vocabulary in ``folder``, as a function from text to ids."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    @cache
    def slow():
        from tokenizers import Tokenizer
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        if len(text) >= LONGEST_SPACE and LONG_SPACE.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        if END_OF_TEXT in text:
            return encoding.encode(text, allowed_special={END_OF_TEXT})
        return encoding.encode_ordinary(text)
    return encode


class Windows:
    """Open windows by fill level; pieces are (document, start, length)."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.at_level = [[] for _ in range(size)]

    def place(self, piece: tuple[int, int, int]) -> list | None:
        """Put a piece shorter than a window where the sum of squared counts grows least.

        Returns the window if the piece fills it.  Moving a window from level
        h to h + n changes the sum by 2 * (counts[h + n] - counts[h] + 1); a
        full window counts no more, and a new one only adds to level n.
        """
        n, counts = piece[2], self.counts
        change = 2 * (counts[n:] - counts[:self.size + 1 - n] + 1)
        change[0] = 2 * counts[n] + 1
        change[-1] = 1 - 2 * counts[self.size - n]
        change[1:][counts[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        window = self.at_level[level].pop() if level else []
        counts[level] -= level > 0
        window.append(piece)
        if level + n == self.size:
            return window
        self.at_level[level + n].append(window)
        counts[level + n] += 1
        return None

    def close(self) -> list[list]:
        """The open windows, refilled from the emptiest so that none is padded.

        Pieces of the emptiest windows are cut to fill the gaps of the fullest.
        What is left at the end fits one window, which becomes sequences whose
        lengths are powers of two.
        """
        windows = [w for level in self.at_level for w in level]
        pieces = [p for w in windows for p in w]
        total = sum(p[2] for p in pieces)
        sizes = [self.size] * (total // self.size)
        sizes += [1 << bit for bit in range(self.size.bit_length(), -1, -1) if total % self.size >> bit & 1]
        full = [w for w in reversed(windows)]
        loose, closed = [], []
        for size in sizes:
            window = full.pop(0) if full and size == self.size else []
            room = size - sum(p[2] for p in window)
            while room:
                if not loose:
                    loose = full.pop()
                document, start, length = loose.pop()
                taken = min(length, room)
                window.append((document, start, taken))
                if taken < length:
                    loose.append((document, start + taken, length - taken))
                room -= taken
            closed.append(window)
        return closed


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", *,
                   size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``size`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone.  Returns one row per piece: ``id_col``, ``start``
    (tokens of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``
    (place in the sequence).  The pieces of a sequence follow each other
    without a gap; all sequences are full but for the last few of each task,
    whose lengths are powers of two, so none needs padding.

    Rows are documents of their own, also if they repeat or have no id.  A
    task that is run again reads the same rows and packs them alike, so a lost
    executor changes nothing.  Other columns play no part.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(_packer(tokenizer_dir, size, end_id),
                           f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                           "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)


def _packer(tokenizer_dir, size, end_id):
    def run(batches):
        encode = byte_bpe(tokenizer_dir)
        windows, waiting = Windows(size), {}
        sequence = TaskContext.get().partitionId() << 40
        number, out, id_type = 0, [], pa.int64()

        def emit(window):
            nonlocal sequence
            offset = 0
            for document, start, length in window:
                id_, ids, left = waiting[document]
                out.append((id_, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset))
                offset += length
                if left == length:
                    del waiting[document]
                else:
                    waiting[document] = id_, ids, left - length
            sequence += 1

        def batch():
            columns = list(zip(*out, strict=True))
            out.clear()
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                   names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for rows in batches:
            id_type = rows.column("id").type
            for id_, text in zip(rows.column("id"), rows.column("text"), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                ids = np.array(ids, "<u4")
                waiting[number] = id_.as_py(), ids, len(ids)
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    emit([(number, start, size)])
                if whole < len(ids) and (full := windows.place((number, whole, len(ids) - whole))):
                    emit(full)
                number += 1
                if len(out) >= 5_000:
                    yield batch()
        for window in windows.close():
            emit(window)
        if out:
            yield batch()
    return run
