"""Edit similarity of texts, for single pairs and for many pairs at once."""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_AT_ONCE = 512
MOST_EDITS = 250  # of pairs that are compared together, as their costs are held in bytes
HIGHEST = 254


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, bit-parallel over one text (Myers, 1999; Hyyrö's form)."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for c in b:
        at = places.get(c, 0)
        level = (((at & up) + up) ^ up) | at | down
        right, left = down | ~(level | up) & full, up & level
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | ~(level | right) & full, right & level
    return distance


def similar(a: str, b: str, threshold: float) -> bool:
    """Whether at most 1 - threshold of the longer text has to be edited."""
    longest = max(len(a), len(b))
    allowed = (1 - threshold) * longest + 1e-9
    pairs = list(zip(a.split(" "), b.split(" "), strict=False))
    if len(pairs) == a.count(" ") + 1 == b.count(" ") + 1 and sum(max(len(x), len(y)) for x, y in pairs if x != y) <= allowed:
        return True  # exchanging these words whole is cheap enough
    return abs(len(a) - len(b)) <= allowed and edit_distance(a, b) <= allowed


def similar_pairs(texts: list[str], threshold: float):
    """A function that tells for arrays of first and second places in ``texts`` which pairs are ``similar``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    letters = letters.astype(np.min_scalar_type(letters.max(initial=0)))

    def run(first, second):
        first, second = (np.where(sizes[first] >= sizes[second], *x) for x in ((first, second), (second, first)))
        allowed = ((1 - threshold) * sizes[first] + 1e-9).astype(np.int64)
        found = sizes[first] - sizes[second] <= allowed
        for k in np.flatnonzero(found & (allowed > MOST_EDITS)):
            found[k] = similar(texts[first[k]], texts[second[k]], threshold)
        few = np.flatnonzero(found & (allowed <= MOST_EDITS))
        few = few[np.argsort(sizes[first[few]] + sizes[second[few]], kind="stable")]
        for at in range(0, len(few), PAIRS_AT_ONCE):
            part = few[at:at + PAIRS_AT_ONCE]
            a, b = first[part], second[part]
            found[part] = _distances(letters, starts[a], starts[b], sizes[a], sizes[b], allowed[part]) <= allowed[part]
        return found
    return run


def _distances(letters, a, b, a_size, b_size, allowed):
    """Edit distances of pairs of texts, given by where they start; right up to ``allowed``, else anything above it.

    The first text of a pair is the longer one, and pairs are sorted by their
    total size.  The table of costs is filled for all pairs at once, by lines on
    which the places in both texts add up to the same number, and only near the
    diagonal, where paths of the allowed cost run.
    """
    apart, ends = a_size - b_size, a_size + b_size
    low, high = int((allowed - apart).max()) // 2, int((allowed + apart).max()) // 2
    low += low % 2 + 2
    last = int(ends[-1])
    places = np.arange((last + max(low, high)) // 2 + 1)[:, None]
    a = letters[np.minimum(a + places, len(letters) - 1)]
    b = letters[np.minimum(b + places[::-1], len(letters) - 1)]
    # Diagonals -low, 2 - low ... and 1 - low, 3 - low ...: a line depends on the one before, which has the others.
    costs = [np.repeat(np.minimum(np.abs(np.arange(odd - low, high + 3, 2)), HIGHEST).astype(np.uint8)[:, None], len(ends), axis=1)
             for odd in (0, 1)]
    steps, differ, highest = np.empty_like(costs[0]), np.empty(costs[0].shape, bool), np.full_like(costs[0], HIGHEST)
    found, done = np.empty(len(ends), np.uint8), 0
    for total in range(last + 1):
        odd = total % 2
        start = max(1, (2 - total - odd + low) // 2)
        count = min(high - odd + low, total - 2 - odd + low) // 2 + 1 - start
        if count > 0:
            here, others = costs[odd][start:start + count], costs[1 - odd][start - 1 + odd:start + odd + count]
            step = np.minimum(others[:-1], others[1:], out=steps[:count])
            step += 1
            i = (total + 2 * start + odd - low) // 2 - 1
            j = len(places) - (total - 2 * start - odd + low) // 2
            here += np.not_equal(a[i:i + count], b[j:j + count], out=differ[:count]).view(np.uint8)
            np.minimum(here, step, out=here)
            np.minimum(here, highest[:count], out=here)
        while done < len(ends) and ends[done] == total:
            diagonal = int(apart[done]) + low
            found[done] = costs[diagonal % 2][diagonal // 2, done]
            done += 1
    return found
