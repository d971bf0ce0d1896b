import random
import re
from collections import Counter, defaultdict

import pytest

from passcast.llm import collocations
from passcast.llm.collocations import mine_phrases


def phrases_of_all_texts(rows, least, top):
    count = defaultdict(Counter)
    for text, lang in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(5):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + (size > 0)))
    out = []
    for lang, f in count.items():
        found, several = [], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in several.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        for p, a in several.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 2 << 20])
def test_equals_counts_of_all_phrases(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", size)
    draw = random.Random(4)
    # Made-up words with control characters, letters outside ASCII and marks inside.
    words = ["New", "york", "CITY", "É", "a\x01", "a", "b", "a-b", " x", "new york", "z'"]
    rows = [(" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 40))).replace(" b ", draw.choice([" b, ", "\tb  ", "\rb "])),
             draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), (" \t.,", None), ("New York City, " * 500, "de"), ("of the " * 400, "en")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, rank int")
    got = sorted(tuple(r) for r in mine_phrases(df, least=5, top=40).collect())
    assert got == phrases_of_all_texts(rows, 5, 40)


def test_no_phrases(spark):
    df = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert mine_phrases(df).collect() == mine_phrases(df.limit(0)).collect() == []
