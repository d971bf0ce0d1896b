import random
from collections import defaultdict

import numpy as np
import pytest

from passcast.llm import groups, line_dedup, ngram_join
from passcast.llm.edits import edit_distance, similar, similar_pairs
from passcast.llm.groups import components
from passcast.llm.line_dedup import bands_for, line_sketches, without_repeated_lines
from passcast.llm.ngram_join import choose_bands, near_duplicates


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def edited(text, seed, n):
    rng, out = random.Random(seed), text.split()
    for i in rng.sample(range(len(out)), n):
        out[i] = f"w{seed}x{i}"
    return " ".join(out)


def grams(text):
    w = ["".join(c for c in x.lower() if c.isalnum()) for x in (text or "").split()]
    w = [x for x in w if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def classes_of(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("block_rows", [5, 256])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ngram_join.in_blocks, "__defaults__", ("node", block_rows))
    base = [" ".join(words(i, 150)) for i in range(12)]
    texts = [t for i, b in enumerate(base) for t in [b, b.upper() + "!", *(edited(b, 100 * i + k, 1 + k % 6) for k in range(i))]]
    texts += [None, "", "  ", "?!", "one two", "One  two.", "one two three", " ".join(words(99, 9000))]
    docs = [(i * 7 % 997, t) for i, t in enumerate(texts)]
    assert len(dict(docs)) == len(docs)
    sets = {i: grams(t) for i, t in docs}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    degree = defaultdict(int)
    for i, j in links:
        degree[i] += 1
        degree[j] += 1
    want = classes_of(links, sets)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, content string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(df, recall=0.99999).collect()}
    assert got == {i: (want[i], degree[i]) for i in sets}


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(words(1, 40))
    df = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "alone here"), (5, None)],
                               "doc_id bigint, text string")
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == sorted([(3, 3, 2, 3), (3, 3, 2, 3), (None, 3, 2, 3), (None, None, 0, 1), (5, 5, 0, 1)], key=str)
    assert near_duplicates(df.limit(0)).count() == 0


def test_band_choice_reaches_the_recall():
    bands, rows = choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands * rows <= 128


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = classes_of(edges, {x for e in edges for x in e})
    assert got == want


def test_edit_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        assert edit_distance(a, b) == row[-1], (a, b)


def test_similar_agrees_with_the_edit_distance():
    rng = random.Random(8)
    for _ in range(400):
        a, b = (" ".join("".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(rng.randint(1, 4))) for _ in range(2))
        assert similar(a, b, 0.6) == (edit_distance(a, b) <= 0.4 * max(len(a), len(b)) + 1e-9), (a, b)


@pytest.mark.parametrize(("letters", "longest"), [("ab ", 12), ("abcdé\U0001f600 ", 90), ("abc ", 4_000)])
def test_many_pairs_are_similar_as_single_ones(letters, longest):
    rng, texts = random.Random(longest), []
    for _ in range(700 if longest < 100 else 12):
        text = rng.choices(letters, k=rng.randint(1, longest))
        other = text.copy()
        for _ in range(rng.randint(0, len(text) // 6 + 1)):
            at = rng.randrange(len(other) + 1)
            other[at:at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
        texts += ["".join(text), "".join(other)]
    first = np.arange(0, len(texts), 2)
    got = similar_pairs(texts, 0.9)(first, first + 1)
    assert got.tolist() == [similar(texts[i], texts[i + 1], 0.9) for i in first]
    assert got.any() and not got.all()


def test_sketches_agree_by_the_share_of_letters_in_equal_words():
    draw = np.random.default_rng(3)
    hashes, lengths = draw.integers(1, 2 ** 63, 30_000).astype(np.uint64), draw.integers(1, 12, 30_000)
    numbers = np.arange(30_000).reshape(1_000, 30)
    changed = numbers.copy()
    changed[:, :3] = np.roll(numbers[:, :3], 1, axis=0)
    starts = np.arange(0, 60_000, 30)
    bits, bands = line_sketches(hashes, lengths, np.append(numbers, changed), starts, 22, 1)
    total, lost = lengths[numbers].sum(axis=1), lengths[numbers[:, :3]].sum(axis=1)
    share = np.mean((total - lost) / (total + np.roll(lost, 1)))
    assert abs((bands[:1_000] == bands[1_000:]).mean() - share) < 0.02
    assert abs(np.bitwise_count((bits[:1_000] ^ bits[1_000:]).view(np.uint64)).mean() / 64 - (1 - share) / 2) < 0.01
    assert abs(np.bitwise_count((bits[:999] ^ bits[1:1_000]).view(np.uint64)).mean() - 32) < 0.5


def test_lines_of_any_length_are_found_as_by_all_pairs(spark):
    rng, lines = random.Random(12), []
    common, rare = [w[:rng.randint(1, 4)] for w in words(1, 40)], [w[:rng.randint(3, 6)] + w[:rng.randint(0, 5)] for w in words(2, 3_000)]
    for i in range(150):
        line = [rng.choice(common if rng.random() < 0.4 else rare) for _ in range(10 + i % 51)]
        other = line
        for at in rng.sample(range(len(line)), len(line)):
            more = [*other[:at], rng.choice(rare), *other[at + 1:]]
            if not similar(" ".join(line), " ".join(more), 0.9):
                break
            other = more
        lines += [" ".join(line), " ".join(other)]
    links = [(i, j) for j in range(len(lines)) for i in range(j) if abs(len(lines[i]) - len(lines[j])) <= 40
             and lines[i] != lines[j] and similar(lines[i], lines[j], 0.9)]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    cut = {r["doc_id"] for r in without_repeated_lines(df).where("n_removed = 1").collect()}
    want = {j for _, j in links}
    assert len(want) > 100 and cut >= {j for j in range(len(lines)) if lines[j] in lines[:j]}
    assert len(cut & want) >= 0.95 * len(want) and not cut - want - {j for j in range(len(lines)) if lines[j] in lines[:j]}


def test_crowded_buckets_of_similar_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", 4)
    base = words(11, 400)
    lines = [" ".join([*base[:i], f"changed{i}", *base[i + 1:]]) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    assert [r["doc_id"] for r in without_repeated_lines(df).where("n_removed = 0").collect()] == [0]


def test_line_bands_reach_the_recall():
    bands, rows = bands_for(0.9, 0.95)
    assert 1 - (1 - (0.9 / 1.1) ** (2 * rows)) ** bands >= 0.95


def test_one_occurrence_of_each_line_stays(spark):
    long = " ".join(words(5, 300))
    close = long.replace(long.split()[150], "changed")
    docs = [(1, "Head line\nown text a\n---"), (2, f"head  LINE!\n{long}\n---\nown text b"), (3, f"{close}\nHead line"),
            (4, None), (5, ""), (6, "twice\nnew\nTwice"), (None, "Head line"), (7, f"{long}\n\nend")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, at int")
    out = without_repeated_lines(df)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in out.collect()}
    assert out.columns == ["doc_id", "text", "at", "n_lines", "n_removed"]
    assert got == {1: ("Head line\nown text a\n---", 3, 0), 2: (f"{long}\n---", 4, 2), 3: ("", 2, 2),
                   4: (None, 0, 0), 5: ("", 1, 0), 6: ("twice\nnew", 3, 1), None: ("Head line", 1, 0), 7: ("\nend", 3, 1)}
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_bucket_blocks_meet_every_pair_once(spark):
    met = groups.shared_buckets(spark.createDataFrame([(i, 9) for i in range(50)] + [(99, 8)], "node bigint, bucket bigint"))
    rows = groups.in_blocks(met, block_rows=6).collect()
    groups_ = defaultdict(list)
    for r in rows:
        groups_[r["first"], r["second"]].append((r["node"], r["block"]))
    pairs = [tuple(sorted((a, b))) for (x, y), g in groups_.items() for a, i in g for b, j in g
             if a < b and (x == y or i != j)]
    assert len(pairs) == len(set(pairs)) == 50 * 49 // 2
    assert max(map(len, groups_.values())) < 40
