import os
import random
import time

import pytest
from pyspark.sql import functions as F

from passcast.llm.decontamination import contained_items
from passcast.llm.html_text import extract_main_text, main_text
from passcast.llm.licenses import scan_licenses
from passcast.llm.packing import pack_documents
from passcast.llm.token_counts import TokenCounter, count_tokens, read_pieces
from passcast.llm.toxicity import best_threshold, score_toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="ad">Buy now, buy a lot of it, and buy it from us today</div>
<article><h1>Title &amp; more</h1><p><b>First</b> line<br>goes on<p>Second&nbsp;one</p><script>var t="</p>";</script>
<aside>Not this</aside><p>Last</p><div class="comments"><p>Great read</p></div></article>
<!-- <p>hidden</p> --><footer>Foot</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more\n\nFirst line goes on\n\nSecond one\n\nLast"


def test_pages_without_article_elements_keep_their_dense_part():
    body = "".join(f"<p>{'word ' * 30}{i}</p>" for i in range(4))
    page = f"<body><div class='menu'>Home</div><div>{body}<div class=ad>x</div><p>{'end ' * 25}</p></div><form>f</form></body>"
    text = main_text(page)
    assert text.split("\n\n") == [*((("word " * 30) + str(i)) for i in range(4)), ("end " * 25).strip()]


@pytest.mark.parametrize("opening", ['<div class="content-sidebar-wrap"><main>', '<div class="has-sidebar"><article>', "<form><div>",
                                     '<article style="overflow:hidden">', '<div aria-hidden="false">', '<div class="has-sidebar">'])
def test_wrappers_of_the_article_stay(opening):
    page = f"<body><nav>Home</nav>{opening}<p>{'word ' * 30}</p><div class=share>Share</div><p>End</p>"
    assert main_text(page) == ("word " * 30).strip() + "\n\nEnd"


@pytest.mark.parametrize("attribute", ["hidden", 'style="display: none"', 'aria-hidden="true"'])
def test_hidden_elements_are_left_out(attribute):
    assert main_text(f"<p>Seen by all</p><div {attribute}>Not seen</div><p>Seen</p>") == "Seen by all\n\nSeen"


def test_short_lines_next_to_adverts_stay():
    page = f"<h1>Title</h1><div class=ad>Buy</div><p>{'word ' * 30}</p><div class=newsletter>Join</div><p>The end.</p>"
    assert main_text(page).split("\n\n") == ["Title", ("word " * 30).strip(), "The end."]


WORDS = ("word " * 30).strip()


@pytest.mark.parametrize("page,text", [
    (f"<div class=post><h1>Title</h1><p>{WORDS}<p>{WORDS}<p>Short</div><div><article class=card><h3>Teaser</h3><p>Read on</article></div>",
     ["Title", WORDS, WORDS, "Short"]),
    (f"<header>Site</header><article><header><h1>Title</h1></header><p>{WORDS}</article>", ["Title", WORDS]),
    (f"<main><h2 class='share-price'>Shares</h2><p>{WORDS}</p><div class='share-bar'>Share</div></main>", ["Shares", WORDS]),
    (f"<div>Home</div><div>News</div><div>About</div><h1>Title</h1><p>{WORDS}</p><p>End</p><div>Imprint</div>", ["Title", WORDS, "End"]),
    (f"<p>{WORDS}</p><ul><li>one<li>two<li>three<li>four</ul><p>{WORDS}</p><div class=ad>{WORDS * 5}</div>",
     [WORDS, "one", "two", "three", "four", WORDS]),
    (f"<ul><li><a href=/>{WORDS}</a><li><a href=/>{WORDS}</a></ul><h1>Title</h1><p>{WORDS}</p>", ["Title", WORDS]),
])
def test_article_lies_between_surge_and_dive(page, text):
    assert main_text(page).split("\n\n") == text


@pytest.mark.parametrize("part", ["<a", "<a ", "<a \"", "<div>", "<b><p>x", "<!-- ", "</div ", "<script", "< ", "<div class=ad>"])
def test_time_grows_with_the_page(part):
    started = time.process_time()
    main_text(part * 50_000)
    assert time.process_time() - started < 5


@pytest.mark.parametrize("html", [None, "", "<", "<p", "<!--", "&", "</p></p>", "<script>x", "<a href=\"x>y", "<nav>only</nav>"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(main_text(html), str)


def test_pages_table(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (1, PAGE)], "page_id int, html string")
    assert [len(r["main_text"]) for r in extract_main_text(df).orderBy("page_id").collect()] == [50, 50, 0]
    assert extract_main_text(df.limit(0)).count() == 0


def test_contained_items(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank today"
    noise = " ".join(random.Random(1).choices("alpha beta gamma delta".split(), k=3000))
    items = [(1, item), (2, "two words"), (3, None), (None, item), (4, ""), (5, "never seen anywhere at all in here")]
    docs = [(10, f"{noise} {item.upper()}! {noise}"), (11, item.replace("today", "now")), (12, item.replace("jumps", "hops")),
            (13, "Two words."), (14, f"two words {noise}"), (15, None), (None, item), (10, noise), (16, "")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item string")
    got = {(r["doc_id"], r["item_id"]): round(r["containment"], 3) for r in contained_items(
        df, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert got == {(10, 1): 1.0, (11, 1): round(10 / 11, 3), (13, 2): 1.0, (14, 2): 1.0}
    assert contained_items(df.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


def test_contained_items_equal_a_search_of_all_pairs(spark):
    draw = random.Random(5)
    phrase = lambda n: " ".join(draw.choices("abcdefgh", k=n))
    items = [(i, phrase(draw.choice([1, 2, 3, 4, 5, 6, 9, 30]))) for i in range(60)]
    docs = [(i, " ".join([phrase(draw.randint(0, 20)), *draw.choice(items)[1].split()[draw.randint(0, 1):], phrase(draw.randint(0, 20))]))
            for i in range(80)]
    runs = lambda text, n: {tuple(text.split()[i:i + n]) for i in range(len(text.split()) - n + 1)}
    want = {}
    for item, wanted in items:
        own = runs(wanted, min(5, len(wanted.split())))
        for doc, text in docs:
            share = len(own & runs(text, min(5, len(wanted.split())))) / len(own)
            if share >= 0.8:
                want[doc, item] = round(share, 9)
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} bigint, text string")
    got = contained_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in got} == want and len(got) == len(want) > 80


def test_licence_places(spark):
    docs = [(1, "Released under the MIT License."), (2, "x GNU General Public License, version 3 and mit mit license"),
            (3, "mit der license"), (4, None), (5, ""), (None, "Apache\u00a0License apache--license"),
            (6, "This work is licensed under CC BY-NC 4.0.")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, hits int")
    got = {r["doc_id"]: (r["n_words"], [(p["start"], p["label"]) for p in r["places"] if p["is_name"]],
                         {p["label"] for p in r["places"]}) for r in scan_licenses(df).collect()}
    assert got == {1: (5, [(3, "mit")], {"mit"}), 2: (11, [(2, "gpl"), (9, "mit")], {"gpl", "mit", "gpl-3.0"}), 3: (3, [], set()),
                   4: (0, [], set()), 5: (0, [], set()), None: (3, [(1, "apache")], {"apache"}),
                   6: (10, [], {"cc-by-nc-4.0"})}
    assert scan_licenses(df.limit(0)).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(2)
    texts = [None, "", "a<|endoftext|>b", "a" + " " * 1_000_000 + "b", "Zwölf Boxkämpfer 12345 \n\n\t x" * 300,
             *(" ".join(rng.choices(["one", "zwei", "trois", "cuatro", "5"], k=rng.randint(1, 900))) for _ in range(150))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    pieces = pack_documents(df, folder).collect()
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p["start"], p["length"], bytes(p["ids"]), p["doc_tokens"]) for p in pieces if p["doc_id"] == i)
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p[2] for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p[0] for p in own] == [sum(q[1] for q in own[:k]) for k in range(len(own))]
        assert {p[3] for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())
    assert sum(n == 1024 for n in sequences.values()) > 0.8 * len(sequences)
    assert pack_documents(df.limit(0), folder).count() == 0


@pytest.mark.parametrize("with_bytes", [True, False])
def test_token_counts_equal_the_tokenizer(spark, with_bytes):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if not with_bytes:
        pieces = [p for p in pieces if not p[0].startswith("<0x")]
    reference = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=with_bytes))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rng = random.Random(3)
    texts = ["", " ", "  ", " a", "a ", "Straße  naïve\n\tx", "漢字かな 🙂🙂 ﷽x🙂", "a" * 5000,
             *("".join(rng.choices("abcdeinrst  étü🙂ꙮ.\n", k=rng.randint(1, 200))) for _ in range(200))]
    counter = TokenCounter(pieces)
    assert [counter.count(t) for t in texts] == [len(reference.encode(t).ids) for t in texts]
    df = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert sorted(r["n_tokens"] for r in count_tokens(df, pieces).collect()) == [0, counter.count("a b")]
    assert count_tokens(df.limit(0), pieces).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        text = rng.choices([f"word{k}" for k in range(400)], k=rng.randint(5, 120))
        toxic = i % 4 == 0
        for _ in range(3 * toxic):  # made-up insults with varying endings
            text.insert(rng.randrange(len(text)), rng.choice(["blorkan", "vexuli"]) + rng.choice(["", "os", "ette", "ung"]))
        rows.append((i, " ".join(text), "en" if i % 3 else None, int(toxic)))
    docs = spark.createDataFrame([(i, t, g, "x") for i, t, g, _ in rows] + [(None, None, "en", "x"), (9000, "", "de", "x")],
                                 "doc_id bigint, text string, lang string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    out = score_toxicity(docs, labels, learn_from=lambda i: i % 5 != 0)
    got = {r["doc_id"]: r for r in out.collect()}
    held = [(got[i]["toxicity"] >= 0.5) == y for i, _, _, y in rows if i % 5 == 0]
    assert sum(held) / len(held) > 0.95
    assert 0 <= got[None]["toxicity"] < 0.5 and not got[9000]["is_toxic"]
    assert out.columns == [*docs.columns, "toxicity", "is_toxic"]
    nothing = score_toxicity(docs, labels.where(F.lit(False))).select("toxicity").distinct().collect()
    assert [r[0] for r in nothing] == [0.5]


def test_thresholds_use_all_labels_of_a_rare_language(spark):
    # A made-up insult, which is mostly labelled harmless in the rare language.
    rows = [(i, "blorkan you" if i % 2 else "good day", "en", i % 2) for i in range(400)]
    rows += [(1000 + i, "blorkan you", "xx", int(i % 10 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id int, toxic int")
    got = score_toxicity(docs, labels, per_class=20).groupBy("lang").agg(F.sum(F.col("is_toxic").cast("int")).alias("n")).collect()
    assert {r["lang"]: r["n"] for r in got} == {"en": 200, "xx": 0}


def test_threshold_separates_the_labels():
    import numpy as np
    assert best_threshold(np.array([0.1, 0.2, 0.3, 0.9]), np.array([0, 0, 1, 1]), np.ones(4)) == 0.25
