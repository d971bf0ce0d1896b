"""Search for benchmark items inside training documents.

Items are short and documents long, so the two are compared by containment:
the share of an item's word runs that a document holds.  Items are partitioned
by size; each partition has a MinHash sketch just large enough that a document
holding the wanted share of an item must hold one of its sketch values.
Documents that do are verified on the full sets.  Everything runs as Spark
expressions and joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passcast.llm.groups import join_few, saved

WIDTH = 5


def word_runs(text: Column, widths: list[int]) -> Column:
    """Hashes of all runs of so many words, for each width.

    Words are runs of letters and digits, whatever their case.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = lambda w, width: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))).otherwise(F.array().cast("array<bigint>"))
    # The one-element array makes Spark split the text once.
    return F.transform(F.array(words), lambda w: F.concat(*(runs(w, width) for width in widths)))[0]


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", *, width: int = WIDTH,
                    threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold``.

    Returns ``id_col``, ``item_col``, ``containment`` (share of the item's
    distinct runs of ``width`` words found in the document) and ``n_runs``
    (their number), one row per pair.

    No pair at the threshold is missed: an item of n runs lacks at most
    (1 - threshold) * n of them, so its sketch of one value more always meets
    the document.  An item shorter than ``width`` words is one run of its own
    length, and is looked up among the documents' runs of that length.  Null, empty and wordless texts, and
    rows without an id, are in no pair.  Repeated rows count once; an id with
    several texts counts with the best of each.  Other columns play no part.
    """
    text = F.col(item_text_col)
    own = F.coalesce(*(F.when(F.size(word_runs(text, [w])) > 0, w) for w in range(width, 0, -1)))
    sized = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), text.alias("text"), own.alias("width"))
    runs = F.coalesce(*(F.when(F.col("width") == w, word_runs(F.col("text"), [w])) for w in range(1, width + 1)))
    runs = saved(sized.where("width is not null").select("item", "width", F.array_sort(F.array_distinct(runs)).alias("runs")).distinct())
    widths = sorted(r[0] for r in runs.select("width").distinct().collect()) or [width]
    size_class = F.pow(2, F.ceil(F.log2(F.size("runs"))))
    sketch_size = F.least(F.floor((1 - threshold) * size_class + 1e-9).cast("int") + 1, F.size("runs"))
    sketches = saved(runs.select("item", F.explode(F.slice("runs", F.lit(1), sketch_size)).alias("run"))
                     .groupBy("run").agg(F.collect_set("item").alias("items")))

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    met = join_few(slim.select("id", F.explode(word_runs(F.col("text"), widths)).alias("run")), sketches, "run")
    pairs = met.select("id", F.explode("items").alias("item")).distinct()
    asked = saved(pairs.groupBy("id").agg(F.collect_set("item").alias("items")))

    full = join_few(slim, asked, "id").select("id", "items", word_runs(F.col("text"), widths).alias("held"))
    shared = F.size(F.array_intersect("runs", "held"))
    return (join_few(full.select("id", "held", F.explode("items").alias("item")), runs, "item")
            .select("id", "item", (shared / F.size("runs")).alias("containment"), F.size("runs").alias("n_runs"))
            .where(F.col("containment") >= threshold - 1e-9)
            .groupBy("id", "item").agg(F.max("containment").alias("containment"), F.max("n_runs").alias("n_runs"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment", "n_runs"))
