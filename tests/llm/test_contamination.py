"""Windows of items in texts against a search in plain Python."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sitegauge.llm import contamination

DOCS, ITEMS = "doc_id long, text string, n_chars int", "item_id long, text string"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    for doc_id, text, *_ in docs:
        mine, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            known = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(mine) - size + 1):
                if tuple(mine[k:k + size]) in known:
                    hit.update(range(k, k + size))
                    found.add(str(item_id))
        listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc_id, len(mine), len(hit), len(found), listed, bool(hit)


def made(seed, vocabulary=5):
    """Items and texts of few different words, so that runs overlap in every way."""
    rng = random.Random(seed)
    names = ["a", "B", "b", "é", "7", "É", "😀"][:vocabulary]

    def text(size):
        return "".join(rng.choice(names) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(size))

    items = [(k, text(rng.choice([0, 1, 2, 4, 9, 10, 11, 25]))) for k in range(1, 14)]
    items += [(3, "c d e"), (20, None), (21, "..."), (22, items[5][1])]
    docs = [(k, text(rng.choice([0, 3, 12, 60]))) for k in range(40)]
    docs += [(50, None), (50, ""), (None, items[7][1].upper()), (51, "x y " * 20_000 + "c-D e"), (52, "c d"), (52, "e c d")]
    return [(k, t, len(t or "")) for k, t in docs], items


def test_hits_equal_a_search_by_hand(spark, tmp_path):
    for seed, vocabulary in ((1, 3), (2, 7)):
        docs, items = made(seed, vocabulary)
        if vocabulary == 7:  # no single words, which would hit everywhere
            items = [(k, t) for k, t in items if len(words(t)) > 3]
        folder = tmp_path / str(seed)
        frame = spark.createDataFrame(docs, DOCS).withColumn("spans", F.lit(1)).withColumn("row", F.lit("x"))
        frame.repartition(3).write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame(items, ITEMS).write.parquet(str(folder / "benchmark.parquet"))
        got = contamination.contaminated_documents(spark, str(folder)).collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, by_hand(docs, items)))


def test_items_in_several_blocks(spark):
    docs, items = made(3, 7)
    items += [(30, " ".join(random.Random(1).choices("abcdefgh", k=300)))]
    docs += [(60, items[-1][1][51:251], 200), (61, items[-1][1], 600)]
    args = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = contamination.overlaps(*args, block_words=40).select("row.doc_id", "n_words", contamination.n_hit(), "items")
    want = [(r[0], r[1], r[2], r[3]) for r in by_hand(docs, items)]
    assert sorted(map(repr, want)) == sorted(repr((r[0], r[1], r[2], len(r["items"]))) for r in got.collect())


def test_long_spans_and_covered_documents_go(spark):
    item = " ".join(f"w{k}" for k in range(30))
    other = " ".join(f"x{k}" for k in range(60))
    docs = [(1, f"é {other}! {item.upper()}, {other}", 5), (2, f"{item} {item} x", 5), (3, other, 5), (4, None, None),
            (5, f"{other} {' '.join(item.split()[:11])}", 5)]
    frame = spark.createDataFrame(docs, DOCS).withColumn("items", F.lit("x"))
    got = contamination.decontaminated(frame, spark.createDataFrame([(1, item)], ITEMS))
    assert got.columns == frame.columns
    cut = f"é {other}! , {other}"
    assert sorted(map(tuple, got.collect())) == [(1, cut, len(cut), "x"), (3, other, 5, "x"), (4, None, None, "x"),
                                                (5, docs[4][1], 5, "x")]


def test_no_items_and_no_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b", 3)], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert [tuple(r)[1:] for r in contamination.overlaps(docs, items.limit(0)).collect()] == [(2, [], [])]
    assert contamination.overlaps(docs.limit(0), items).count() == 0
