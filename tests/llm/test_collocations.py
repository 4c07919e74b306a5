"""Collocations against counts made in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from sitegauge.llm import collocations

SCHEMA = "doc_id long, lang string, text string"


def by_hand(rows, least, longest, top):
    f, n = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", small):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= f[(p[0], *p[i:j])]}
    found = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in inside:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, best in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)}


def texts(seed):
    rng = random.Random(seed)
    words = ["of", "the", "The", "new", "york", "NEW", "é", "É", "x-1", " "]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", "\r\n"]
    rows = [(k, rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(40)))) for k in range(60)]
    return rows + [rows[0], (None, "en", "new york, new york"), (1, "en", None), (2, "fr", ""), (3, None, " \t.\n"),
                   (4, "en", "a b c d e f " * 40), (5, "en", "word " * 5000)]


def test_collocations_equal_counts_by_hand(spark):
    rows = texts(5)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("word", F.lit(1)).withColumn("f", F.lit("x"))
    for longest, top in ((5, 2000), (3, 7)):
        got = collocations.collocations(docs, least=4, longest=longest, top=top)
        assert {tuple(r) for r in got.collect()} == by_hand(rows, 4, longest, top)


def test_counts_whose_products_pass_64_bits(spark):
    big = 4_000_000_000
    schema = "lang string, phrase string, f long"
    found = [spark.createDataFrame([("en", "a", big), ("en", "b", big + 1)], schema),
             spark.createDataFrame([("en", "a b", big - 1)], schema)]
    totals = spark.createDataFrame([("en", 10**14)], "lang string, n long")
    [row] = collocations.scored(found, totals).collect()
    assert row.score == 1000 * (big - 1) * 10**14 // (big * (big + 1))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_returns_each_word_once_and_loses_no_count(monkeypatch):
    texts = [" ".join(f"w{i % 40}" for i in range(k, k + 30)) for k in range(50)]
    batches = [pa.RecordBatch.from_pydict({"text": texts[k:k + 5], "lang": ["en"] * 5}) for k in range(0, 50, 5)]
    want = Counter(" ".join(texts).split())
    [whole] = collocations._combined(collocations._each_word)(iter(batches))
    assert dict(zip(whole["word"].to_pylist(), whole["f"].to_pylist())) == want and len(whole) == len(want)
    monkeypatch.setattr(collocations, "MOST_GROUPS", 60)
    found = Counter()
    for part in collocations._combined(collocations._each_word)(iter(batches)):
        assert len(part) <= 100
        found.update(dict(zip(part["word"].to_pylist(), part["f"].to_pylist())))
    assert found == want
