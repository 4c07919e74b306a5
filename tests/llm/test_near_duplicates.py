"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from sitegauge.llm.near_duplicates import near_duplicates, parities, word_shingles
from sitegauge.llm.words import WordHasher, shingles


def brute_force(rows, size, percent):
    sets = {d: word_shingles(t or "", size) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {d: (len(sets[d]), find(d)) for d in sets}


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows, k = [], 0
    for base in range(25):
        text = [rng.choice(words) for _ in range(rng.choice((3, 12, 60, 200)))]
        for copy in range(rng.choice((1, 2, 6))):
            changed = list(text)
            for _ in range(len(text) * copy // 40):
                changed[rng.randrange(len(text))] = "other"
            rows.append((k, " ".join(changed)))
            k += 1
    odd = [None, "", " \n\t", "One", "one", "ONE two", "one  two", "é É", "é É", "x" * 50_000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, "set", 1) for d, t in rows],
                                 "doc_id long, text string, set_id string, band int")
    for size, percent in ((2, 80), (5, 80)):
        got = near_duplicates(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (3, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema), 2)
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_duplicates(spark.createDataFrame([], schema), 2).count() == 0


def test_word_hashes_follow_the_words():
    texts = ["Ab ab", None, "ab", " x\x0bAB\n", "", "y"]
    words, rows = WordHasher().words(pa.array(texts))
    by_row = [words[a:b].tolist() for a, b in zip(rows[:-1], rows[1:])]
    ab = by_row[0][0]
    assert by_row == [[ab, ab], [], [ab], [by_row[3][0], ab], [], [by_row[5][0]]]
    assert len({ab, by_row[3][0], by_row[5][0]}) == 3
    assert len(np.unique(shingles(np.arange(5, dtype=np.uint64), 2))) == 4


def test_differing_parities_never_exceed_the_differing_shingles():
    rng = np.random.default_rng(3)
    for size in (5, 150, 3000):
        one = rng.integers(0, 2**64, size, dtype=np.uint64)
        for changed in (0, 1, size // 8, size):
            two = np.concatenate([one[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)])
            bits = np.unpackbits((parities(one) ^ parities(two)).view(np.uint8)).sum()
            assert bits <= 2 * changed
            assert bits > 0 or not changed
