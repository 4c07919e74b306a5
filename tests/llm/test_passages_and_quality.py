"""Repeated passages against a plain search, and the quality model on made-up text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sitegauge.llm import repeated_passages

SCHEMA = "doc_id long, text string, lang string, removed int"


def sentence(rng, words=10):
    return " ".join(rng.choices([f"w{i}" for i in range(500)], k=words)).capitalize() + "."


def test_repeated_passages_keep_the_first_occurrence(spark):
    rng = random.Random(3)
    shared, own = [sentence(rng) for _ in range(3)], [sentence(rng) for _ in range(9)]
    texts = {1: f"{own[0]} {shared[0]}\n{own[1]}", 2: f"{own[2]}\n{shared[0].upper()}  {shared[1]} {own[3]}",
             3: f"é😀 {own[4]} {shared[1]} {shared[1]}\n\n{shared[2]}", 4: shared[2] + " Too short. Too short.",
             5: None, 6: "", 7: own[5], 8: "Too short.", 9: own[6] + own[6]}
    docs = spark.createDataFrame([(d, t, "en", 1) for d, t in texts.items()], SCHEMA)
    got = {r.doc_id: [tuple(x) for x in r.removed] for r in repeated_passages.repeated_passages(docs, 8).collect()}
    cut = {d: [(texts[d][a:b].strip().lower(), first) for a, b, first in spans] for d, spans in got.items()}
    s = [x.lower() for x in shared]
    assert cut == {2: [(s[0], 1)], 3: [(s[1], 2), (s[1], 2)], 4: [(s[2], 3)], 9: [(own[6].lower(), 9)]}
    clean = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, 8).collect()}
    assert clean[1] == texts[1] and clean[5] is None and clean[4] == " Too short. Too short."
    assert clean[3] == f"é😀 {own[4]}\n\n{shared[2]}"


def test_short_sentences_are_removed_as_part_of_a_passage(spark):
    shared = "Stop here. Look both ways. Then go. Mind the step!\nIt is steep and it is wet when it rains. Hold on. Bye."
    short = "One two. Three four. Five six. Seven eight. Nine."
    texts = {1: f"A first text begins. {shared} It ends so.", 2: f"Another one. {shared} With other words.",
             3: short, 4: f"Before. {short} After.", 5: "Stop here. Bye.", 6: "WORD!! " * 40}
    docs = spark.createDataFrame([(d, t, "en", 1) for d, t in texts.items()], SCHEMA)
    got = {r.doc_id: [tuple(x) for x in r.removed] for r in repeated_passages.repeated_passages(docs, 8).collect()}
    cut = {d: [(texts[d][a:b].strip(), first) for a, b, first in spans] for d, spans in got.items()}
    assert cut == {2: [(shared, 1)], 4: [(short, 3)], 6: [(("WORD!! " * 32).strip(), 6)]}
    clean = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, 8).collect()}
    assert clean[2] == "Another one. With other words." and clean[4] == "Before. After." and clean[5] == texts[5]


def test_common_notices_stay_and_shared_passages_go(spark):
    notice = "This text may be copied and changed by anyone who names its authors."
    passage = " ".join(sentence(random.Random(k), 11) for k in range(5))
    texts = {1: f"One.\n{notice}\n{passage}", 2: f"Two.\n{notice}\nOther words follow.", 3: f"Three. {passage} End."}
    docs = spark.createDataFrame([(d, t, "en", 1) for d, t in texts.items()], SCHEMA)
    clean = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert clean == {1: texts[1], 2: texts[2], 3: "Three. End."}


def test_every_common_sequence_of_sentences_goes_and_one_copy_of_each_stays(spark):
    rng = random.Random(8)
    pool = [sentence(rng, rng.choice([1, 2, 3, 5, 9])) for _ in range(60)]
    texts = {d: [rng.randrange(60) for _ in range(6)] for d in range(40)}
    for d in range(20, 40):
        at = rng.randrange(3)
        texts[d][at:at + 4] = texts[d - 20][1:5]
    whole = {d: " ".join(pool[k] for k in units) for d, units in texts.items()}
    docs = spark.createDataFrame([(d, t, "en", 1) for d, t in whole.items()], SCHEMA)
    got = {r.doc_id: r.removed for r in repeated_passages.repeated_passages(docs, 8).collect()}
    for d, units in texts.items():
        begins = [sum(len(pool[k]) + 1 for k in units[:i]) for i in range(len(units))]
        expected = set()
        for i in range(len(units)):
            for j in range(i + 1, len(units) + 1):
                words = sum(len(pool[k].split()) for k in units[i:j])
                earlier = [texts[e][k:k + j - i] for e in range(d) for k in range(6)]
                earlier += [units[k:k + j - i] for k in range(2 * i - j + 1)]
                if words >= 8 and units[i:j] in earlier:
                    expected |= set(range(i, j))
        spans = got.get(d, [])
        assert {i for i, at in enumerate(begins) if any(s.start <= at < s.stop for s in spans)} == expected
        assert all(a.stop <= b.start for a, b in zip(spans, spans[1:]))
    left = " ".join(r.text for r in repeated_passages.without_repeats(docs, 8).collect())
    assert all(pool[k] in left for units in texts.values() for k in units)


def test_repeated_rows_and_empty_table(spark):
    text = sentence(random.Random(1))
    docs = spark.createDataFrame([(1, text, "en", 1), (1, text, "en", 1), (None, text, "en", 1)], SCHEMA)
    assert repeated_passages.repeated_passages(docs, 8).count() == 0
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0
