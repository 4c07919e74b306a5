"""Mixing weights, budgets and odd rows."""

import math
from collections import Counter

import pytest

from sitegauge.llm import source_mixing

SCHEMA = "doc_id long, source string, text string, place int"


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_TOKENS", 200)


def made_up(spark):
    sizes = {"web": 4000, "code": 1000, "books": 500, None: 250}
    rows, k = [], 0
    for source, tokens in sizes.items():
        for _ in range(tokens // 5):
            rows.append((k, source, "one two  three\nfour five", 9))
            k += 1
    return spark.createDataFrame(rows, SCHEMA), sizes


def test_repetition_limit_and_budget(spark, small_blocks):
    docs, sizes = made_up(spark)
    counted = source_mixing.counted(docs)
    plan = source_mixing.plan_sources(counted, repeats=3.0)
    passes = {r.planned: r.passes for r in plan.collect()}
    assert min(passes.values()) == pytest.approx(1) and max(passes.values()) == pytest.approx(3, abs=1e-4)
    exponent = 1 - math.log(3) / math.log(4000 / 250)
    weights = {s: (n / 5750) ** exponent for s, n in sizes.items()}
    got = source_mixing.mix(docs, plan).collect()
    read = Counter(r.row.source for r in got)
    for source, weight in weights.items():
        assert read[source] / len(got) == pytest.approx(weight / sum(weights.values()), abs=0.003)
    # a pass reads no document twice, and whole passes read all
    assert max(Counter((r.row.doc_id, r.epoch) for r in got).values()) == 1
    assert len({r.row.doc_id for r in got}) == docs.count()
    assert all(0 <= r.place <= 1 for r in got)
    half = Counter(r.row.source for r in got if r.place < 0.5)
    assert half["web"] / sum(half.values()) == pytest.approx(read["web"] / len(got), abs=0.05)


def test_entropy_target(spark):
    docs, _ = made_up(spark)
    shares = source_mixing.plan_sources(source_mixing.counted(docs), entropy=1.2).collect()
    assert -sum(r.weight * math.log(r.weight) for r in shares) == pytest.approx(1.2, abs=1e-4)


def test_empty_texts_repeated_rows_and_empty_table(spark):
    rows = [(1, "a", None, 1), (2, "a", "", 1), (3, "b", "word", 1), (3, "b", "word", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = source_mixing.plan_sources(source_mixing.counted(docs))
    got = source_mixing.mix(docs, plan).select("row.*").collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 3] and got[0].place == 1
    none = docs.limit(0)
    assert source_mixing.mix(none, source_mixing.plan_sources(source_mixing.counted(none))).count() == 0
