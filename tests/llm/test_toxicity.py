"""Toxicity on held-out made-up texts, one of whose signs is a pair of terms."""

import random

from sitegauge.llm import toxicity


def made_up(count, seed):
    """Insults are toxic; a rude word is so only beside the mention of a group."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        words = rng.choices([f"word{i}" for i in range(300)], k=rng.randrange(5, 60))
        kind = k % 6
        words += {0: ["Insult!"], 1: ["rude", "(group)"], 2: ["rude"], 3: ["group."]}.get(kind, [])
        rng.shuffle(words)
        rows.append((seed * 100_000 + k, " ".join(words), int(kind < 2), 0.5))
    return rows


def test_held_out_texts_and_pairs(spark):
    schema = "doc_id long, text string, toxic int, score double"
    learnt, fresh = (spark.createDataFrame(made_up(n, seed), schema) for n, seed in ((3000, 1), (600, 2)))
    machine = toxicity.fit(learnt.drop("toxic"), learnt.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(fresh, machine).collect()}
    right = [(scores[r.doc_id] >= toxicity.THRESHOLD) == bool(r.toxic) for r in fresh.collect()]
    assert sum(right) / len(right) > 0.97


def test_pairs_of_terms_that_tell_nothing_alone(spark):
    """Toxic when exactly one of two words occurs: weights of single terms are right half the time."""
    def texts(count, seed):
        rng, rows = random.Random(seed), []
        for k in range(count):
            one, other = rng.random() < 0.5, rng.random() < 0.5
            words = rng.choices([f"word{i}" for i in range(300)], k=30) + ["red"] * one + ["blue"] * other
            rng.shuffle(words)
            rows.append((seed * 100_000 + k, " ".join(words), int(one != other)))
        return spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt, fresh = texts(3000, 3), texts(600, 4)
    machine = toxicity.fit(learnt.drop("toxic"), learnt.select("doc_id", "toxic"))
    truth = {r.doc_id: r.toxic for r in fresh.collect()}

    def share_right(machine):
        return sum((r.score >= 0.5) == truth[r.doc_id] for r in toxicity.score(fresh, machine).collect()) / len(truth)
    assert share_right(machine) > 0.95
    machine.factors[:] = 0
    assert share_right(machine) < 0.8


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "x"), (4, "y " * 60_000)], schema)
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    none = toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()
    assert [r.score for r in none] == [0.0] * 6
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels)).count() == 0
