"""The tree, its proofs and its versions against a tree built in plain Python."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sitegauge.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes, proofs):
    """The root over ``nodes``; ``proofs[k]`` gets what stands left and right of node k's ancestors."""
    where = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for k in range(0, len(nodes), 2):
            run = nodes[k:k + 2]
            for side, ids in enumerate(where[k:k + 2]):
                for i in ids:
                    proofs[i].append(("".join(run[:side]), "".join(run[side + 1:])))
            above.append(digest(*run))
            members.append(sum(where[k:k + 2], []))
        nodes, where = above, members
    return nodes[0]


def by_hand(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], []).append(row)
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, proofs = [], {}
    for lang in order:
        langs[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        proofs[lang] = [[] for _ in langs[lang]]
        subroots.append(tree([leaf(row) for row in langs[lang]], proofs[lang]))
    above = [[] for _ in order]
    root = tree(subroots, above)
    for lang, subroot, last in zip(order, subroots, above):
        for row, proof in zip(langs[lang], proofs[lang]):
            node = start = leaf(row)
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                node = leaf((*row[:4], row[4] + 1))
            for left, right in proof + last:
                node = digest(left, node, right)
            yield (row[0], start, subroot, root, digest(*(a + b for a, b in proof + last)), node, node == root)


def rows_of(langs, seed=3):
    rng = random.Random(seed)
    rows = [(k, rng.choice(["", "é😀 text", "x" * 50_000, None, f"text {k}"]), lang, rng.choice(["a", None]),
             rng.choice([None, k, 2**63 - 1])) for lang, count in langs.items() for k in rng.sample(range(10_000), count)]
    return rows + rows[:3] + [(None, "no id", row[2], None, 1) for row in rows[:2]] + [(rows[0][0], "same id", rows[0][2], "b", 9)]


@pytest.mark.parametrize("langs", [{"en": 1}, {"en": 700, None: 5, "de": 1, "é": 33, "": 2, "zh": 16, "fr": 17}])
def test_proofs_and_versions_equal_a_plain_tree(spark, tmp_path, monkeypatch, langs):
    monkeypatch.setattr(merkle_manifest, "BLOCK", 4)  # many blocks on several levels
    rows = rows_of(langs)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("size", F.lit("x")).withColumn("root", F.lit(1))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle_manifest.audited_documents(spark, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, by_hand(rows)))


def test_a_single_document_and_none(spark, tmp_path):
    for name, rows in (("one", [(1, None, None, None, None)]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name / "documents.parquet"))
        got = merkle_manifest.audited_documents(spark, str(tmp_path / name)).collect()
        assert [tuple(r) for r in got] == (list(by_hand(rows)) if rows else [])


def test_a_version_shares_all_but_the_ancestors_of_its_leaf(spark):
    docs = spark.createDataFrame([(k, str(k), "en", "a", 1) for k in range(3000)], SCHEMA)
    new = F.when(F.col("doc_id") == 2500, merkle_manifest.leaf(text=F.lit("new")))
    found = {r.doc_id: r for r in merkle_manifest.manifest(docs, new).collect()}
    assert [k for k, r in found.items() if r.copies is not None] == [2500]
    assert len(found[2500].copies) == len(found[2500].way) == 12
    fresh = docs.withColumn("text", F.when(F.col("doc_id") == 2500, "new").otherwise(F.col("text")))
    again = merkle_manifest.manifest(fresh, F.lit(None).cast("string")).first()
    assert found[2500].copies[-1] == again.root != found[0].root
