"""Secret spans against regular expressions in Python.  All credentials here are made up for the test."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from sitegauge.llm import secret_scans

ASSIGNED = re.compile(secret_scans.NAMED.replace("(?i)", ""), re.IGNORECASE | re.ASCII)

rng = random.Random(4)
KEYS = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(20)]
TEXTS = [
    None, "", "nothing here",
    "token = secret=abcdef and PASSWORD: 'short' password='longer-one' é",
    "token = token: abcdefgh", "api_key" + " " * 5000 + "= 0123456789",
    "ü😀 AKIA" + "Z9" * 8 + " AKIAAKIAAKIA AKIA" + "A" * 40, "ab" * 12 + "g" + "ab" * 11 + " " + "0f" * 40,
    "secret:" + "a" * 30_000, "password:123456," * 300,
]


def known(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_known_spans_and_their_digest(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secret_scans.secrets_in_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        spans = known(text or "")
        listed = ",".join(f"{secret_scans.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == listed.split(",") * bool(listed)


def test_random_strings_are_told_from_names(spark):
    plain = ["getElementByIdFromDocumentRoot", "the-quick-brown-fox-jumps-over", "abcdefghijklmnopqrstuvwxyz0123456789",
             "internationalizationofeverything", "a/path/to/some/file/in/a/folder", "-" * 300, "20240101120000123456"]
    docs = spark.createDataFrame([(k, f"see {t} there") for k, t in enumerate(KEYS + plain)], "doc_id long, text string")
    found = {r.doc_id: r.random_spans for r in secret_scans.scan(docs).collect()}
    assert [len(found[k]) for k in range(len(KEYS))] == [1] * len(KEYS)
    assert all((s.start, s.end) == (4, 44) for k in range(len(KEYS)) for s in found[k])
    assert not any(found[k] for k in range(len(KEYS), len(found)))


def test_random_strings_of_every_encoding_are_found(spark):
    # keys and numbers are made up for the test
    made = random.Random(9)
    least = {(string.ascii_lowercase, 32): 0.85, (string.ascii_uppercase, 32): 0.85, (string.ascii_lowercase, 64): 0.98,
             (string.ascii_uppercase + "234567", 20): 0.85, (string.ascii_uppercase + "234567", 32): 0.95,
             (string.ascii_lowercase + string.digits, 32): 0.95, (string.digits, 22): 0.5}
    rows = [(k, "".join(made.choices(symbols, k=size))) for k, (symbols, size) in enumerate(least) for _ in range(200)]
    plain = ["donaudampfschifffahrtsgesellschaft", "RECHTSSCHUTZVERSICHERUNGSGESELLSCHAFTEN",
             "gattacagattgcatgcaacgtgtcatgcgta", "anticonstitutionnellementparlant", "20240117153827482913",
             "00000012000000340000", "version2release3candidate2024"]
    docs = spark.createDataFrame(rows + [(-1, text) for text in plain], "doc_id long, text string")
    found = secret_scans.scan(docs).groupBy("doc_id").agg(F.avg(F.size("random_spans")).alias("share")).collect()
    share = {r.doc_id: r.share for r in found}
    assert share[-1] == 0
    assert all(share[k] >= x for k, x in enumerate(least.values())), share


def test_redaction_keeps_the_rest(spark):
    rows = [(1, f"a {KEYS[0]} b token=abcdefgh, c", 7), (2, "clean", 5), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = secret_scans.redact(docs.withColumn("known_spans", F.lit("x")))
    assert got.columns == ["doc_id", "text", "n_chars", "known_spans"]
    text = "a [secret] b [secret], c"
    assert sorted(map(tuple, got.collect())) == [(1, text, len(text), "x"), (2, "clean", 5, "x"), (3, None, None, "x")]
    assert secret_scans.redact(docs.limit(0)).count() == 0
