"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  Documents with equal
sets form one class at once, so a text copied a million times costs one
signature from then on.  Each class keeps the smallest value of 128 hash
functions: groups of five full minima are its band keys, which find candidates;
the lowest two bits of each minimum, packed in four longs, are its signature,
from which bit counts estimate a pair's similarity, corrected for minima that
agree by chance.  Only candidates well below the threshold are dropped by the
estimate (five standard errors).  A second row of bits, each telling whether an odd
number of shingles fell on it, drops most of those just below the threshold and
never a link: two such rows differ in at most as many bits as the sets differ in
shingles.  It tells little about texts of several thousand words.  Every remaining
candidate is confirmed on the full word sets.

Members of a band are first compared with one of them, the band's leader: the
class that meets most others in all bands, which for edited copies of one text is
the version closest to them all.
Components found so far then show which bands still hold unconnected classes,
and only those are searched for further pairs.  A pair can escape only when its
classes share none of the 25 bands: 5 in 100,000 at similarity 0.8, fewer above.

Empty or null texts have an empty set and link with nothing.  Repeated rows
belong to one class.  Rows without an id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.components import components
from sitegauge.llm.words import WordHasher, mix, shingles, slices

MINIMA, BAND_ROWS, BANDS = 128, 5, 25
LOW_BITS = 2
#: bits that tell where an odd number of shingles fell, in 64-bit words
PARITY_WORDS = 16
#: standard errors by which an estimate may fall short of the threshold
SLACK = 5

_random = np.random.default_rng(11)
_FLIP = _random.integers(0, 2**64, MINIMA, dtype=np.uint64)
_SPREAD = _random.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOW = [f"s{k}" for k in range(MINIMA * LOW_BITS // 64)]
PARITY = [f"p{k}" for k in range(PARITY_WORDS)]
SIGNATURES = ("doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>, "
              + ", ".join(f"{c} long" for c in LOW + PARITY))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    lowest = np.full(MINIMA, 2**64 - 1, np.uint64)
    for k in range(0, len(hashes), 1024):
        block = (hashes[k:k + 1024, None] ^ _FLIP) * _SPREAD
        np.minimum(lowest, block.min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of its minima and its number."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lowest[k:BANDS * BAND_ROWS:BAND_ROWS])
    return keys


def packed(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima in 64-bit words."""
    per = 64 // LOW_BITS
    low = (lowest & np.uint64(2**LOW_BITS - 1)).reshape(-1, per)
    return (low << (np.arange(per, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(axis=1, dtype=np.uint64)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Which bits an odd number of the hashes fall on, in 64-bit words."""
    falls = np.bincount((hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((falls & 1).astype(bool)).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for start, stop in slices(whole.column("text")):
                batch = whole.slice(start, stop - start)
                words, rows = hasher.words(batch.column("text"))
                counts, ids, keys, bits = [], [], [], []
                for a, b in zip(rows[:-1], rows[1:]):
                    found = np.unique(shingles(words[a:b], size))
                    counts.append(len(found))
                    lowest = minima(found) if len(found) else None
                    ids.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    keys.append(None if lowest is None else band_keys(lowest).view(np.int64))
                    low = np.zeros(len(LOW), np.int64) if lowest is None else packed(lowest).view(np.int64)
                    bits.append(np.concatenate([low, parities(found)]))
                signs = np.array(bits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     *(pa.array(np.ascontiguousarray(column)) for column in signs.T)],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "bands", *LOW, *PARITY])
    return run


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity of two signatures, corrected for bits that agree by chance."""
    ones = F.lit(0x5555555555555555)

    def differing(name: str) -> Column:
        odd = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        return F.bit_count(odd.bitwiseOR(F.shiftrightunsigned(odd, 1)).bitwiseAND(ones))

    same = F.lit(1.0) - reduce(Column.__add__, map(differing, LOW)) / F.lit(float(MINIMA))
    chance = 2.0**-LOW_BITS
    return (same - F.lit(chance)) / F.lit(1 - chance)


def lowest_estimate(percent: int) -> float:
    """Estimates of pairs at the threshold stay above this."""
    chance = 2.0**-LOW_BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - SLACK * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def may_link(left: str, right: str, percent: int) -> Column:
    """False only for pairs whose sets surely differ in too many shingles for a link.

    Sets with a + b shingles, d of them in one set only, have similarity
    (a + b - d) / (a + b + d).
    """
    apart = reduce(Column.__add__, (
        F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in PARITY))
    total = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return apart * F.lit(100 + percent) <= total * F.lit(100 - percent)


def word_shingles(text: str, size: int) -> frozenset[tuple[bytes, ...]]:
    """The set that documents are compared by."""
    words = text.encode().lower().split()
    size = min(size, len(words))
    return frozenset(zip(*(words[k:] for k in range(size)))) if words else frozenset()


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(8)(word_shingles)  # a leader's pairs often follow each other
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                one, two = sets(x.as_py(), size), sets(y.as_py(), size)
                both = len(one & two)
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Documents are linked when 100 * intersection >= ``percent`` * union of their
    sets of ``size``-word shingles.  Returns ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (smallest doc_id reachable by links, itself
    included) and ``kept`` (whether that is the document itself), one row for
    each row of ``docs`` that has a doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    signed = tables.cut(keyed.mapInArrow(_signatures(size), SIGNATURES))
    classes = tables.cut(
        signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            *(F.first(c).alias(c) for c in ("n_shingles", "bands", *LOW, *PARITY))))

    members = classes.select(F.explode("bands").alias("band"), F.col("set_id").alias("a"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = tables.cut(members.join(sizes, "band"))
    central = shared.groupBy("a").agg(F.sum("n").alias("met"))
    shared = shared.select("band", "a").join(central, "a")
    leaders = shared.groupBy("band").agg(F.max(F.struct("met", "a")).alias("leader"))
    shared = tables.cut(shared.join(leaders, "band").select("band", "a", F.col("leader.a").alias("b")))
    texts = (classes.join(central.select(F.col("a").alias("set_id")), "set_id", "left_semi")
             .select("set_id", "first.*").join(keyed, ["doc_id", "text_key"])
             .dropDuplicates(["set_id"]).select("set_id", "text"))
    texts = tables.cut(texts)
    marks = classes.select("set_id", F.struct("n_shingles", *LOW, *PARITY).alias("marks"))
    left, right = (marks.toDF(c, f"marks_{c}") for c in "ab")
    alike = ((estimated_similarity("marks_a", "marks_b") >= lowest_estimate(percent))
             & may_link("marks_a", "marks_b", percent))

    def confirm(pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs that are links, by the words of both texts."""
        pairs = tables.cut(pairs.select("a", "b"))
        return tables.cut(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                          .mapInArrow(_confirmed(size, percent), "a binary, b binary"))

    links = confirm(shared.where("a != b").select("a", "b").distinct()
                    .join(left, "a").join(right, "b").where(alike))
    groups = components(links)

    # bands whose members are not all connected yet: the rest of their pairs
    def grouped(df: DataFrame, key: str) -> DataFrame:
        found = groups.toDF(key, f"group_{key}")
        return df.join(found, key, "left").withColumn(f"group_{key}", F.coalesce(f"group_{key}", key))

    placed = grouped(grouped(shared, "a"), "b")
    apart = tables.cut(placed.where("group_a != group_b").select("band", "a", "group_a").join(left, "a"))
    others = (placed.join(apart.select("band").distinct(), "band", "left_semi")
              .select("band", F.col("a").alias("b"), F.col("group_a").alias("group_b")).join(right, "b"))
    more = apart.join(others, (apart.band == others.band) & (F.col("group_a") != F.col("group_b")) & alike)
    more = confirm(more.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not more.isEmpty():
        groups = components(links.union(more))

    classed = classes.select("set_id", F.col("first.doc_id").alias("lowest")).join(
        groups.toDF("set_id", "component"), "set_id", "left")
    named = classed.groupBy("component").agg(F.min("lowest").alias("component_id")).where("component IS NOT NULL")
    classed = classed.join(named, "component", "left").select(
        "set_id", F.coalesce("component_id", "lowest").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(classed, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles at 80 percent."""
    return near_duplicates(tables.read(spark, root, "documents"), size=2, percent=80)
