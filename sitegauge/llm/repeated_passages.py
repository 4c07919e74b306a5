"""Passages that occur in several documents, by hashing runs of sentences and lines.

A unit ends at a full stop, exclamation or question mark, or at a line's end.  It
is compared in lower case with single spaces.  Shorter units than twenty words are common
phrases, standard notices or chance, so they are joined with their neighbours: from each
unit on, and back from each unit, the shortest run of units with twenty words is hashed.
These runs cover every sequence of whole units with twenty words or more that two places
have in common, to its first and last unit.

Digests are grouped over all documents; the occurrence in the document with the
smallest id stays, the first one within it, and all others are removed, save those
that overlap the one that stays.  Offsets are code points of the original text.

Null and empty texts have no units.  Rows that repeat an id count as one document.
Rows without an id are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.words import slices

UNIT = re.compile(r"[^\n.!?]+[.!?]*")
LEAST_WORDS = 20
UNITS = "doc_id long, h0 long, h1 long, start int, stop int, again boolean"


def runs(text: str, least_words: int) -> Iterator[tuple[int, int, str]]:
    """Start, end and normal form of the runs of units to compare, in the order of the text."""
    units, first, waiting = [], 0, 0  # units[first:] have too few words so far: ``waiting``
    for match in UNIT.finditer(text):
        words = match[0].lower().split()
        if not words:
            continue
        units.append((match.start(), " ".join(words), len(words)))
        waiting += len(words)
        begun = first
        while waiting >= least_words:
            yield units[first][0], match.end(), " ".join(unit[1] for unit in units[first:])
            waiting -= units[first][2]
            first += 1
        if first == begun and first:  # no run from a unit on ends here: the shortest one back from here
            yield units[first - 1][0], match.end(), " ".join(unit[1] for unit in units[first - 1:])


def _units(least_words: int):
    def run(batches):
        for batch in batches:
            for first, last in slices(batch.column("text")):
                rows, digests = [], []
                for doc_id, text in zip(batch.column("doc_id")[first:last].to_pylist(),
                                        batch.column("text")[first:last].to_pylist()):
                    ends = {}
                    for start, stop, words in runs(text or "", least_words):
                        digest = hashlib.blake2b(words.encode(), digest_size=16).digest()
                        rows.append((doc_id, start, stop, start >= ends.setdefault(digest, stop)))
                        digests.append(digest)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                doc_ids, starts, stops, again = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()),
                     pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(again, pa.bool_())],
                    names=["doc_id", "h0", "h1", "start", "stop", "again"])
    return run


def _joined(spans: Column) -> Column:
    """Disjoint spans for ``spans``, whose starts and stops both ascend: overlapping ones with one first document merge."""
    def parts(spans: Column) -> Column:
        def stop_before(k: Column) -> Column:
            return F.when(k > 0, spans[F.greatest(k - 1, F.lit(0))]["stop"]).otherwise(0)

        def begins(span: Column, k: Column) -> Column:
            return (k == 0) | (span["start"] >= stop_before(k)) | (
                span["first_doc_id"] != spans[F.greatest(k - 1, F.lit(0))]["first_doc_id"])

        heads = F.filter(F.transform(spans, lambda span, k: F.when(begins(span, k), k)), lambda k: k.isNotNull())
        ends = F.concat(F.slice(heads, F.lit(2), F.size(heads)), F.array(F.size(spans)))
        return F.transform(F.arrays_zip(heads.alias("head"), ends.alias("end")), lambda x: F.struct(
            F.greatest(spans[x["head"]]["start"], stop_before(x["head"])).alias("start"),
            spans[x["end"] - 1]["stop"].alias("stop"), spans[x["head"]]["first_doc_id"].alias("first_doc_id")))
    return F.filter(F.transform(F.array(spans), parts)[0], lambda span: span["start"] < span["stop"])


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """What to remove from each document that repeats a passage.

    Returns ``doc_id`` and ``removed``, an array of disjoint (start, stop, first_doc_id)
    in the order of the text; ``first_doc_id`` is the first document that has the passage.
    Documents without a repeated passage are absent.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    units = docs.mapInArrow(_units(least_words), UNITS)
    repeated = (units.groupBy("h0", "h1").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    removed = units.join(repeated, ["h0", "h1"]).where("again OR doc_id != first_doc_id")
    return removed.groupBy("doc_id").agg(
        _joined(F.array_sort(F.collect_set(F.struct("start", "stop", "first_doc_id")))).alias("removed"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; ``removed`` tells what went, null if nothing did."""
    text, start = F.col("text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def skip(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(span["stop"].alias("at"), F.concat(done["out"], between).alias("out"))

    rest = F.aggregate("removed", start, skip, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    found = docs.drop("removed").join(repeated_passages(docs, least_words), "doc_id", "left")
    return found.withColumn("text", F.when(F.col("removed").isNotNull(), rest).otherwise(text))


def passages_repeated_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return repeated_passages(tables.read(spark, root, "documents"))
