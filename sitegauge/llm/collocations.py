"""Phrases whose words occur together more often than by chance, for each language.

Texts are compared with A-Z in lower case.  Punctuation and line ends cut them into
pieces, and a phrase lies within one piece.  Phrases are found by set-oriented mining:
a relation of occurrences is stored for every length.  It is merge-joined with itself at
adjacent positions, which gives the phrases of one word more; these are counted by group,
and only occurrences of frequent groups take part in the next join.  A phrase can only be
frequent if both its parts are, so nothing is lost.

The relation holds a row for each document, with its occurrences sorted by position, so
neighbours meet without a shuffle; only counts are shuffled, after those of a task are
combined.  The relation of single words is the text itself.  As most words and pairs are
rare, tasks get a map of bits that the frequent groups have set, by hash.  The map has a
fixed size, and what it lets through by chance is dropped by the exact counts.

A phrase is known by the 64-bit keys of the two shorter phrases that overlap in it, a word
by that of its language and letters.

Null and empty texts have no words.  A missing language counts as ``und``.  Rows with
equal ids are documents of their own; the ids are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.words import WordHasher, mix, slices, text_bytes

CUTS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BETWEEN = CUTS | np.isin(np.arange(256), list(b" \t"))
LEAST, LONGEST, TOP = 100, 5, 2000
BITS = 1 << 27  # of the map of frequent words or pairs: 16 MB
PLACES = "at array<int>, left array<long>, right array<long>"
MOST_GROUPS = 1 << 18  # a task holds no more counts than these and those of one part
PART_ROWS = 1000  # of a relation, counted at a time
SHARDS = 64  # a language's phrases are ranked in so many parts first


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their parts."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


class Words(NamedTuple):
    """All words of some texts, one entry each; ``data`` has their letters."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray
    keys: np.ndarray  # hashes of language and word
    pairs: np.ndarray  # words whose next word is in the same piece

    def text(self, at: np.ndarray) -> pa.Array:
        """Some of the words as strings."""
        sizes = self.stops[at] - self.starts[at]
        ends = np.append(0, np.cumsum(sizes))
        letters = self.data[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters))

    def pair_keys(self) -> np.ndarray:
        return joined(self.keys[self.pairs], self.keys[self.pairs + 1])


def _words(batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Parts of batches of ``text`` and ``lang``, with their words."""
    hasher = WordHasher(BETWEEN)
    for batch in batches:
        for begin, end in slices(batch.column("text"), 1 << 20):
            part = batch.slice(begin, end - begin)
            data, heads = text_bytes(part.column("text"))
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            starts = hasher.starts(data, heads)
            spaces = np.flatnonzero(BETWEEN[data])
            stops = np.append(spaces, len(data))[np.searchsorted(spaces, starts)]
            rows = np.searchsorted(heads, starts, side="right") - 1
            stops = np.minimum(stops, heads[rows + 1])
            langs = part.column("lang").dictionary_encode()
            codes = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()]
            codes = np.array(codes, np.uint64)[langs.indices.to_numpy()]
            pieces = np.searchsorted(np.flatnonzero(CUTS[data]), starts)
            pairs = np.flatnonzero((pieces[1:] == pieces[:-1]) & (rows[1:] == rows[:-1]))
            yield part, Words(data, starts, stops, rows, mix(hasher.hashes(data, starts) ^ codes[rows]), pairs)


def _set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of some keys are set."""
    at = keys & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _summed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each ``key``, with the sum of ``f``."""
    table = pa.Table.from_batches(parts)
    if len(parts) == 1 or not len(table):
        return parts[0]
    keys = table["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.add.reduceat(table["f"].to_numpy()[order], heads)
    kept = table.drop_columns("f").take(pa.array(order[heads])).append_column("f", pa.array(counts))
    return kept.combine_chunks().to_batches()[0]


def _combined(count):
    """What ``count`` gives for each part of a task's rows, added up within the task."""
    def run(batches):
        held, size = [], 0
        for part in count(batches):
            held.append(part)
            size += len(part)
            if size > MOST_GROUPS:
                held = [_summed(held)]
                size = len(held[0])
                if size > MOST_GROUPS // 2:
                    yield held.pop()
                    size = 0
        if held:
            yield _summed(held)
    return run


def _each_word(batches):
    """How often each word occurs in a part of the texts: ``lang, word, key, f``."""
    for part, words in _words(batches):
        keys, at, counts = np.unique(words.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(words.rows[at])), words.text(at),
                                          pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "word", "key", "f"])


def _each_pair(frequent):
    """How often each pair of frequent words occurs in a part of the texts: ``key, f``."""
    def run(batches):
        for _, words in _words(batches):
            both = _set(frequent.value, words.keys)
            keys, counts = np.unique(words.pair_keys()[both[words.pairs] & both[words.pairs + 1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "f"])
    return run


def _relation(rows: np.ndarray, count: int, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Occurrences sorted by row and position as one row for each document that has any."""
    ends = np.unique(np.searchsorted(rows, np.arange(count + 1))).astype(np.int32)
    if not len(at):
        ends = np.zeros(1, np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, values) for values in (
        at.astype(np.int32), left.view(np.int64), right.view(np.int64))], names=["at", "left", "right"])


def _frequent_pairs(frequent):
    """The occurrences of frequent pairs in texts: ``at, left, right``."""
    def run(batches):
        for part, words in _words(batches):
            at = words.pairs[_set(frequent.value, words.pair_keys())]
            yield _relation(words.rows[at], len(part), at, words.keys[at], words.keys[at + 1])
    return run


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, position, left and right key of all occurrences of some documents."""
    at, left, right = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("at", "left", "right"))
    sizes = batch.column("at").value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(batch)), sizes), at, left.view(np.uint64), right.view(np.uint64)


def _longer(frequent):
    """The occurrences of phrases of one word more, from neighbouring ones of frequent phrases."""
    def run(batches):
        for batch in batches:
            rows, at, left, right = _flat(batch)
            keys = joined(left, right)
            kept = _set(frequent.value, keys)
            rows, at, keys = rows[kept], at[kept], keys[kept]
            next_to = np.flatnonzero((rows[1:] == rows[:-1]) & (at[1:] == at[:-1] + 1))
            yield _relation(rows[next_to], len(batch), at[next_to], keys[next_to], keys[next_to + 1])
    return run


def _each_group(batches):
    """How often each phrase occurs in a part of a relation: ``key, left, right, f``."""
    for batch in batches:
        for start in range(0, len(batch), PART_ROWS):
            _, _, left, right = _flat(batch.slice(start, PART_ROWS))
            keys, at, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in (keys, left[at], right[at], counts)],
                                             names=["key", "left", "right", "f"])


def bits_of(keys: DataFrame):
    """A map of bits, of fixed size, in which those of all ``key`` are set; for all tasks."""
    place = F.pmod("key", F.lit(BITS)) + 1  # Spark's parts and bits begin at one
    parts = (keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((BITS // 8 // 4096, 4096), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()
    return keys.sparkSession.sparkContext.broadcast(bits)


def phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[list[DataFrame], DataFrame]:
    """For each length, the phrases that occur ``least`` times (``lang, phrase, f``), and ``lang, n``, all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = tables.stored(docs.mapInArrow(_combined(_each_word), "lang string, word string, key long, f long")
                          .groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("f").alias("f")))
    groups = words.where(F.col("f") >= least).withColumnRenamed("word", "phrase")
    found = [groups]
    pairs = docs.mapInArrow(_combined(_each_pair(bits_of(groups))), "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    places = docs.mapInArrow(_frequent_pairs(bits_of(pairs.where(F.col("f") >= least))), PLACES)
    for length in range(2, longest + 1):
        places = tables.stored(places)
        counts = (places.mapInArrow(_combined(_each_group), "key long, left long, right long, f long")
                  .groupBy("key", "left", "right").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
        ends = groups.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("last"))
        groups = tables.stored(
            counts.join(groups.select(F.col("key").alias("left"), "lang", "phrase"), "left").join(ends, "right")
            .select("key", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "f"))
        found.append(groups)
        if length < longest:
            places = places.mapInArrow(_longer(bits_of(groups)), PLACES)
    return [each.select("lang", "phrase", "f") for each in found], words.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(words: Column, start: Column, size: Column) -> Column:
    return F.concat_ws(" ", F.slice(words, start, size))


def scored(found: list[DataFrame], totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of two words or more, by their weakest cut."""
    all_phrases = reduce(DataFrame.union, found)
    longer = reduce(DataFrame.union, found[1:]).select("lang", "phrase", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    cuts = (longer.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .withColumn("left", _part(words, F.lit(1), F.col("k")))
            .withColumn("right", _part(words, F.col("k") + 1, F.size(words))))
    cuts = (cuts.join(all_phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(all_phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}  # products of three counts pass 64 bits
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    return (cuts.withColumn("cut", F.struct(score.alias("score"), "k", "l", "r"))
            .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min("cut").alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def always_inside(found: list[DataFrame]) -> DataFrame:
    """``lang, phrase`` of those that occur only within one longer frequent phrase."""
    longer = reduce(DataFrame.union, found[2:])
    words = F.split("phrase", " ")
    starts = F.sequence(F.lit(1), F.size(words) - F.col("size") + 1)
    parts = (longer.select("*", F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("size"))
             .select("*", F.explode(starts).alias("start"))
             .groupBy("lang", _part(words, F.col("start"), F.col("size")).alias("phrase"))
             .agg(F.max("f").alias("within")))
    shorter = reduce(DataFrame.union, found[1:-1])
    return shorter.join(parts, ["lang", "phrase"]).where("within >= f").select("lang", "phrase")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do at
    the cut where these explain it best, and ``n`` the words of the language.  The score
    is a thousand times ``a * n / (l * r)``, rounded down.  Phrases of two words or more,
    up to ``longest``, take part if they occur ``least`` times, and not only within one
    longer phrase.  ``longest`` is 3 at least.
    """
    found, totals = phrases(docs, least, longest)
    best = scored(found, totals).join(always_inside(found), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shard = F.pmod(F.hash("phrase"), F.lit(SHARDS))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", shard).orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all documents, for each language."""
    return collocations(tables.read(spark, root, "documents"))
