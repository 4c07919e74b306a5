"""Toxicity of texts by a factorization machine over hashed terms.

A text is the set of its lower-cased words without punctuation, hashed to 2^20
numbers.  Each term has
a weight, and a vector whose inner product with another term's vector is the weight
of both occurring together, so that an insult can count for more beside the mention
of a group than alone.

The model is fitted in one task, on at most ``SAMPLE`` labelled documents chosen by
a hash of their id.  It holds the terms whose frequency differs significantly
between toxic and other documents, and those that tell nothing alone but do so in a
pair: a first model of the former is fitted, and pairs that explain what it gets wrong
bring in their terms.  Pairs are sought among the ``PAIRED`` most frequent terms, as
rarer ones seldom meet.  Every document is scored on its whole text.

Null and empty texts have no term and score what the model's constant gives.  With
no labelled document all scores are 0.  Repeated rows are scored as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.words import MARKS, WordHasher, slices

SAMPLE, PAIRED, FACTORS = 20_000, 2_048, 8
BUCKETS = 1 << 20
THRESHOLD = 0.7
#: chi-squared value from which a term's frequency differs significantly, as thousands are tested
SIGNIFICANT = 25
#: the same for a pair, as millions are tested
SIGNIFICANT_PAIR = 45
EPOCHS, BATCH, RATE, DECAY = 30, 256, 0.3, 1e-4


def document_terms(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of all texts, one text after the other, and the text of each."""
    words, rows = hasher.words(texts)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    both = np.unique(text * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64))
    return both % BUCKETS, both // BUCKETS


class Machine:
    """Weights of the chosen terms and of their pairs."""

    def __init__(self, terms: np.ndarray, bias: float) -> None:
        self.terms, self.bias = terms, bias
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(7).normal(0, 0.01, (len(terms), FACTORS))

    def known(self, terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the terms that the model has, by their place in it."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        has = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return at[has], texts[has]

    def margins(self, at: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``count`` texts, and their sums of factors."""
        linear = np.bincount(texts, self.weights[at], count)
        sums, squares = np.zeros((count, FACTORS)), np.zeros(count)
        factors = self.factors[at]
        np.add.at(sums, texts, factors)
        np.add.at(squares, texts, (factors**2).sum(axis=1))
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums

    def fit(self, at: np.ndarray, texts: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the logistic loss by adaptive gradient steps over small batches.

        Toxic documents are rarer and count for more, so that both kinds weigh the same.
        """
        share = max(labels.mean(), 1 / len(labels))
        balance = np.where(labels == 1, max(1.0, (1 - share) / share), 1.0)
        random = np.random.default_rng(7)
        starts = np.searchsorted(texts, np.arange(len(labels) + 1))
        past_bias, past_weights, past_factors = 1e-6, np.full(len(self.terms), 1e-6), np.full(self.factors.shape, 1e-6)
        for _ in range(EPOCHS):
            order = random.permutation(len(labels))
            for first in range(0, len(order), BATCH):
                rows = order[first:first + BATCH]
                sizes = starts[rows + 1] - starts[rows]
                own = np.repeat(np.arange(len(rows)), sizes)
                index = at[np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                margin, sums = self.margins(index, own, len(rows))
                wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) * balance[rows] / len(rows)
                past_bias += wrong.sum()**2
                self.bias -= RATE * wrong.sum() / np.sqrt(past_bias)
                step = np.bincount(index, wrong[own], len(self.terms)) + DECAY * self.weights / len(rows)
                past_weights += step**2
                self.weights -= RATE * step / np.sqrt(past_weights)
                slope = np.zeros_like(self.factors)
                np.add.at(slope, index, wrong[own, None] * (sums[own] - self.factors[index]))
                past_factors += slope**2
                self.factors -= 0.1 * RATE * slope / np.sqrt(past_factors)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(MARKS)
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            terms, texts = document_terms(hasher, batch.column("text")[start:stop])
            offsets = np.searchsorted(texts, np.arange(stop - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic")[start:stop], pa.ListArray.from_arrays(offsets, terms.astype(np.int32))],
                names=["toxic", "terms"])


def terms_in_pairs(terms: np.ndarray, texts: np.ndarray, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Frequent terms of pairs whose texts are toxic more or less often than their margins let expect.

    What a margin lets expect is the share of toxic texts among those of similar margin.
    """
    order = np.argsort(margins, kind="stable")
    group = np.searchsorted(np.unique(margins[order[::max(len(order) // 20, 1)]]), margins, side="right")
    expected = (np.bincount(group, labels) / np.maximum(np.bincount(group), 1))[group]
    chosen, count = np.unique(terms, return_counts=True)
    frequent = np.sort(chosen[np.argsort(-count, kind="stable")[:PAIRED]])
    at = np.minimum(np.searchsorted(frequent, terms), len(frequent) - 1)
    has = frequent[at] == terms
    at, texts = at[has], texts[has]
    excess, spread = np.zeros((2, len(frequent), len(frequent)), np.float32)
    for first in range(0, len(labels), 4096):
        part = slice(*np.searchsorted(texts, (first, first + 4096)))
        rows = slice(first, first + 4096)
        there = np.zeros((len(labels[rows]), len(frequent)), np.float32)
        there[texts[part] - first, at[part]] = 1
        excess += there.T @ (there * (labels - expected)[rows, None].astype(np.float32))
        spread += there.T @ (there * (expected * (1 - expected))[rows, None].astype(np.float32))
    # at least one text's worth of spread, so that a few surprises are no evidence
    telling = excess**2 >= SIGNIFICANT_PAIR * np.maximum(spread, 1)
    np.fill_diagonal(telling, False)
    return frequent[telling.any(axis=1)]


def _fitted(table: pa.Table) -> pa.Table:
    labels = table.column("toxic").to_numpy().astype(float)
    lists = table.column("terms").combine_chunks()
    terms, texts = lists.flatten().to_numpy(), np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy())
    toxic, n = labels.sum(), len(labels)
    chosen, place, count = np.unique(terms, return_inverse=True, return_counts=True)
    with_toxic = np.bincount(place, labels[texts], len(chosen))
    expected = count * toxic / n
    difference = (with_toxic - expected) ** 2 / np.maximum(expected * (1 - toxic / n), 1e-9)

    def machine_of(known: np.ndarray) -> Machine:
        machine = Machine(known, np.log((toxic + 1) / (n - toxic + 1)))
        machine.fit(*machine.known(terms, texts), labels)
        return machine

    machine = machine_of(chosen[difference >= SIGNIFICANT])
    if len(terms):
        margins = machine.margins(*machine.known(terms, texts), n)[0]
        more = np.union1d(machine.terms, terms_in_pairs(terms, texts, labels, margins))
        machine = machine_of(more) if len(more) > len(machine.terms) else machine
    return pa.table({"term": pa.array([-1, *machine.terms.tolist()], pa.int32()),
                     "weight": np.concatenate([[machine.bias], machine.weights]),
                     "factors": pa.array([[0.0] * FACTORS, *machine.factors.tolist()], pa.list_(pa.float64()))})


def fit(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """A model of ``labels`` (doc_id, toxic), or None if no labelled document is there."""
    chosen = (labels.where("toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = (sample.mapInArrow(_extracted, "toxic int, terms array<int>").groupBy(F.lit(0).alias("all"))
            .applyInArrow(_fitted, "term int, weight double, factors array<double>").orderBy("term").collect())
    if not rows:
        return None
    machine = Machine(np.array([r.term for r in rows[1:]], np.int64), rows[0].weight)
    machine.weights = np.array([r.weight for r in rows[1:]])
    machine.factors = np.array([r.factors for r in rows[1:]]).reshape(-1, FACTORS)
    return machine


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(MARKS)
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                at = machine.known(*document_terms(hasher, batch.column("text")[start:stop]))
                margin = np.clip(machine.margins(*at, stop - start)[0], -500, 500)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array(1 / (1 + np.exp(-margin)))], names=["doc_id", "score"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    if machine is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, from which no label is learnt."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels outside the held-out third."""
    docs, labels = tables.read(spark, root, "documents"), tables.read(spark, root, "labels")
    scored = score(docs, fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
