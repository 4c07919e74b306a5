"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its eight nearest reference points (pivots), in
order.  Vectors that lie close together see nearly the same pivots, so a pair is
a candidate when it shares at least three.  An inverted list for each pivot and
label finds such pairs: two descriptions that share three of eight pivots share
one of the first six in any fixed order, so only six lists hold a vector.
Candidates are verified by their cosine in double precision.

The pivots are a bounded sample: the first 4,096 vectors by a hash of their id,
thinned to 128 that are no near-duplicates of each other.  Every vector is
indexed.  A list longer than a block is compared block by block, each pair of
blocks in a task of its own, and a block gives a link count and one edge for each
of its vectors, never the pairs themselves.

Vectors that are null, zero or hold null or non-finite components, and vectors
without a label, link with nothing.  Rows without an id are left out; rows that
repeat an id with the same vector and label count as one vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.components import components
from sitegauge.llm.vectors import matrix, usable

PIVOTS, SAMPLE = 128, 4096
NEAREST, SHARED = 8, 3
BLOCK = 2048


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Unit pivots for each vector length, from a bounded sample, no two of them near-duplicates."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    by_length: dict[int, list[np.ndarray]] = {}
    for (vector,) in sample:
        unit = np.asarray(vector, float)
        unit /= np.linalg.norm(unit)
        chosen = by_length.setdefault(len(unit), [])
        if len(chosen) < PIVOTS and (not chosen or np.max(np.stack(chosen) @ unit) < 0.9):
            chosen.append(unit)
    return {length: np.stack(chosen) for length, chosen in by_length.items()}


def describe(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the nearest pivots of every row, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def _postings(pivots: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                units = matrix(part.column("embedding"))
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                # a length that the sample lacks has one list for all its vectors
                near = describe(units, pivots.get(int(length), np.ones((1, length))))
                lists = np.sort(near, axis=1)[:, :max(1, near.shape[1] - SHARED + 1)]
                rows = np.repeat(np.arange(len(part)), lists.shape[1])
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("vec_id"), taken.column("label"), taken.column("embedding"),
                     pa.array(np.full(len(rows), length, np.int32)),
                     pa.array(lists.ravel().astype(np.int32)),
                     pa.array(near[rows].tolist(), pa.list_(pa.int32()))],
                    names=["vec_id", "label", "embedding", "length", "pivot", "near"])
    return run


def _lowest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that links reach."""
    low = ids.copy()
    while True:
        near = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        near = np.minimum(near, low)
        if (near == low).all():
            return low
        low = near


def _linked(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        units = matrix(table.column("embedding"))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        side = table.column("side").to_numpy()
        pivot = table.column("pivot")[0].as_py()
        near = np.array(table.column("near").to_pylist())
        width = near.max() + 1
        holds = np.zeros((len(ids), width), np.float32)
        np.put_along_axis(holds, near, 1, axis=1)
        posted = np.zeros_like(holds)
        np.put_along_axis(posted, np.sort(near, axis=1)[:, :max(1, near.shape[1] - SHARED + 1)], 1, axis=1)
        # candidates share enough pivots, and this is the first list that has both
        linked = holds @ holds.T >= min(SHARED, near.shape[1])
        linked &= posted[:, :pivot] @ posted[:, :pivot].T == 0
        linked &= units @ units.T >= threshold
        if side.any():
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        counts = linked.sum(axis=1)
        found = counts > 0
        return pa.table({"vec_id": ids[found], "n": counts[found].astype(np.int64),
                         "low": _lowest_linked(linked, ids)[found]})
    return run


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable by links, itself included) and
    ``kept`` (whether that is the vector itself), one row for each vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label").where("vec_id IS NOT NULL").distinct()
    compared = vectors.where(F.col("label").isNotNull() & usable("embedding"))
    postings = tables.cut(compared.mapInArrow(
        _postings(choose_pivots(compared)),
        f"vec_id long, label {dict(vectors.dtypes)['label']}, embedding {dict(vectors.dtypes)['embedding']}, "
        "length int, pivot int, near array<int>"))

    # blocks of a list meet in pairs (x, y), x <= y; side tells them apart when x < y
    key = ["label", "length", "pivot"]
    blocks = postings.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = postings.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "embedding", "near", *key, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
        (F.col("own") > F.col("other")).alias("side"))
    found = tables.cut(dealt.groupBy(*key, "x", "y").applyInArrow(
        _linked(threshold), "vec_id long, n long, low long"))

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.where("vec_id != low"), "vec_id", "low").toDF("vec_id", "component_id")
    return (vectors.select("vec_id").distinct().join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all embeddings that are near-duplicates within their label."""
    return embedding_duplicates(tables.read(spark, root, "embeddings"))
