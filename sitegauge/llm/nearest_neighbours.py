"""Nearest neighbours through randomly rotated one-bit codes.

Vectors are centred, rotated at random and kept as one sign bit for each
dimension, with two correction scalars: the residual's length and how well the
signs agree with it.  Packed bits and scalars estimate the inner product with a
query without bias, and with a known error bound.  The bound decides which
vectors are compared exactly: those whose smallest possible distance is not above
that of the tenth neighbour found so far.

Vectors and queries are dealt into blocks of bounded size, and every block of
vectors meets every block of queries in a task of its own, which returns its ten
nearest for each query.  Only the centre is fitted, on 4,096 vectors chosen by a
hash of their id.

Vectors that are null, zero or hold null or non-finite components take no part,
and only vectors of equal length are compared.  Rows that repeat an id with the
same vector count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.vectors import matrix, usable

SAMPLE = 4096
VECTOR_BLOCK, QUERY_BLOCK = 8192, 512
#: error bounds in standard errors of the estimate
ERRORS = 3.0


class Rotation:
    """A centre and a random rotation for vectors of one length."""

    def __init__(self, centre: np.ndarray) -> None:
        self.centre = centre
        normal = np.random.default_rng(len(centre)).standard_normal((len(centre),) * 2)
        self.turn = np.linalg.qr(normal)[0]

    def residuals(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.turn

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed sign bits, residual lengths, and the cosine of each residual with its signs."""
        turned = self.residuals(vectors)
        size = np.linalg.norm(turned, axis=1)
        agree = np.abs(turned).sum(axis=1) / np.where(size > 0, size, 1) / turned.shape[1] ** 0.5
        return np.packbits(turned > 0, axis=1), size, np.where(size > 0, agree, 1.0)


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    by_length: dict[int, list] = {}
    for (vector,) in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect():
        by_length.setdefault(len(vector), []).append(vector)
    return {length: np.mean(np.array(found, float), axis=0) for length, found in by_length.items()}


def _encoded(centres: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                rotation = Rotation(centres.get(int(length), np.zeros(length)))
                bits, size, agree = rotation.encode(matrix(part.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("embedding"), pa.array(np.full(len(part), length, np.int32)),
                     pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(size), pa.array(agree)],
                    names=["vec_id", "embedding", "length", "bits", "size", "agree"])
    return run


def search_block(rotation: Rotation, bits: np.ndarray, size: np.ndarray, agree: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query its ``k`` nearest of these vectors: exact distances, smaller ids first at ties."""
    width = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1
    turned = rotation.residuals(queries)
    reach = np.linalg.norm(turned, axis=1)
    inner = (turned.astype(np.float32) @ signs.T) / width**0.5 / agree
    error = ERRORS * np.sqrt(np.maximum(1 - agree**2, 0)) / agree / max(width - 1, 1) ** 0.5
    for row, query_id in enumerate(query_ids):
        estimate = size**2 + reach[row] ** 2 - 2 * size * inner[row]
        estimate[ids == query_id] = np.inf
        least = estimate - 2 * size * reach[row] * error - 1e-5 * (size**2 + reach[row] ** 2)

        def exact(rows: np.ndarray) -> np.ndarray:
            return np.sqrt(((vectors[rows] - queries[row]) ** 2).sum(axis=1))

        if len(ids) > 4 * k:
            first = np.argpartition(estimate, 4 * k)[:4 * k]
            first = first[ids[first] != query_id]
            furthest = np.partition(exact(first), k - 1)[k - 1]
            rows = np.flatnonzero(least <= furthest**2)
        else:
            rows = np.flatnonzero(least < np.inf)
        far = exact(rows)
        best = np.lexsort((ids[rows], far))[:k]
        yield query_id, ids[rows][best], far[best]


def _searched(centres: dict[int, np.ndarray], k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            length = vectors.column("length")[0].as_py()
            bits = np.frombuffer(b"".join(vectors.column("bits").to_pylist()), np.uint8).reshape(len(vectors), -1)
            found = list(search_block(
                Rotation(centres.get(length, np.zeros(length))), bits, *(vectors.column(c).to_numpy() for c in
                                                                        ("size", "agree", "vec_id")),
                matrix(vectors.column("embedding")), queries.column("vec_id").to_numpy(),
                matrix(queries.column("embedding")), k))
        none = [np.zeros(0)]
        return pa.table({
            "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
            "vec_id": np.concatenate([i for _, i, _ in found] or none).astype(np.int64),
            "score": np.concatenate([d for _, _, d in found] or none)})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by Euclidean distance.

    ``is_query`` tells which rows of ``vectors`` are queries.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in
    double precision), smaller ids first among equal distances.
    """
    vectors = (vectors.select(F.col("vec_id").cast("long"), "embedding")
               .where(F.col("vec_id").isNotNull() & usable("embedding")).distinct())
    centres = _centres(vectors)
    index = tables.cut(vectors.mapInArrow(
        _encoded(centres), f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, length int, "
        "bits binary, size double, agree double"))
    queries = index.where(is_query).select("vec_id", "embedding", "length")
    deals = {"vector_block": -(-index.count() // VECTOR_BLOCK), "query_block": -(-queries.count() // QUERY_BLOCK)}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        blocks = F.sequence(F.lit(0), F.lit(max(deals[other], 1) - 1))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(deals[own], 1))).cast("int")).withColumn(
            other, F.explode(blocks))

    key = ["length", "vector_block", "query_block"]
    found = (dealt(index, "vector_block", "query_block").groupBy(*key)
             .cogroup(dealt(queries, "query_block", "vector_block").groupBy(*key))
             .applyInArrow(_searched(centres, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all embeddings."""
    return nearest(tables.read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
