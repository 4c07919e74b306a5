"""Vector searches against brute force, with odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from sitegauge.llm import embedding_duplicates, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, size int"
ODD = [(9001, None, 1, 0), (9002, [0.0] * 16, 1, 0), (9003, [float("nan")] * 16, 1, 0), (9004, [None] * 16, 1, 0),
       (9005, [float("inf")] * 16, 1, 0), (9006, [1.0, 2.0], 1, 0), (9007, [], 1, 0)]


def made_up():
    """Points in general position, some with near and exact copies."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 16))
    copies = np.repeat(points[:20], 5, axis=0) + rng.normal(scale=0.03, size=(100, 16))
    vectors = np.concatenate([points, copies, points[:5]]).astype(np.float32)
    return vectors, rng.integers(0, 3, len(vectors))


def test_duplicates_match_brute_force(spark):
    vectors, labels = made_up()
    rows = [(k, v.tolist(), None if k == 7 else int(x), 0) for k, (v, x) in enumerate(zip(vectors, labels))]
    got = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(
        spark.createDataFrame(rows + rows[:3] + ODD, SCHEMA)).collect()}
    assert len(got) == len(rows) + len(ODD)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    linked[7] = linked[:, 7] = False
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(rows))
    for _ in rows:
        lowest = np.minimum(lowest, np.where(linked, lowest[None, :], len(rows)).min(axis=1))
    for k in range(len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (linked[k].sum(), lowest[k], lowest[k] == k)
    assert all(got[k].n_links == 0 and got[k].kept for k, *_ in ODD)


def test_blocks_of_a_long_list_meet(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 10)
    rows = [(k, [1.0, 0.001 * k, 0.5], 1, 0) for k in range(60)]
    got = embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_neighbours_match_brute_force(spark):
    vectors, _ = made_up()
    rows = [(k, v.tolist(), 1, 0) for k, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + rows[:3] + ODD, SCHEMA)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in nearest_neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect()}
    exact = vectors.astype(float)
    for query in range(0, len(rows), 50):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        for rank, k in enumerate(np.lexsort((np.arange(len(far)), far))[:10], 1):
            assert got[query, rank][0] == k and abs(got[query, rank][1] - far[k]) < 1e-12


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_duplicates.embedding_duplicates(none).count() == 0
    assert nearest_neighbours.nearest(none, F.col("vec_id") % 2 == 0).count() == 0
