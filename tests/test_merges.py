"""Batch merges give the same table whatever the order or repetition of batches.

The storage writes and delivery attempts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from sitegauge.plans.contact import attempt_table, merge_status_batch, status_table_view
from sitegauge.plans.preferences import merge_preferences_batch, preference_table, preference_table_view
from sitegauge.sources.tables import CONTACT_SUBMISSIONS, DELIVERY_ATTEMPTS, STORAGE_WRITES
from sitegauge.sources import storage
from sitegauge.sources.versioned import MARKER, MergedTable, newest_rows

T0 = dt.datetime(2026, 4, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


WRITES = [
    [(1, 9, "theme", "dark", at(10)), (2, 9, "theme", "light", at(10))],
    [(3, 9, "theme", "", at(20)), (4, 9, "consent", "granted", at(5))],
    [(5, 9, "theme", "sepia", at(15)), (6, 8, "theme", None, at(1))],
]


def test_preferences_merge_is_order_and_repeat_free(spark, tmp_path):
    results = []
    for k, order in enumerate([(0, 1, 2), (2, 0, 1, 0), (1, 1, 2, 0, 2)]):
        table = preference_table(spark, str(tmp_path / f"t{k}"))
        for i in order:
            merge_preferences_batch(table, spark.createDataFrame(WRITES[i], STORAGE_WRITES))
        view = preference_table_view(table)
        results.append(sorted(tuple(r) for r in view.collect()))
    assert results[0] == results[1] == results[2]
    got = {(r[0], r[1]): r for r in results[0]}
    assert got[(9, "theme")][2:] == ("", at(20), 3, 4)
    assert got[(9, "consent")][2:] == ("granted", at(5), 4, 1)
    assert got[(8, "theme")][2:] == (None, at(1), 6, 1)


def test_status_merge_is_order_and_repeat_free(spark, tmp_path):
    subs = spark.createDataFrame(
        [(1, None, 1, T0, T0, "Al", "a@b.org", "hi"), (2, None, 1, T0, T0, "", "a@b.org", "x")],
        CONTACT_SUBMISSIONS)
    batches = [
        [(10, 1, at(1), 500, 5, None), (11, 2, at(1), 200, 5, None)],
        [(12, 1, at(2), 204, 5, None), (13, 99, at(3), 200, 5, None)],
    ]
    results = []
    for k, order in enumerate(itertools.permutations([0, 1, 1])):
        table = attempt_table(spark, str(tmp_path / f"s{k}"))
        for i in order:
            merge_status_batch(table, spark.createDataFrame(batches[i], DELIVERY_ATTEMPTS))
        results.append(sorted(tuple(r) for r in status_table_view(table, subs).collect()))
    assert all(r == results[0] for r in results)
    assert results[0] == [(1, "sent", 2, at(2)), (2, "rejected", 1, at(1))]


def test_small_batches_leave_the_large_runs_alone(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), {"rows": newest_rows(["k"], ["n"])})
    assert table.read("rows") is None
    table.append({"rows": spark.range(200_000).selectExpr("id AS k", "0L AS n", "uuid() AS text")})
    large = table.runs()[0]
    for n in range(1, 12):
        table.append({"rows": spark.createDataFrame([(n % 3, n, f"change {n}")], "k long, n long, text string")})
        sizes = [storage.size(spark, run.folder) for run in table.runs()]
        assert table.runs()[0] == large and sum(sizes[1:]) < sizes[0] / 50 and len(sizes) <= 8
        assert [run.first for run in table.runs()[1:]] == [run.last + 1 for run in table.runs()[:-1]]
    got = table.read("rows")
    assert got.count() == 200_000
    assert {(r.k, r.n, r.text) for r in got.where("n > 0").collect()} == {(n % 3, n, f"change {n}") for n in (9, 10, 11)}


def test_half_written_and_repeated_batches_do_not_count(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "t"), {"rows": newest_rows(["k"], ["n"])})

    def rows(n):
        return {"rows": spark.createDataFrame([(1, n)], "k long, n long")}
    for batch in (0, 1, 2):
        table.append(rows(batch), batch)
    table.append(rows(99), 1)
    assert [tuple(r) for r in table.read("rows").collect()] == [(1, 2)]
    # a compaction and a batch that were lost before their marker was written
    for name in ("000000000000-000000000002-lost", "000000000003-000000000003-lost"):
        spark.createDataFrame([(1, 50)], "k long, n long").write.parquet(str(tmp_path / "t" / name / "rows"))
    assert [tuple(r) for r in table.read("rows").collect()] == [(1, 2)] and len(table.superseded()) == 2
    table.append(rows(3), 3)
    assert [(run.first, run.last) for run in table.runs()] == [(0, 3)]
    assert [tuple(r) for r in table.read("rows").collect()] == [(1, 3)]
    assert len(table.superseded()) == 6
    assert all(storage.exists(spark, f"{run.folder}/{MARKER}") for run in table.runs())
