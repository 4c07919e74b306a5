"""Consent, referrers and people.  The visitors, addresses and submissions below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from helpers import assert_same, duck
from sitegauge.plans import audience
from sitegauge.sources.tables import CONTACT_SUBMISSIONS, INTERACTIONS, STORAGE_WRITES, table_path

T0 = dt.datetime(2026, 4, 1, 12)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def event(k, visitor, minute, kind, target=None, ratio=None, props=None):
    return k, visitor, "s", 1, at(minute), at(minute), kind, target, None, ratio, props


def test_consented_interactions_match_sql(spark, sf):
    assert_same(audience.consented_interactions(spark, sf), duck(sf), audience.CONSENTED_INTERACTIONS_SQL)


def test_consent_counts_from_its_write_to_the_next(spark):
    log = [event(k, 1, k, "page_load") for k in range(8)] + [event(20, 2, 5, "page_load")]
    writes = [(1, 1, "consent", "granted", at(1)), (2, 1, "consent", "denied", at(3)), (3, 1, "consent", "Granted", at(4)),
              (5, 1, "consent", "granted", at(5)), (4, 1, "consent", None, at(5)), (6, 1, "consent", None, at(7)),
              (7, 2, "theme", "granted", at(1))]
    got = audience.consented_frame(spark.createDataFrame(log + log[:3], INTERACTIONS),
                                   spark.createDataFrame(writes, STORAGE_WRITES))
    assert got.columns == [*INTERACTIONS.fieldNames(), "consent_write_id"]
    assert sorted((r.event_id, r.consent_write_id) for r in got.collect()) == [(1, 1), (2, 1), (5, 5), (6, 5)]


def test_funnel_steps_follow_each_other(spark):
    def arrival(k, visitor, ref):
        return event(k, visitor, 10, "page_load", props=ref)

    def post(k, visitor, minute, name="Ann"):
        return k, visitor, 1, at(minute), at(minute), name, "a@b.example", "hello"

    shop = '{"ref":"HTTPS://me:pw@Shop.example:8080/a?b"}'
    log = [arrival(1, 1, shop), arrival(2, 2, shop), arrival(3, 3, '{"ref":"http://shop.example"}'),
           arrival(4, 4, '{"ref":"ftp://shop.example"}'), arrival(5, 5, '{"ref":"http://shop.example"'),
           arrival(6, 6, None), arrival(7, 7, '{"ref":7}'), arrival(8, 8, '{"a":{"ref":"http://x.example"}}'),
           event(9, 1, 20, "page_load", props='{"ref":"http://later.example"}'),
           event(10, 1, 10, "reveal", "pricing", 0.2), event(11, 2, 9, "reveal", "pricing", 0.9),
           event(12, 3, 15, "reveal", "pricing", 0.5), event(13, 9, 15, "reveal", "pricing", 0.5),
           event(14, 6, 15, "reveal", "pricing", 0.1)]
    posts = [post(1, 1, 10), post(2, 1, 30), post(3, 2, 30), post(4, 3, 14), post(5, 3, 16, ""), post(6, None, 30)]
    got = audience.funnel_frame(spark.createDataFrame(log + log, INTERACTIONS),
                                spark.createDataFrame(posts, CONTACT_SUBMISSIONS))
    got = {r.source: (r.visitors, r.saw_pricing, r.leads) for r in got.collect()}
    assert got == {"shop.example": (3, 2, 1), "": (5, 0, 0)}


def test_people_are_linked_through_others(spark, tmp_path):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, *range(40)]), 1, at(rng.randrange(50)), T0, "Ann" if k % 9 else "",
             f"{rng.choice('aA')}{rng.randrange(60)}@b.example", "hello") for k in range(90)]
    # a chain: each submission shares its email with the one before or its browser with the one after
    rows += [(200 + k, 100 + k // 2, 1, at(k), T0, "Bo", f"chain{(k + 1) // 2}@b.example", "hello") for k in range(20)]
    spark.createDataFrame(rows + rows[:9], CONTACT_SUBMISSIONS).write.parquet(table_path(str(tmp_path), "contact_submissions"))
    accepted = [r for r in rows if r[5]]
    person = {r[0]: r[0] for r in accepted}
    for _ in accepted:
        for a in accepted:
            same = [b[0] for b in accepted if b[6].lower() == a[6].lower() or (a[1] is not None and a[1] == b[1])]
            person[a[0]] = min(person[b] for b in same)
    first = {p: min((r[3], r[0]) for r in accepted if person[r[0]] == p)[1] for p in set(person.values())}
    got = sorted(tuple(r) for r in audience.contact_people(spark, str(tmp_path)).collect())
    assert got == sorted((r[0], r[6].lower(), person[r[0]], first[person[r[0]]] == r[0]) for r in accepted)
    assert {person[200 + k] for k in range(20)} == {200}


def test_contacts_are_not_broadcast(spark, tmp_path):
    rows = [(k, k % 3, 1, at(k), T0, "Ann", f"a{k % 5}@b.example", "hello") for k in range(10)]
    spark.createDataFrame(rows, CONTACT_SUBMISSIONS).write.parquet(table_path(str(tmp_path), "contact_submissions"))
    plan = audience.contact_people(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
