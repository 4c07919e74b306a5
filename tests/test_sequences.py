"""Window-based state operators equal a sequential fold, whatever the bucketing.

Random event logs (made up for the tests) with tied timestamps, replayed
copies and out-of-order rows are run through the batch operators with tiny
time buckets, so most sequences cross many bucket boundaries, and compared
with the event-by-event folds the streaming jobs use.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitegauge.operators.sequence import BUCKET, Sequence
from sitegauge.operators.state import toggle_state
from sitegauge.plans import events as E
from sitegauge.sources.tables import INTERACTIONS
from sitegauge.streaming.rules import BillingChanges, FaqPanel, LightboxIntervals, MenuState

EPOCH = dt.datetime(2026, 3, 1)
TYPES = ["billing_click", "menu_toggle", "menu_link", "page_load", "faq_click",
         "lightbox_open", "lightbox_close", "reveal"]
VALUES = ["monthly", "yearly", "annual", "", None]
TARGETS = ["a", "b", "c", None]


@st.composite
def logs(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    rows = []
    for i in range(n):
        rows.append((
            draw(st.integers(min_value=1, max_value=3)),          # visitor
            draw(st.integers(min_value=0, max_value=40)),         # second offset (ties likely)
            draw(st.sampled_from(TYPES)),
            draw(st.sampled_from(TARGETS)),
            draw(st.sampled_from(VALUES)),
            1000 - i,                                              # ids not in time order
        ))
    copies = draw(st.lists(st.integers(min_value=0, max_value=n - 1), max_size=5))
    rows += [rows[k] for k in copies]
    return rows


def frame(spark, rows):
    data = [(eid, v, "s", None, EPOCH + dt.timedelta(seconds=sec), EPOCH, t, tg, val, None, None)
            for v, sec, t, tg, val, eid in rows]
    return spark.createDataFrame(data, INTERACTIONS)


def fold(rows, rule):
    events = {}
    for v, sec, t, tg, val, eid in rows:
        events[eid] = {"event_id": eid, "visitor_id": v, "ts_us": sec * 1_000_000,
                       "event_type": t, "target": tg, "value": val}
    out = []
    for v in sorted({e["visitor_id"] for e in events.values()}):
        state = rule.initial()
        mine = sorted((e for e in events.values() if e["visitor_id"] == v),
                      key=lambda e: (e["ts_us"], e["event_id"]))
        for e in mine:
            if e["event_type"] in rule.event_types and rule.accepts(e["event_type"], e["target"]):
                out.extend(rule.apply(state, e))
    return out


def us(ts):
    return int((ts - EPOCH).total_seconds() * 1_000_000)


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 7, 3600]))
def test_billing_changes(spark, rows, bucket):
    got = E.billing_change_sequence(frame(spark, rows), bucket).df.collect()
    want = fold(rows, BillingChanges())
    assert sorted((r.event_id, r.value, r.previous) for r in got) == \
        sorted((o["event_id"], o["value"], o["previous"]) for o in want)


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 5]))
def test_current_cadence(spark, rows, bucket):
    got = {r.event_id: r.current for r in E.current_cadence_frame(frame(spark, rows), bucket).collect()}
    events = {eid: (v, sec, t, val) for v, sec, t, tg, val, eid in rows}
    for eid, (v, sec, t, val) in events.items():
        earlier = [(s2, e2, val2) for e2, (v2, s2, t2, val2) in events.items()
                   if v2 == v and (s2, e2) <= (sec, eid) and t2 == "billing_click"
                   and val2 not in (None, "")]
        want = max(earlier)[2] if earlier else "monthly"
        assert got[eid] == want


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 7]))
def test_menu_state(spark, rows, bucket):
    s = E.menu_state_sequence(frame(spark, rows), bucket)
    got = {r.event_id: r.is_open for r in s.df.collect() if r.event_type != "page_load"}
    want = {o["event_id"]: o["is_open"] for o in fold(rows, MenuState())}
    assert got == want


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 7]))
def test_faq_open_panel(spark, rows, bucket):
    got = {r.event_id: r.open_item for r in E.faq_panel_frame(frame(spark, rows), bucket).collect()}
    want = {o["event_id"]: o["open_item"] for o in fold(rows, FaqPanel())}
    assert got == want


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 7]))
def test_lightbox_intervals(spark, rows, bucket):
    got = E.lightbox_frame(frame(spark, rows), bucket).collect()
    finished = {(r.event_id, us(r.end_ts), r.end_reason) for r in got if r.end_reason != "open"}
    want = {(o["event_id"], o["end_ts"], o["end_reason"]) for o in fold(rows, LightboxIntervals())}
    assert finished == want
    opens = {eid for v, sec, t, tg, val, eid in rows if t == "lightbox_open"}
    assert {r.event_id for r in got} == opens


@SETTINGS
@given(rows=logs(), bucket=st.sampled_from([1, 7]))
def test_toggle_state_starting_on(spark, rows, bucket):
    df = frame(spark, rows).filter(F.col("event_type").isin(E.MENU_TYPES))
    seq = Sequence.build(df, ["visitor_id"], ["ts", "event_id"], bucket, dedupe=["event_id"])
    toggle = F.col("event_type") == "menu_toggle"
    reset = F.col("event_type") != "menu_toggle"
    got = {r.event_id: r.on for r in toggle_state(seq, "on", toggle, reset, initial=True).df.collect()}
    want = {}
    events = {eid: (v, sec, t) for v, sec, t, tg, val, eid in rows if t in E.MENU_TYPES}
    for v in {e[0] for e in events.values()}:
        state = True
        for eid, (_, sec, t) in sorted(((k, e) for k, e in events.items() if e[0] == v),
                                       key=lambda item: (item[1][1], item[0])):
            state = (not state) if t == "menu_toggle" else False
            want[eid] = state
    assert got == want


def test_busy_hours_are_cut_into_equal_buckets(spark):
    """One visitor has a fifth of the log, most of it within one hour; the log is made up for the test."""
    busy = [(k, 1, EPOCH + dt.timedelta(seconds=(k * k) % 3500)) for k in range(4000)]
    rest = [(k, k % 97 + 2, EPOCH + dt.timedelta(seconds=k * 5)) for k in range(4000, 20_000)]
    df = spark.createDataFrame(busy + rest, "event_id long, visitor_id long, ts timestamp")
    seq = Sequence.build(df, ["visitor_id"], ["ts", "event_id"], dedupe=["event_id"], most_rows=500, sample=1.0)
    sizes = seq.df.groupBy("visitor_id", BUCKET).count().collect()
    assert sum(r["count"] for r in sizes) == 20_000
    assert max(r["count"] for r in sizes) <= 500
    numbered = seq.scan(counts={"n": F.lit(True)}).df.where("visitor_id = 1").orderBy("ts", "event_id").collect()
    assert [r.n for r in numbered] == list(range(1, 4001))
