"""Streaming jobs agree with the batch jobs across restarts and late, replayed rows.

The event logs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from sitegauge.plans import events as E
from sitegauge.sources.tables import INTERACTIONS, STORAGE_WRITES
from sitegauge.streaming import jobs as J
from sitegauge.streaming.rules import BillingChanges, CadenceHistory, MenuState

EPOCH = dt.datetime(2026, 3, 1)


def event(eid, visitor, minutes, kind, value=None, target=None, ratio=None):
    ts = EPOCH + dt.timedelta(minutes=minutes)
    return (eid, visitor, "s", None, ts, ts, kind, target, value, ratio, None)


# arrival order: file by file; time order differs, and the last file replays a copy
FILES = [
    [event(1, 7, 10, "billing_click", "yearly"), event(2, 7, 30, "menu_toggle"),
     event(3, 8, 5, "billing_click", "monthly")],
    [event(4, 7, 5, "billing_click", "annual"), event(5, 7, 31, "page_load"),
     event(6, 8, 6, "billing_click", None), event(7, 7, 32, "menu_toggle")],
    [event(8, 7, 10, "billing_click", "yearly"), event(1, 7, 10, "billing_click", "yearly"),
     event(9, 8, 2, "reveal", target="hero", ratio=0.5),
     event(10, 8, 1, "reveal", target="hero", ratio=0.1)],
]


def write_file(spark, folder, rows, schema=INTERACTIONS):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ordered_fold_matches_batch_after_restart_and_flush(spark, tmp_path):
    src, ctl = str(tmp_path / "src"), str(tmp_path / "ctl")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    write_file(spark, ctl, [])
    for rows in FILES[:2]:
        write_file(spark, src, rows)
    J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src, ctl), BillingChanges()), sink, ck)
    write_file(spark, src, FILES[2])
    J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src, ctl), BillingChanges()), sink, ck)
    J.write_end_marker(spark, ctl)
    J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src, ctl), BillingChanges()), sink, ck)
    got = sorted((r.event_id, r.value, r.previous) for r in spark.read.parquet(sink).collect())
    batch = E.billing_change_sequence(spark.createDataFrame(sum(FILES, []), INTERACTIONS)).df
    want = sorted((r.event_id, r.value, r.previous) for r in batch.collect())
    assert got == want
    # visitor 7 in time order: annual@5 (change), yearly@10 (change), yearly@10 id 8 (repeat)
    assert (4, "annual", "monthly") in got and (1, "yearly", "annual") in got
    assert all(e != 8 for e, _, _ in got)


def test_menu_fold_holds_state_between_batches(spark, tmp_path):
    src, ctl = str(tmp_path / "src"), str(tmp_path / "ctl")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    write_file(spark, ctl, [])
    for rows in FILES:
        write_file(spark, src, rows)
        J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src, ctl), MenuState()), sink, ck)
    J.write_end_marker(spark, ctl)
    J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src, ctl), MenuState()), sink, ck)
    got = {r.event_id: r.is_open for r in spark.read.parquet(sink).collect()}
    # toggle@30 opens, page_load@31 closes, toggle@32 opens again
    assert got == {2: True, 7: True}


class Memory:
    """State of one visitor kept in dictionaries, with the writes it receives."""

    def __init__(self):
        self.states, self.timers, self.written = {}, [], []

    def getMapState(self, name, *_):
        memory, values = self, self.states.setdefault(name, {})

        class Map:
            containsKey, getValue, removeKey = values.__contains__, values.__getitem__, values.pop

            def updateValue(self, key, value):
                memory.written.append((name, value[0]))
                values[key] = value
        return Map()

    def getValueState(self, name, *_):
        values = self.states.setdefault(name, {})

        class Value:
            def exists(self):
                return 0 in values

            def get(self):
                return values[0]

            def update(self, value):
                values[0] = value
        return Value()

    def registerTimer(self, at):
        self.timers.append(at)


def test_a_batch_writes_only_its_new_events():
    memory, fold = Memory(), J.BucketedFold(MenuState())
    fold.init(memory)
    columns = [f.name for f in INTERACTIONS.fields]
    log = [event(k, 7, (k * 37) % 50, "menu_toggle") for k in range(1, 41)]
    for start in range(0, 40, 10):
        memory.written.clear()
        rows = pd.DataFrame(log[start:start + 10], columns=columns)
        assert list(fold.handleInputRows((7,), iter([rows]), None)) == []
        held = [e["event_id"] for name, text in memory.written if name == "pending_parts" for e in json.loads(text)]
        assert sorted(held) == list(range(start + 1, start + 11))
    [timer] = memory.timers
    out = list(fold.handleExpiredTimer((7,), None, SimpleNamespace(getExpiryTimeInMs=lambda: timer)))
    assert len(out) > 10  # the hour is released in parts
    order = [e[0] for e in sorted(log, key=lambda e: (e[4], e[0]))]
    got = pd.concat(out)
    assert list(zip(got["event_id"], got["is_open"])) == [(k, n % 2 == 0) for n, k in enumerate(order)]
    assert not memory.states["pending_parts"] and not memory.states["parts"]


def test_visitors_of_a_group_share_entries_and_timers():
    memory, fold = Memory(), J.BucketedFold(BillingChanges(), J.DAY_SECONDS, J.DAY_SLICES)
    fold.init(memory)
    columns = [f.name for f in INTERACTIONS.fields]
    for day, value in enumerate(["yearly", "yearly", "monthly"]):
        memory.written.clear()
        log = [event(100 * day + v, 2**60 + v, 24 * 60 * day + v, "billing_click", value) for v in range(50)]
        assert list(fold.handleInputRows((3,), iter([pd.DataFrame(log, columns=columns)]), None)) == []
        assert len(memory.written) == 2 and len(memory.timers) == day + 1
        at = memory.timers[-1]
        out = list(fold.handleExpiredTimer((3,), None, SimpleNamespace(getExpiryTimeInMs=lambda: at)))
        got = [(r.visitor_id, r.value, r.previous) for frame in out for r in frame.itertuples()]
        before = {0: "monthly", 2: "yearly"}
        assert got == [(2**60 + v, value, before[day]) for v in range(50) if day in before]
    assert json.loads(memory.states["fold"][0][0]) == {}  # all are as at the start again


def test_fold_states_are_written_once_for_all_ended_buckets():
    memory, fold = Memory(), J.BucketedFold(MenuState(), J.DAY_SECONDS, J.DAY_SLICES)
    fold.init(memory)
    writes, update = [], fold.fold.update
    fold.fold.update = lambda value: (writes.append(value), update(value))
    fold.parts.keys = lambda: iter(memory.states["parts"])
    log = [event(day, 7, 24 * 60 * day, "menu_toggle") for day in (3, 0, 2, 1, 9)]
    assert list(fold.handleInputRows((7,), iter([pd.DataFrame(log, columns=[f.name for f in INTERACTIONS.fields])]), None)) == []
    first, *others, open_day = sorted(memory.timers)
    now = SimpleNamespace(getCurrentWatermarkInMs=lambda: open_day - 1)
    out = [pd.concat(fold.handleExpiredTimer((7,), now, SimpleNamespace(getExpiryTimeInMs=lambda: first)))]
    for at in others:
        out += fold.handleExpiredTimer((7,), now, SimpleNamespace(getExpiryTimeInMs=lambda: at))
    got = pd.concat(out)
    assert list(zip(got["event_id"], got["is_open"])) == [(0, True), (1, False), (2, True), (3, False)]
    assert len(writes) == 1 and len(memory.states["parts"]) == 1  # the last day has not ended


def test_ended_days_share_a_returned_table():
    memory, fold = Memory(), J.BucketedFold(MenuState(), J.DAY_SECONDS, J.DAY_SLICES)
    fold.init(memory)
    fold.parts.keys = lambda: iter(memory.states["parts"])
    log = [event(day, 7, 24 * 60 * day, "menu_toggle") for day in range(20)]
    assert list(fold.handleInputRows((7,), iter([pd.DataFrame(log, columns=[f.name for f in INTERACTIONS.fields])]), None)) == []
    now = SimpleNamespace(getCurrentWatermarkInMs=lambda: max(memory.timers))
    [got] = fold.handleExpiredTimer((7,), now, SimpleNamespace(getExpiryTimeInMs=lambda: min(memory.timers)))
    assert list(zip(got["event_id"], got["is_open"])) == [(day, day % 2 == 0) for day in range(20)]


def test_replays_are_applied_once():
    memory, fold = Memory(), J.BucketedFold(MenuState(), J.DAY_SECONDS, J.DAY_SLICES)
    fold.init(memory)
    columns = [f.name for f in INTERACTIONS.fields]
    log = [event(1, 7, 10, "menu_toggle"), event(2, 7, 10, "menu_toggle"), event(3, 8, 10, "menu_toggle")]
    for rows in (log, log[:1] + log[:1], log[2:]):
        assert list(fold.handleInputRows((7,), iter([pd.DataFrame(rows, columns=columns)]), None)) == []
    [timer] = memory.timers
    got = pd.concat(fold.handleExpiredTimer((7,), None, SimpleNamespace(getExpiryTimeInMs=lambda: timer)))
    assert list(zip(got["event_id"], got["is_open"])) == [(1, True), (2, False), (3, True)]


def test_a_replay_of_an_applied_event_is_ignored(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    day = 24 * 60
    first = event(1, 7, 10, "menu_toggle")
    for rows in ([first], [event(2, 7, 40 * day, "menu_toggle")], [first, event(3, 7, 80 * day, "menu_toggle")],
                 [event(4, 7, 120 * day, "menu_toggle")]):
        write_file(spark, src, rows)
        J.run_available(J.ordered_fold_bucketed(J.event_stream(spark, src), MenuState()), sink, ck)
    got = sorted((r.event_id, r.is_open) for r in spark.read.parquet(sink).collect())
    assert got == [(1, True), (2, False), (3, True)]


def test_first_arrival_is_emitted_once(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for rows in FILES:
        write_file(spark, src, rows)
        J.run_available(J.first_arrivals(J.event_stream(spark, src), "reveal", 0.2), sink, ck)
    write_file(spark, src, [event(11, 8, 0, "reveal", target="hero", ratio=0.9)])
    J.run_available(J.first_arrivals(J.event_stream(spark, src), "reveal", 0.2), sink, ck)
    got = [(r.visitor_id, r.target, r.first_event_id) for r in spark.read.parquet(sink).collect()]
    assert got == [(8, "hero", 9)]


def test_first_arrivals_expire_only_if_asked(spark, tmp_path):
    day = 24 * 60
    src = str(tmp_path / "src")
    for k, minutes in enumerate([0, 5, 30 * day, 31 * day, 60 * day]):
        visitor = 8 if k in (0, 1, 4) else 9  # the others only move the time on
        write_file(spark, src, [event(k, visitor, minutes, "reveal", target="hero", ratio=0.9)])
        for name, limit in (("kept", None), ("bounded", "7 days")):
            J.run_available(J.first_arrivals(J.event_stream(spark, src), "reveal", 0.2, limit),
                            str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
    fired = {name: sorted(r.first_event_id for r in spark.read.parquet(str(tmp_path / name)).where("visitor_id = 8").collect())
             for name in ("kept", "bounded")}
    assert fired == {"kept": [0], "bounded": [0, 4]}


def test_current_preferences_stream_last_write_wins(spark, tmp_path):
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    log = J.changelog(spark, str(tmp_path / "log"), ["visitor_id", "storage_key"])
    t = EPOCH
    batches = [
        [(1, 5, "theme", "dark", t + dt.timedelta(seconds=10))],
        [(2, 5, "theme", "light", t + dt.timedelta(seconds=5)),
         (3, 5, "theme", "", t + dt.timedelta(seconds=10))],
    ]
    for rows in batches:
        write_file(spark, src, rows, STORAGE_WRITES)
        J.run_batches(J.preference_updates(J.storage_stream(spark, src)),
                      J.changelog_writer(log), ck, output_mode="update")
    got = log.read("rows").collect()
    assert [(r.visitor_id, r.storage_key, r.value) for r in got] == [(5, "theme", "")]
    assert [r.batch_id for r in got] == [1] and [run.last for run in log.runs()] == [0, 1]


def test_daily_counts_update_days_already_reported(spark, tmp_path):
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    log = J.changelog(spark, str(tmp_path / "log"), J.COUNTED_BY)
    batches = [
        [event(1, 7, 10, "page_load"), event(2, 8, 20, "page_load")],
        # a replay of event 1, a late event for the same day, and a new day
        [event(1, 7, 10, "page_load"), event(3, 7, 30, "page_load"),
         event(4, 9, 24 * 60 + 5, "page_load")],
    ]
    for rows in batches:
        write_file(spark, src, rows)
        J.run_batches(J.daily_counts_stream(J.event_stream(spark, src)),
                      J.changelog_writer(log), ck, output_mode="update")
    got = sorted((r.day.isoformat(), r.events, r.visitors) for r in
                 J.daily_counts(log).collect())
    assert got == [("2026-03-01", 3, 2), ("2026-03-02", 1, 1)]


def test_daily_counts_keep_the_visitors_of_a_key_in_one_value():
    memory, counts = Memory(), J.DailyCounts()
    counts.init(memory)
    for first, visitors in ((0, 50), (40, 90), (0, 90)):
        rows = pd.DataFrame({"visitor_id": [2**60 + v for v in range(first, first + 50)] * 2})
        [got] = counts.handleInputRows((EPOCH.date(), "page_load", 1), iter([rows[:30], rows[30:]]), None)
        assert got["visitors"].tolist() == [visitors]
    assert got["events"].tolist() == [300]
    assert memory.written == [] and len(memory.states) == 1  # no entry for each visitor


def test_prices_from_cadence_history_match_the_batch_job(spark):
    t = EPOCH
    clicks = ["annual", "yearly", None, "monthly", "monthly", "yearly", ""]
    rows = [event(k, 7, k, "billing_click", value) for k, value in enumerate(clicks)]
    prices = spark.createDataFrame(
        [(1, "monthly", "10", "/m"), (1, "yearly", "8.5", "/y"), (2, "monthly", "", "/m2"),
         (2, "yearly", "90", ""), (3, "monthly", "0", ""), (3, "yearly", None, None)],
        "plan_id long, cadence string, price string, link string")
    rule, state = CadenceHistory(), CadenceHistory().initial()
    changes = [o for k, value in enumerate(clicks) for o in
               rule.apply(state, {"event_id": k, "visitor_id": 7, "ts_us": 0, "value": value})]
    history = spark.createDataFrame([{**c, "ts": t} for c in changes], rule.output_schema)
    columns = ["event_id", "plan_id", "cadence", "price", "link", "billed_yearly"]
    got = E.prices_after_changes(history, prices).select(*columns).collect()
    want = E.displayed_price_frame(spark.createDataFrame(rows, INTERACTIONS), prices).select(*columns).collect()
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    shown = {(r.event_id, r.plan_id): (r.price and str(r.price), r.link) for r in want}
    assert len(shown) == 6 * 3
    assert shown[0, 1] == ("10.00", "/m") and shown[1, 1] == ("8.50", "/y")
    assert shown[0, 2] == (None, "/m2") and shown[3, 2] == ("90.00", "/m2")
