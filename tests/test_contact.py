"""Contact-form validation, payloads and delivery on hand-written submissions.

The names, addresses and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import threading

import pytest
from pyspark import cloudpickle

from sitegauge.plans import contact
from sitegauge.sources.delivery import ScriptedTransport, send_all
from sitegauge.sources.tables import CONTACT_SUBMISSIONS, DELIVERY_ATTEMPTS, table_path

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)
NBSP, IDEO, BOM = "\xa0", "　", "﻿"

CASES = [
    # id, name, email, message
    (1, " Al ", " a@b.org ", "hi\n"),
    (2, "   ", "a@b", "x"),
    (3, "", "nope", None),
    (4, "Al", "  ", "x"),
    (5, "\n", "a@b", "\n"),
    (6, "Al", "a..b@x.org", "x"),
    (7, "Al", "a@b..c", "x"),
    (8, "Al", "a@-b.c", "x"),
    (9, "Al", "a b@c.d", "x"),
    (10, "Al", "é@x.org", "x"),
    (11, None, "a@b.org\n", "line1\r\nline2\rline3"),
    (12, f"{BOM}{IDEO}Zoë{NBSP}", "q@x.org", 'say "hi"\\ \t\x01/ ok'),
    (13, "Al", "x@" + "a" * 64 + ".org", "x"),
]


@pytest.fixture(scope="module")
def forms(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("forms"))
    rows = [(i, None, 1, T0, T0, n, e, m) for i, n, e, m in CASES]
    rows.append(rows[0])  # a double post: an exact copy
    spark.createDataFrame(rows, CONTACT_SUBMISSIONS).write.parquet(
        table_path(root, "contact_submissions"))
    attempts = [(100, 2, T0, 500, 10, None), (101, 2, T0 + dt.timedelta(seconds=1), 200, 10, None),
                (102, 6, T0, None, 1500, "timeout"), (103, 3, T0, 200, 10, None),
                (104, 999, T0, 200, 10, None)]
    spark.createDataFrame(attempts, DELIVERY_ATTEMPTS).write.parquet(
        table_path(root, "delivery_attempts"))
    return root


def test_validate_fields(spark, forms):
    got = sorted((r.submission_id, r.field, r.code)
                 for r in contact.validate_fields(spark, forms).collect())
    assert got == [
        (3, "email", "type"), (3, "message", "required"), (3, "name", "required"),
        (4, "email", "required"),
        (5, "name", "required"),
        (7, "email", "type"), (8, "email", "type"), (9, "email", "type"), (10, "email", "type"),
        (11, "name", "required"),
        (13, "email", "type"),
    ]


def test_split_valid_partitions_submissions(spark, forms):
    rows = {r.submission_id: r for r in contact.split_valid(spark, forms).collect()}
    assert sorted(rows) == [c[0] for c in CASES]
    assert rows[3].errors == ["email:type", "message:required", "name:required"]
    assert rows[1].accepted and rows[1].errors == []
    assert {i for i, r in rows.items() if r.accepted} == {1, 2, 6, 12}


def test_payloads_trim_after_validation(spark, forms):
    got = {r.submission_id: r.payload for r in contact.to_payloads(spark, forms).collect()}
    assert got[1] == '{"name":"Al","email":"a@b.org","message":"hi"}'
    assert got[2] == '{"name":"","email":"a@b","message":"x"}'
    assert json.loads(got[12]) == {"name": "Zoë", "email": "q@x.org",
                                   "message": 'say "hi"\\ \t\x01/ ok'}
    assert got[12] == ('{"name":"Zoë","email":"q@x.org",'
                       '"message":"say \\"hi\\"\\\\ \\t\\u0001/ ok"}')


def test_status_from_delivery_log(spark, forms):
    got = {r.submission_id: (r.status, r.attempts) for r in
           contact.submission_status(spark, forms).collect()}
    assert got[2] == ("sent", 2)
    assert got[6] == ("failed", 1)
    assert got[3] == ("rejected", 1)
    assert got[1] == ("sending", 0)
    assert 999 not in got


class CountingTransport(ScriptedTransport):
    """Records every send in a folder, one file per call."""

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder

    def send(self, key, body, timeout_s):
        with open(os.path.join(self.folder, f"{key}-{os.getpid()}-{id(body)}"), "w") as fh:
            fh.write(body)
        return super().send(key, body, timeout_s)


# ship the test's transport to the Python workers by value
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_deliver_sends_each_payload_once(spark, forms, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    out = str(tmp_path / "outcomes")
    transport = CountingTransport(str(calls))
    first = {r.submission_id: r for r in
             contact.deliver_payloads(spark, forms, transport, out).collect()}
    again = contact.deliver_payloads(spark, forms, transport, out)
    again.collect()
    again.collect()
    assert len(os.listdir(calls)) == 4
    assert {k: (r.ok, r.http_status, r.error) for k, r in first.items()} == {
        1: (True, 204, None), 2: (False, 500, None), 6: (False, 500, None),
        12: (True, 200, None)}


def test_contact_intake_reports_every_submission(spark, forms, tmp_path):
    got = {r.submission_id: r for r in
           contact.contact_intake(spark, forms, ScriptedTransport(), str(tmp_path)).collect()}
    assert len(got) == len(CASES)
    assert got[3].status == "rejected" and got[3].payload is None
    assert got[1].status == "sent" and got[1].http_status == 204
    assert got[2].status == "failed" and got[2].http_status == 500


def test_hanging_sends_are_timeouts_and_all_payloads_are_sent():
    sent, never = [], threading.Event()

    class Hanging:
        def send(self, key, body, timeout_s):
            sent.append(key)
            if key % 2:
                never.wait(5)
            return 200

    recorded = []
    for outcome in send_all(Hanging(), [(k, "x") for k in range(8)], 0.2, concurrency=2):
        assert outcome["key"] in sent
        recorded.append((outcome["key"], outcome["error"]))
    never.set()
    assert sorted(recorded) == [(k, "timeout" if k % 2 else None) for k in range(8)]
    assert sorted(sent) == list(range(8))


def test_resend_queue_holds_failed_and_unsent_submissions(spark, forms):
    got = {r.submission_id: (r.status, r.attempts, json.loads(r.payload)["name"])
           for r in contact.resend_queue(spark, forms).collect()}
    assert got == {1: ("sending", 0, "Al"), 6: ("failed", 1, "Al"), 12: ("sending", 0, "Zoë")}
