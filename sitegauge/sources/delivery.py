"""Delivery of JSON payloads to an HTTP-like endpoint, with saved outcomes.

:func:`deliver` sends each payload once, with a deadline and no retry, from
Python workers (``mapInPandas``), writes the outcomes to a folder and reads
them back.  Sending is a side effect, so the folder is the source of truth:

* payloads whose key already has a saved outcome are not sent again, so a
  rerun (or a second read of the result) sends nothing twice;
* each call passes the record key as an idempotency key, so an endpoint can
  drop the duplicate a retried Spark task may produce (delivery is
  at-least-once at the transport level, exactly-once in the saved table).

A transport is any picklable object with
``send(key, body, timeout_s) -> int | None``: the HTTP status, or ``None``
when no answer came back.  Raising ``TimeoutError`` means no answer within
the deadline; any other exception is recorded as a network error.
"""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegauge.sources import storage

DEFAULT_TIMEOUT_MS = 1500

OUTCOME_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
])


class ScriptedTransport:
    """A stand-in endpoint for dry runs: the answer depends on the key only.

    ``statuses[key % len(statuses)]`` is returned; ``None`` in that list
    means the endpoint never answers, reported as a timeout without waiting.
    """

    def __init__(self, statuses: Sequence[int | None] = (200, 204, 500, None)):
        self.statuses = tuple(statuses)

    def send(self, key: int, body: str, timeout_s: float) -> int | None:
        status = self.statuses[key % len(self.statuses)]
        if status is None:
            raise TimeoutError("no answer before the deadline")
        return status


def _send_one(transport, key: int, body: str, timeout_s: float) -> dict:
    started = time.monotonic()
    try:
        status = transport.send(key, body, timeout_s)
        error = None if status is not None else "timeout"
    except TimeoutError:
        status, error = None, "timeout"
    except Exception:  # any transport failure is an outcome, not a job failure
        status, error = None, "network"
    elapsed = int((time.monotonic() - started) * 1000)
    if status is not None and elapsed > timeout_s * 1000:
        status, error = None, "timeout"
    return {"key": key, "ok": status is not None and 200 <= status <= 299,
            "http_status": status, "error": error, "elapsed_ms": elapsed}


def send_all(transport, payloads: Iterable[tuple[int, str]], timeout_s: float,
             concurrency: int) -> Iterator[dict]:
    """One outcome for each ``(key, body)``; at most ``concurrency`` wait for an answer at once.

    A payload is sent only when it has a thread of its own, and its deadline
    runs from then.  A send still open at its deadline is recorded as a
    timeout; a late answer is ignored.
    """
    answers: queue.SimpleQueue = queue.SimpleQueue()
    deadlines: dict[int, float] = {}  # open sends, oldest first

    def next_outcome() -> dict:
        while True:
            oldest = next(iter(deadlines))
            try:
                outcome = answers.get(timeout=max(0.0, deadlines[oldest] - time.monotonic()))
            except queue.Empty:
                outcome = {"key": oldest, "ok": False, "http_status": None, "error": "timeout",
                           "elapsed_ms": int(timeout_s * 1000)}
            if deadlines.pop(outcome["key"], None) is not None:
                return outcome

    def send(key: int, body: str) -> None:
        answers.put(_send_one(transport, key, body, timeout_s))

    for key, body in payloads:
        if len(deadlines) >= concurrency:
            yield next_outcome()
        deadlines[key] = time.monotonic() + timeout_s
        # a daemon thread, so a send that never returns can't keep the worker alive
        threading.Thread(target=send, args=(key, body), daemon=True).start()
    while deadlines:
        yield next_outcome()


def _sender(transport, timeout_ms: int, concurrency: int):
    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = zip(batch["key"].astype(int), batch["body"])
            yield pd.DataFrame(list(send_all(transport, payloads, timeout_ms / 1000, concurrency)),
                               columns=OUTCOME_SCHEMA.fieldNames())

    return send_batches


def saved_outcomes(spark, path: str) -> DataFrame | None:
    if not storage.has_data(spark, path):
        return None
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)


def deliver(payloads: DataFrame, transport, path: str, key: str = "submission_id",
            body: str = "payload", timeout_ms: int = DEFAULT_TIMEOUT_MS,
            concurrency: int = 32) -> DataFrame:
    """Send every payload not yet delivered, save outcomes under ``path``,
    and return all saved outcomes for the payloads' keys.

    Result columns: ``<key>, ok, http_status, error``.
    """
    spark = payloads.sparkSession
    todo = payloads.select(F.col(key).alias("key"), F.col(body).alias("body")) \
        .dropDuplicates(["key"])
    saved = saved_outcomes(spark, path)
    if saved is not None:
        todo = todo.join(saved.select("key"), "key", "left_anti")
    sent = todo.mapInPandas(_sender(transport, timeout_ms, concurrency), OUTCOME_SCHEMA)
    sent.write.mode("append").parquet(path)
    outcomes = saved_outcomes(spark, path)
    keys = payloads.select(F.col(key).alias("key")).distinct()
    result = outcomes.dropDuplicates(["key"]).join(keys, "key", "left_semi")
    return result.select(F.col("key").alias(key), "ok", "http_status", "error")
