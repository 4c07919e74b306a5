"""Structured Streaming jobs over the interaction log, storage writes and submissions.

All jobs read Parquet files from a folder as they arrive (oldest first,
``max_files`` per micro-batch), keep a checkpoint, and write through sinks
that are idempotent per micro-batch, so a job can be stopped after any batch
and restarted from its checkpoint without emitting a row twice:

* append-only results go to the Parquet file sink, which commits each batch
  exactly once through its own log;
* tables that change (current preferences, daily counts) are merged tables, to which
  ``foreachBatch`` adds every batch once; readers get the newest row per key.

Event-time rules (the active cadence, the open menu) must see each
visitor's events in ``(ts, event_id)`` order although they arrive out of
order.  Events older than the watermark are final (no later event can
precede them): :func:`ordered_fold_bucketed` keeps the pending events of a
group of visitors per day in a map state and applies a day when the watermark
passes its end.  Writing an end-of-input marker (:func:`write_end_marker`)
into the control folder moves the watermark past everything and flushes
what is pending.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sitegauge.functions.time import utc_date
from sitegauge.operators.validation import CONTACT_FORM, payload, with_errors
from sitegauge.plans.contact import intake_report
from sitegauge.plans.ingest import KNOWN_EVENT_TYPES
from sitegauge.sources.delivery import deliver
from sitegauge.sources.tables import CONTACT_SUBMISSIONS, INTERACTIONS, STORAGE_WRITES
from sitegauge.sources.versioned import MergedTable, newest_rows
from sitegauge.streaming.rules import Rule

END_OF_INPUT = "__end_of_input__"
END_EVENT_ID = -1
# Far enough ahead that the watermark passes every real event, yet inside the
# range of pandas nanosecond timestamps.
END_TS = "2200-01-01 00:00:00"
DEFAULT_DELAY = "30 days"
VISITOR_SHARDS = 32  # parts of a day's visitors that are counted apart
#: what daily counts are kept by
COUNTED_BY = ["day", "event_type", "shard"]


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files: int | None = 1) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest first (None: all new files at once)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def event_stream(spark: SparkSession, folder: str, control: str | None = None,
                 max_files: int | None = 1) -> DataFrame:
    """The interaction log as a stream, plus the control folder's markers if given."""
    events = read_stream(spark, folder, INTERACTIONS, max_files)
    if control:
        events = events.unionByName(read_stream(spark, control, INTERACTIONS, max_files))
    return events


def write_end_marker(spark: SparkSession, control: str) -> None:
    """Drop the end-of-input marker event into ``control``."""
    row = spark.createDataFrame(
        [(END_EVENT_ID, None, END_OF_INPUT, None, None, None, END_OF_INPUT, None, None, None,
          None)],
        "event_id long, visitor_id long, session_id string, page_id long, ts string, "
        "received_at string, event_type string, target string, value string, ratio double, "
        "props string")
    marker = row.select(*[
        (F.lit(END_TS).cast("timestamp") if f.name in ("ts", "received_at")
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in INTERACTIONS.fields])
    marker.coalesce(1).write.mode("append").parquet(control)


def _to_us(series: pd.Series) -> pd.Series:
    return pd.to_datetime(series, utc=True).astype("int64") // 1000


def _event_rows(pdf: pd.DataFrame) -> list[dict]:
    def texts(name: str) -> list[str | None]:
        return pdf[name].astype(object).where(pdf[name].notna(), None).tolist()

    columns = zip(pdf["event_id"].tolist(), pdf["visitor_id"].tolist(), _to_us(pdf["ts"]).tolist(),
                  pdf["event_type"].tolist(), texts("target"), texts("value"))
    return [{"event_id": e, "visitor_id": v, "ts_us": ts, "event_type": kind, "target": target, "value": value}
            for e, v, ts, kind, target, value in columns]


def run_available(stream: DataFrame, sink: str, checkpoint: str,
                  partition_by: list[str] | None = None) -> None:
    """Process everything available now into a Parquet file sink, then stop."""
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_batches(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``foreachBatch(handler)``, then stop."""
    (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
     .outputMode(output_mode).trigger(availableNow=True).start().awaitTermination())


# -- first arrivals -----------------------------------------------------------------------------

def first_arrivals(events: DataFrame, event_type: str, threshold: float,
                   forget_after: str | None = None) -> DataFrame:
    """One row per (visitor, target), emitted on its first qualifying arrival.

    The de-duplication state remembers every emitted key, so a key never
    fires again, also across restarts.  With ``forget_after`` (an interval such as
    ``90 days``) keys are dropped once the event time is so far past them, which
    bounds the state; a later arrival of the same key then fires again.
    """
    qualifying = events.filter((F.col("event_type") == event_type) & F.col("target").isNotNull()
                               & (F.col("ratio") >= threshold))
    keys = ["visitor_id", "target"]
    first = (qualifying.withWatermark("ts", forget_after).dropDuplicatesWithinWatermark(keys)
             if forget_after else qualifying.dropDuplicates(keys))
    return first.select(*keys, F.col("ts").alias("first_ts"), F.col("event_id").alias("first_event_id"))


# -- ingestion ------------------------------------------------------------------------------------

def ingest_streams(events: DataFrame, delay: str = DEFAULT_DELAY) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) streams: replays dropped within the watermark."""
    known = F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    base = events.withWatermark("ts", delay).filter(F.col("event_type") != END_OF_INPUT)
    clean = (base.filter(known).dropDuplicatesWithinWatermark(["event_id"])
             .withColumn("event_date", utc_date("ts")))
    quarantine = (base.filter(~known).dropDuplicatesWithinWatermark(["event_id"])
                  .withColumn("event_date", utc_date("ts"))
                  .withColumn("reason", F.lit("unknown_event_type")))
    return clean, quarantine


# -- tables kept current by foreachBatch ----------------------------------------------------------

def changelog(spark: SparkSession, folder: str, keys: list[str]) -> MergedTable:
    """The newest row of every key, from the rows that micro-batches report as changed.

    Earlier batches are compacted, so reading costs what the table holds, not its history.
    """
    return MergedTable(spark, folder, {"rows": newest_rows(keys, ["batch_id"])})


def preference_updates(writes: DataFrame) -> DataFrame:
    """Current (visitor, key) preferences, emitted for keys that changed (update mode)."""
    winner = F.max(F.struct("written_at", "write_id", "value")).alias("_w")
    return (writes.groupBy("visitor_id", "storage_key").agg(winner)
            .select("visitor_id", "storage_key", F.col("_w.value").alias("value"),
                    F.col("_w.written_at").alias("written_at")))


def changelog_writer(table: MergedTable):
    """foreachBatch handler that adds each batch to ``table`` once, also when it is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.append({"rows": batch.withColumn("batch_id", F.lit(batch_id).cast("long"))}, batch_id)
    return write


def daily_activity_stream(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    return (events.withWatermark("ts", delay).filter(F.col("event_type") != END_OF_INPUT)
            .dropDuplicatesWithinWatermark(["event_id"])
            .select("event_id", "visitor_id", "ts", "event_type"))


def intake_writer(folder: str, transport):
    """foreachBatch handler: validate, deliver once and report each new submission.

    Outcomes and report are saved per batch id, so a repeated batch sends only
    what has no saved outcome, and no batch reads those of others.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        split = with_errors(batch, CONTACT_FORM).persist()
        payloads = split.filter(F.col("accepted")).select(
            "submission_id", payload(CONTACT_FORM).alias("payload"))
        outcomes = deliver(payloads, transport, f"{folder}/outcomes/batch_id={batch_id}")
        report = intake_report(split.select("submission_id", "accepted"), payloads, outcomes)
        report.write.mode("overwrite").parquet(f"{folder}/report/batch_id={batch_id}")
        split.unpersist()
    return write


def submission_stream(spark: SparkSession, folder: str, max_files: int | None = 1) -> DataFrame:
    """Submissions as they arrive, one per submission_id across micro-batches."""
    subs = read_stream(spark, folder, CONTACT_SUBMISSIONS, max_files)
    return subs.dropDuplicates(["submission_id"]).select("submission_id", "name", "email",
                                                         "message")


def storage_stream(spark: SparkSession, folder: str, max_files: int | None = 1) -> DataFrame:
    return read_stream(spark, folder, STORAGE_WRITES, max_files)


# -- pending events spread over time buckets ------------------------------------------------------

BUCKET_SECONDS = 3600
SLICES = 60  # of a bucket, applied one at a time
DAY_SECONDS, DAY_SLICES = 86_400, 1
VISITOR_GROUPS = 64  # whose pending events are kept together
HELD_EVENTS = 50_000  # of a group in memory, before they are written to its state


class BucketedFold(StatefulProcessor):
    """Per group of visitors: pending events kept per time bucket, applied when a bucket closes.

    A micro-batch adds its events as new entries of a map state, one for each slice
    of a bucket, and leaves earlier entries alone; ``parts`` counts the entries of
    every slice.  An event-time timer fires at the bucket's end, when it can receive no
    more events.  Its slices are then applied one after the other, in ``(ts, event_id)``
    order, and dropped.  Timers fire in time order, so buckets are applied in order.
    One slice is in memory at a time, and only the fold states of the group's visitors stay
    behind, without those that are as at the start.  Replays are copies, so they wait beside
    their event and are skipped there; those that arrive after it was applied are older than
    the watermark and never get here.

    The first timer of a micro-batch applies all buckets of its group that have ended, so
    the fold states of the visitors are read and written once, not for every bucket.

    Every entry, timer and returned table has a cost of its own, whatever it holds.  Visitors
    have few events a day, so those of many visitors share them, and buckets of one slice
    share the returned tables.
    """

    def __init__(self, rule: Rule, bucket_seconds: int = BUCKET_SECONDS, slices: int = SLICES):
        self.rule = rule
        self.slices = slices
        self.bucket_ms = bucket_seconds * 1000
        self.slice_us = max(self.bucket_ms * 1000 // slices, 1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending_parts", "slice long, part int", "events string")
        self.parts = handle.getMapState("parts", "bucket long", "counts string")
        self.fold = handle.getValueState("fold", "by_visitor string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held: list[dict] = []
        for pdf in rows:
            held.extend(_event_rows(pdf[pdf["event_type"] != END_OF_INPUT]))
            if len(held) >= HELD_EVENTS:
                self._keep(held)
                held = []
        self._keep(held)
        return iter([])

    def _keep(self, arrived: list[dict]) -> None:
        buckets: dict[int, dict[int, list[dict]]] = {}
        for e in arrived:
            slices = buckets.setdefault(e["ts_us"] // 1000 // self.bucket_ms, {})
            slices.setdefault(e["ts_us"] // self.slice_us, []).append(e)
        for bucket, slices in buckets.items():
            if self.parts.containsKey((bucket,)):
                counts = json.loads(self.parts.getValue((bucket,))[0])
            else:
                counts = {}
                self.handle.registerTimer((bucket + 1) * self.bucket_ms)
            for k, events in slices.items():
                part = counts.get(str(k), 0)
                self.pending.updateValue((k, part), (json.dumps(events),))
                counts[str(k)] = part + 1
            self.parts.updateValue((bucket,), (json.dumps(counts),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        if not self.parts.containsKey((end // self.bucket_ms - 1,)):
            return  # applied together with an earlier bucket
        if timerValues:
            end = max(end, timerValues.getCurrentWatermarkInMs())
            ended = sorted(bucket for bucket, in self.parts.keys() if (bucket + 1) * self.bucket_ms <= end)
        else:
            ended = [end // self.bucket_ms - 1]
        states = json.loads(self.fold.get()[0]) if self.fold.exists() else {}
        out: list[dict] = []
        for bucket in ended:
            for rows in self._applied(bucket, states):
                out.extend(rows)
                if out and (self.slices > 1 or len(out) >= HELD_EVENTS):
                    yield self._frame(out)
                    out = []
        if out:
            yield self._frame(out)
        start = self.rule.initial()
        self.fold.update((json.dumps({v: state for v, state in states.items() if state != start}),))

    def _applied(self, bucket: int, states: dict[str, dict]) -> Iterator[list[dict]]:
        """What the events of each slice of a bucket give; changes ``states`` and drops the events."""
        counts = json.loads(self.parts.getValue((bucket,))[0])
        for k in sorted(map(int, counts)):
            events = []
            for part in range(counts[str(k)]):
                events.extend(json.loads(self.pending.getValue((k, part))[0]))
                self.pending.removeKey((k, part))
            events.sort(key=lambda e: (e["ts_us"], e["event_id"]))
            out, last = [], None
            for e in events:
                replayed, last = e["event_id"] == last, e["event_id"]
                if not replayed and self.rule.accepts(e["event_type"], e["target"]):
                    state = states.setdefault(str(e["visitor_id"]), self.rule.initial())
                    out.extend(self.rule.apply(state, e))
            yield out
        self.parts.removeKey((bucket,))

    def _frame(self, out: list[dict]) -> pd.DataFrame:
        pdf = pd.DataFrame(out, columns=self.rule.output_schema.fieldNames())
        for f in self.rule.output_schema.fields:
            if isinstance(f.dataType, T.TimestampType):
                pdf[f.name] = pd.to_datetime(pdf[f.name], unit="us")
        return pdf

    def close(self) -> None:
        pass


def ordered_fold_bucketed(events: DataFrame, rule: Rule, delay: str = DEFAULT_DELAY,
                          bucket_seconds: int = DAY_SECONDS, slices: int = DAY_SLICES) -> DataFrame:
    """Apply ``rule`` to each visitor's events in event-time order, incrementally.

    Replays are dropped within the watermark; events wait per (group of visitors, time
    bucket) until the watermark has passed the bucket, one day unless told otherwise.
    ``transformWithStateInPandas`` needs the RocksDB state store, which
    ``sitegauge.session.configure`` sets.
    """
    end = F.col("event_type") == END_OF_INPUT
    wanted = end | (F.col("event_type").isin(*rule.event_types) & F.col("visitor_id").isNotNull())
    # pandas would round all visitor ids of a table in which one is null, as the marker's is
    prepared = (events.withWatermark("ts", delay)
                .filter(wanted)
                .select(F.pmod(F.xxhash64("visitor_id"), F.lit(VISITOR_GROUPS)).alias("visitor_group"), "event_id",
                        F.coalesce("visitor_id", F.lit(0)).alias("visitor_id"), "ts", "event_type", "target", "value"))
    return prepared.groupBy("visitor_group").transformWithStateInPandas(
        BucketedFold(rule, bucket_seconds, slices), rule.output_schema, "Append", "EventTime")


class DailyCounts(StatefulProcessor):
    """Per (day, event type, part of the visitors): the event count and the visitors seen.

    Visitors are sorted numbers in one value, so a micro-batch reads and writes the state
    of a key once, however many visitors it brings.  A busy day's visitors are spread over
    the values of all parts.  Each micro-batch adds its new events and emits the updated
    counts of the keys it touched.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "events long, visitors binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        day, event_type, shard = key
        events, known = self.seen.get() if self.seen.exists() else (0, b"")
        visitors = [np.frombuffer(known, np.int64)]
        for pdf in rows:
            events += len(pdf)
            visitors.append(pdf["visitor_id"].dropna().astype("int64").unique())
        found = np.unique(np.concatenate(visitors))
        self.seen.update((events, found.tobytes()))
        yield pd.DataFrame({"day": [day], "event_type": [event_type], "shard": [shard],
                            "events": [events], "visitors": [len(found)]})

    def close(self) -> None:
        pass


DAILY_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("event_type", T.StringType()),
    T.StructField("shard", T.LongType()), T.StructField("events", T.LongType()), T.StructField("visitors", T.LongType()),
])


def daily_counts_stream(events: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per-day, per-type event and distinct-visitor counts, updated as events arrive.

    Replays are dropped within the watermark; the counts of every (day,
    type) a micro-batch touches are re-emitted (update mode), late rows
    included.  Visitors are split over shards, so a busy day is counted by many
    tasks; :func:`daily_counts` adds them up.  Needs the RocksDB state store,
    like :func:`ordered_fold_bucketed`.
    """
    fresh = daily_activity_stream(events, delay).select(
        utc_date("ts").alias("day"), "event_type", "visitor_id",
        F.pmod(F.xxhash64("visitor_id"), F.lit(VISITOR_SHARDS)).alias("shard"))
    return fresh.groupBy("day", "event_type", "shard").transformWithStateInPandas(
        DailyCounts(), DAILY_COUNTS, "Update", "None")


def daily_counts(table: MergedTable) -> DataFrame:
    """Current counts per (day, event type) from the saved updates of all shards."""
    return (table.read("rows").groupBy("day", "event_type")
            .agg(F.sum("events").alias("events"), F.sum("visitors").alias("visitors")))
