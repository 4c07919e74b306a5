"""Contact submissions seen together with what their visitors did on the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.sequence import DEFAULT_BUCKET_SECONDS, Sequence
from sitegauge.operators.validation import posted_values, with_errors
from sitegauge.plans.events import (ORDER, REVEAL_THRESHOLD, billing_change_sequence,
                                    current_cadence_frame, first_exposure)
from sitegauge.sources.storage import write_table
from sitegauge.sources.tables import read_table


def lead_frame(submissions: DataFrame, interactions: DataFrame,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each submission with its visitor's history up to the moment it was submitted.

    The history is never expanded per submission.  Submissions take their place in
    the visitor's sequence of billing choices and first visits to pages, so one scan
    gives the cadence in force and the number of pages seen.  The sections a visitor
    ever revealed are few; each lead keeps those revealed by then.  Events at the
    moment of submission belong to the history.
    """
    choices = (interactions.filter((F.col("event_type") == "billing_click") & (F.col("value") != ""))
               .select("visitor_id", F.col("ts").alias("_t"), F.lit(0).alias("_rank"), F.col("event_id").alias("_id"),
                       F.col("value").alias("_cadence")))
    visits = (interactions.filter(F.col("page_id").isNotNull()).groupBy("visitor_id", F.col("page_id").alias("_id"))
              .agg(F.min("ts").alias("_t"))
              .select("visitor_id", "_t", F.lit(1).alias("_rank"), "_id", F.lit(None).cast("string").alias("_cadence")))
    moments = submissions.select("visitor_id", F.col("submitted_at").alias("_t"), F.lit(2).alias("_rank"),
                                 F.col("submission_id").alias("_id"), F.lit(None).cast("string").alias("_cadence"))
    seq = Sequence.build(choices.unionByName(visits).unionByName(moments), ["visitor_id"], ["_t", "_rank", "_id"],
                         bucket_seconds, dedupe=["_rank", "_id"])
    seen = (seq.scan(last_valid={"_chosen": F.col("_cadence")}, counts={"_pages": F.col("_rank") == 1}).df
            .filter(F.col("_rank") == 2).select(F.col("_id").alias("submission_id"), "_chosen", "_pages"))
    first = interactions.groupBy("visitor_id").agg(F.min("ts").alias("_first"))
    sections = (first_exposure(interactions, "reveal", REVEAL_THRESHOLD).groupBy("visitor_id")
                .agg(F.collect_list(F.struct("target", "first_ts")).alias("_sections")))
    revealed = F.filter("_sections", lambda s: s["first_ts"] <= F.col("submitted_at"))
    return (submissions.join(seen, "submission_id", "left").join(first, "visitor_id", "left")
            .join(sections, "visitor_id", "left")
            .select(*submissions.columns,
                    F.when(F.col("_first") <= F.col("submitted_at"), F.col("_first")).alias("first_event_ts"),
                    F.coalesce("_pages", F.lit(0)).cast("long").alias("pages"),
                    F.coalesce(F.array_sort(revealed["target"]), F.array().cast("array<string>")).alias("sections"),
                    F.coalesce("_chosen", F.lit("monthly")).alias("cadence")))


def lead_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every accepted submission as a sales lead, with its visitor's history, saved as a table."""
    posts = read_table(spark, root, "contact_submissions").dropDuplicates(["submission_id"])
    accepted = with_errors(posts).filter("accepted").select(
        "submission_id", "visitor_id", "submitted_at", *(value.alias(name) for name, value in posted_values()))
    return write_table(lead_frame(accepted, read_table(spark, root, "interactions")), "lead_export", root, path)


def pricing_to_contact_frame(interactions: DataFrame,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each session's cadence changes, and whether one of them came before its last form submission.

    The cadence carries over from the visitor's earlier sessions.
    """
    session = ["visitor_id", "session_id"]
    moment = F.struct(*ORDER)
    submit = F.when(F.col("event_type") == "form_submit", moment)
    sessions = interactions.groupBy(*session).agg(F.max(submit).alias("_submit"))
    where = interactions.filter(F.col("event_type") == "billing_click").select("event_id", "session_id").distinct()
    changes = (billing_change_sequence(interactions, bucket_seconds).df.join(where, "event_id")
               .groupBy(*session).agg(F.count("*").alias("changes"), F.min(moment).alias("_first")))
    asked = interactions.filter(F.col("event_type").isin("billing_click", "form_submit"))
    cadence = (current_cadence_frame(asked, bucket_seconds).filter(F.col("event_type") == "form_submit")
               .select(F.col("event_id").alias("submit_event_id"), F.col("current").alias("cadence")))
    return (sessions.withColumn("submit_event_id", F.col("_submit.event_id")).join(changes, session, "left")
            .join(cadence, "submit_event_id", "left")
            .select(*session, F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
                    F.coalesce(F.col("_first") < F.col("_submit"), F.lit(False)).alias("followed"),
                    "submit_event_id", "cadence"))


def pricing_to_contact(spark: SparkSession, root: str) -> DataFrame:
    """Whether a billing cadence change in a session was followed by a contact-form submission."""
    return pricing_to_contact_frame(read_table(spark, root, "interactions"))


PRICING_TO_CONTACT_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, session_id, ts, event_type, value FROM interactions),
c AS (SELECT *, lag(value, 1, 'monthly') OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS previous
      FROM e WHERE event_type = 'billing_click'),
s AS (SELECT visitor_id, session_id, arg_max(event_id, (ts, event_id)) AS submit_event_id, max((ts, event_id)) AS at
      FROM e WHERE event_type = 'form_submit' GROUP BY ALL),
k AS (SELECT visitor_id, session_id, count(*) AS changes, min((ts, event_id)) AS first
      FROM c WHERE value IS DISTINCT FROM previous GROUP BY ALL)
SELECT a.visitor_id, a.session_id, coalesce(k.changes, 0) AS changes, coalesce(k.first < s.at, false) AS followed,
       s.submit_event_id,
       CASE WHEN s.at IS NOT NULL THEN coalesce(
           (SELECT arg_max(b.value, (b.ts, b.event_id)) FROM e b WHERE b.visitor_id = a.visitor_id
            AND b.event_type = 'billing_click' AND b.value <> '' AND (b.ts, b.event_id) <= s.at), 'monthly') END AS cadence
FROM (SELECT DISTINCT visitor_id, session_id FROM e) a
LEFT JOIN s ON s.visitor_id = a.visitor_id AND s.session_id = a.session_id
LEFT JOIN k ON k.visitor_id = a.visitor_id AND k.session_id = a.session_id
"""


LEAD_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT submission_id, visitor_id, submitted_at FROM contact_submissions),
e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type, target, value, page_id, ratio FROM interactions)
SELECT s.submission_id, min(e.ts) AS first_event_ts, count(DISTINCT e.page_id) AS pages,
       coalesce(list_sort(list(DISTINCT e.target) FILTER (
           WHERE e.event_type = 'reveal' AND e.ratio >= 0.2 AND e.target IS NOT NULL)), []) AS sections,
       coalesce(arg_max(e.value, (e.ts, e.event_id)) FILTER (
           WHERE e.event_type = 'billing_click' AND e.value <> ''), 'monthly') AS cadence
FROM s LEFT JOIN e ON e.visitor_id = s.visitor_id AND e.ts <= s.submitted_at
GROUP BY s.submission_id, s.submitted_at
"""
