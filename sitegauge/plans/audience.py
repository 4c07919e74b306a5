"""Who the visitors are: consent, where they come from, and which contacts are the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.time import ordering_key
from sitegauge.operators.sequence import DEFAULT_BUCKET_SECONDS, Sequence
from sitegauge.operators.validation import posted_values, with_errors
from sitegauge.plans.events import REVEAL_THRESHOLD
from sitegauge.sources.storage import write_table
from sitegauge.sources.tables import read_table

CONSENT_KEY, GRANTED = "consent", "granted"


def consented_frame(interactions: DataFrame, storage_writes: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The events whose visitor's latest consent write at that time grants consent.

    Events and consent writes of a visitor form one sequence, so a single scan carries
    the latest write to every event.  A write at an event's own instant counts for it.
    """
    event = F.struct(*interactions.columns)
    write = F.struct("write_id", "value")
    events = interactions.select("visitor_id", F.col("ts").alias("_t"), F.lit(1).alias("_rank"),
                                 F.col("event_id").alias("_id"), event.alias("_event"))
    writes = storage_writes.filter(F.col("storage_key") == CONSENT_KEY).select(
        "visitor_id", F.col("written_at").alias("_t"), F.lit(0).alias("_rank"), F.col("write_id").alias("_id"),
        write.alias("_write"))
    seq = Sequence.build(events.unionByName(writes, allowMissingColumns=True), ["visitor_id"], ["_t", "_rank", "_id"],
                         bucket_seconds, dedupe=["_rank", "_id"])
    return (seq.scan(last_valid={"_latest": F.col("_write")}).df
            .filter((F.col("_rank") == 1) & (F.col("_latest.value") == GRANTED))
            .select("_event.*", F.col("_latest.write_id").alias("consent_write_id")))


def consented_interactions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The part of the interaction log that may be analysed, saved as a table."""
    kept = consented_frame(read_table(spark, root, "interactions"), read_table(spark, root, "storage_writes"))
    return write_table(kept, "consented_interactions", root, path)


CONSENTED_INTERACTIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM interactions),
w AS (SELECT visitor_id, written_at, arg_max_null(value, write_id) AS consent, max(write_id) AS consent_write_id
      FROM storage_writes WHERE storage_key = 'consent' GROUP BY visitor_id, written_at)
SELECT e.*, w.consent_write_id FROM e ASOF JOIN w ON e.visitor_id = w.visitor_id AND e.ts >= w.written_at
WHERE w.consent = 'granted'
"""


def referring_host(props: Column) -> Column:
    """The host in the ``ref`` address of a page load's properties; empty if there is none."""
    ref = F.variant_get(F.try_parse_json(props), "$.ref", "variant")
    address = F.when(F.schema_of_variant(ref) == "STRING", F.try_variant_get(ref, "$", "string"))
    authority = F.regexp_extract(address, r"(?is)^https?://([^/?#\\]*)", 1)
    return F.coalesce(F.lower(F.regexp_replace(authority, r"(?s)^.*@|:[0-9]*$", "")), F.lit(""))


def funnel_frame(interactions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per referring host: visitors, those who then saw the prices, and those who then sent an accepted form.

    Each step must come at or after the one before; every visitor counts by the page load they arrived with.
    """
    arrivals = (interactions.filter(F.col("event_type") == "page_load").groupBy("visitor_id")
                .agg(F.min("ts").alias("arrived"), F.min_by("props", ordering_key("ts", "event_id")).alias("props"))
                .select("visitor_id", "arrived", referring_host(F.col("props")).alias("source")))
    reveals = interactions.filter((F.col("event_type") == "reveal") & (F.col("target") == "pricing")
                                  & (F.col("ratio") >= REVEAL_THRESHOLD)).select("visitor_id", "ts")
    saw = (reveals.join(arrivals.select("visitor_id", "arrived"), "visitor_id").filter("ts >= arrived")
           .groupBy("visitor_id").agg(F.min("ts").alias("saw")))
    sent = (with_errors(submissions).filter("accepted AND visitor_id IS NOT NULL")
            .groupBy("visitor_id").agg(F.max("submitted_at").alias("sent")))
    return (arrivals.join(saw, "visitor_id", "left").join(sent, "visitor_id", "left")
            .groupBy("source").agg(F.count("*").alias("visitors"), F.count("saw").alias("saw_pricing"),
                                   F.count_if(F.col("sent") >= F.col("saw")).alias("leads")))


def acquisition_funnel(spark: SparkSession, root: str) -> DataFrame:
    """What each referring site brings: visitors, price views and contacts."""
    return funnel_frame(read_table(spark, root, "interactions"), read_table(spark, root, "contact_submissions"))


def people_frame(contacts: DataFrame, root: str) -> DataFrame:
    """``email, visitor_id, person_id`` for every pair of them in ``contacts``.

    Pairs with the same email or the same visitor are one person, also through
    others; ``person_id`` is the smallest submission id of the person.  Each round gives a
    pair the smallest number among its email's and its visitor's pairs, then the number
    that this submission's own pair has, so long chains shorten by half at least.
    Submissions of one pair are put together first, and every round is saved in the
    session's work folder, under a name made from the data folder ``root``.
    The joined tables grow with the contacts, so they are never broadcast.
    """
    def lowest(pairs: DataFrame, key: str) -> DataFrame:
        return pairs.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("person_id").alias(f"by_{key}")).hint("merge")

    pairs = write_table(contacts.groupBy("email", "visitor_id").agg(F.min("submission_id").alias("pair_id"))
                        .withColumn("person_id", F.col("pair_id")), "contact_people", root)
    moved = True
    while moved:
        near = pairs.join(lowest(pairs, "email"), "email", "left").join(
            lowest(pairs, "visitor_id"), "visitor_id", "left").select(
            "email", "visitor_id", "pair_id", F.col("person_id").alias("before"),
            F.least("person_id", "by_email", "by_visitor_id").alias("person_id"))
        near = write_table(near, "contact_people", root)
        ahead = near.select(F.col("pair_id").alias("person_id"), F.col("person_id").alias("ahead")).hint("merge")
        pairs = write_table(near.join(ahead, "person_id").select(
            "email", "visitor_id", "pair_id", "before", F.col("ahead").alias("person_id")), "contact_people", root)
        moved = not pairs.filter("person_id <> before").isEmpty()
        pairs = pairs.drop("before")
    return pairs.select("email", "visitor_id", "person_id")


def contact_people(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every accepted submission, and whether it was their first contact."""
    posts = read_table(spark, root, "contact_submissions").dropDuplicates(["submission_id"])
    email = F.translate(dict(posted_values())["email"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    contacts = with_errors(posts).filter("accepted").select(
        "submission_id", "visitor_id", "submitted_at", email.alias("email"))
    people = people_frame(contacts, root).withColumnRenamed("visitor_id", "_visitor").hint("merge")
    known = contacts.join(people, (contacts["email"] == people["email"])
                          & contacts["visitor_id"].eqNullSafe(people["_visitor"])).select(
        "submission_id", "submitted_at", contacts["email"], "person_id")
    first = known.groupBy("person_id").agg(
        F.min_by("submission_id", ordering_key("submitted_at", "submission_id")).alias("_first")).hint("merge")
    return known.join(first, "person_id").select(
        "submission_id", "email", "person_id", (F.col("submission_id") == F.col("_first")).alias("first_contact"))
