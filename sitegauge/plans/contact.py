"""Contact-form jobs: validation, payloads, delivery, status and delivery-log reports.

Submissions can arrive twice as exact copies (double posts); every job
counts one submission per ``submission_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.time import ordering_key, utc_date
from sitegauge.operators.validation import (CONTACT_FORM, field_error, field_errors, payload,
                                            with_errors)
from sitegauge.plans.pages import FORM_CONTROLS, form_rules_frame
from sitegauge.session import work_root
from sitegauge.sources import storage
from sitegauge.sources.delivery import ScriptedTransport, deliver
from sitegauge.sources.page_scan import scan_pages
from sitegauge.sources.tables import read_table
from sitegauge.sources.versioned import MergedTable, newest_rows

FIELDS = ["submission_id", "name", "email", "message"]


def submissions(spark: SparkSession, root: str) -> DataFrame:
    """One row per submission_id (double posts are exact copies)."""
    df = read_table(spark, root, "contact_submissions").select(*FIELDS, "page_id")
    return df.dropDuplicates(["submission_id"])


def validate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field errors of each submission: at most one per field, required before type."""
    return field_errors(submissions(spark, root), "submission_id", CONTACT_FORM)


VALIDATE_FIELDS_SQL = r"""
WITH s AS (SELECT DISTINCT submission_id, name, email, message FROM contact_submissions),
z AS (SELECT submission_id, regexp_replace(name, '[\r\n]', '', 'g') AS name,
             regexp_replace(regexp_replace(email, '[\r\n]', '', 'g'),
                            '^[\t\n\f\r ]+|[\t\n\f\r ]+$', '', 'g') AS email,
             message FROM s)
SELECT submission_id, 'name' AS field, 'required' AS code FROM z WHERE name IS NULL OR name = ''
UNION ALL
SELECT submission_id, 'email',
       CASE WHEN email IS NULL OR email = '' THEN 'required' ELSE 'type' END FROM z
WHERE email IS NULL OR email = '' OR NOT regexp_full_match(email,
  '[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*')
UNION ALL
SELECT submission_id, 'message', 'required' FROM z WHERE message IS NULL OR message = ''
"""


def split_frame(spark: SparkSession, root: str) -> DataFrame:
    return with_errors(submissions(spark, root), CONTACT_FORM)


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Every submission once, accepted or rejected with all its field errors."""
    return split_frame(spark, root).select("submission_id", "accepted", "errors")


SPLIT_VALID_SQL = (
    "WITH e AS (" + VALIDATE_FIELDS_SQL + "), "
    "s AS (SELECT DISTINCT submission_id FROM contact_submissions) "
    "SELECT s.submission_id, count(e.field) = 0 AS accepted, "
    "coalesce(list_sort(list(e.field || ':' || e.code) FILTER (WHERE e.field IS NOT NULL)), []) "
    "AS errors FROM s LEFT JOIN e ON e.submission_id = s.submission_id GROUP BY s.submission_id")


def payload_frame(spark: SparkSession, root: str) -> DataFrame:
    return (split_frame(spark, root).filter(F.col("accepted"))
            .select("submission_id", payload(CONTACT_FORM).alias("payload")))


def to_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted submissions trimmed and serialized as the JSON body the form posts."""
    return payload_frame(spark, root)


def _outcome_folder(spark: SparkSession, job: str, root: str) -> str:
    return storage.job_folder(work_root(spark), job, root) + "/outcomes"


def deliver_payloads(spark: SparkSession, root: str, transport=None,
                     path: str | None = None) -> DataFrame:
    """Send each accepted payload once (1500 ms deadline, no retry); outcomes saved first."""
    transport = transport or ScriptedTransport()
    path = path or _outcome_folder(spark, "deliver", root)
    return deliver(payload_frame(spark, root), transport, path)


def contact_intake(spark: SparkSession, root: str, transport=None,
                   path: str | None = None) -> DataFrame:
    """Validate, serialize and deliver every submission once; report each one's status."""
    transport = transport or ScriptedTransport()
    path = path or _outcome_folder(spark, "contact_intake", root)
    split = split_frame(spark, root)
    payloads = split.filter(F.col("accepted")).select(
        "submission_id", payload(CONTACT_FORM).alias("payload"))
    outcomes = deliver(payloads, transport, path)
    return intake_report(split.select("submission_id", "accepted"), payloads, outcomes)


def intake_report(split: DataFrame, payloads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status per submission from acceptance, payloads and saved outcomes."""
    df = (split.join(payloads, "submission_id", "left")
          .join(outcomes.select("submission_id", "ok", "http_status"), "submission_id", "left"))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(F.col("ok").isNull(), F.lit("sending"))
              .when(F.col("ok"), F.lit("sent"))
              .otherwise(F.lit("failed")))
    return df.select("submission_id", status.alias("status"),
                     F.when(F.col("accepted"), F.col("http_status")).alias("http_status"),
                     F.when(F.col("accepted"), F.col("payload")).alias("payload"))


# -- the previous sender's delivery log ---------------------------------------------

def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per submission: attempt count and the latest attempt by (attempted_at, attempt_id)."""
    key = ordering_key("attempted_at", "attempt_id")
    return attempts.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max_by("http_status", key).alias("last_status"))


def status_from_log(split: DataFrame, summary: DataFrame) -> DataFrame:
    df = split.join(summary, "submission_id", "left")
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(F.col("attempts").isNull(), F.lit("sending"))
              .when(F.col("last_status").between(200, 299), F.lit("sent"))
              .otherwise(F.lit("failed")))
    return df.select("submission_id", status.alias("status"),
                     F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                     "last_attempt_at")


def submission_status(spark: SparkSession, root: str) -> DataFrame:
    """Every submission labelled rejected, sending, sent or failed from the delivery log."""
    split = split_frame(spark, root).select("submission_id", "accepted")
    summary = attempt_summary(read_table(spark, root, "delivery_attempts"))
    return status_from_log(split, summary)


SUBMISSION_STATUS_SQL = (
    "WITH e AS (" + VALIDATE_FIELDS_SQL + "), "
    "s AS (SELECT DISTINCT submission_id FROM contact_submissions), "
    "a AS (SELECT submission_id, count(*) AS attempts, max(attempted_at) AS last_attempt_at, "
    "      arg_max_null(http_status, (attempted_at, attempt_id)) AS last_status "
    "      FROM delivery_attempts GROUP BY submission_id) "
    "SELECT s.submission_id, "
    "CASE WHEN s.submission_id IN (SELECT submission_id FROM e) THEN 'rejected' "
    "     WHEN a.attempts IS NULL THEN 'sending' "
    "     WHEN a.last_status BETWEEN 200 AND 299 THEN 'sent' ELSE 'failed' END AS status, "
    "coalesce(a.attempts, 0) AS attempts, a.last_attempt_at "
    "FROM s LEFT JOIN a ON a.submission_id = s.submission_id")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per field and error code, with their share of all submissions."""
    errors = validate_fields(spark, root)
    total = (read_table(spark, root, "contact_submissions")
             .agg(F.count_distinct("submission_id").alias("_total")))
    per_code = errors.groupBy("field", "code").agg(
        F.count_distinct("submission_id").alias("submissions"))
    return (per_code.crossJoin(F.broadcast(total))
            .select("field", "code", "submissions",
                    (F.col("submissions") / F.col("_total")).alias("share")))


REJECTION_SUMMARY_SQL = (
    "SELECT field, code, count(DISTINCT submission_id) AS submissions, "
    "count(DISTINCT submission_id) / (SELECT count(DISTINCT submission_id) "
    "FROM contact_submissions) AS share FROM (" + VALIDATE_FIELDS_SQL + ") GROUP BY field, code")


def resend_queue(spark: SparkSession, root: str) -> DataFrame:
    """Accepted submissions whose last attempt failed or that were never attempted.

    Status and payload come from one validated copy of the submissions.
    """
    split = split_frame(spark, root)
    summary = attempt_summary(read_table(spark, root, "delivery_attempts"))
    status = (status_from_log(split.select("submission_id", "accepted"), summary)
              .filter(F.col("status").isin("failed", "sending")))
    payloads = split.filter(F.col("accepted")).select(
        "submission_id", payload(CONTACT_FORM).alias("payload"))
    return (status.join(payloads, "submission_id", "inner")
            .select("submission_id", "status", "attempts", "payload"))


def _nearest_rank(values: DataFrame, group: list[str], value: str,
                  quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group without collecting a group.

    Values are first counted per (group, value), which partial aggregation
    does map-side; the cumulative counts then run over distinct values only,
    so a busy group costs its number of distinct values, not its rows.
    """
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(value)
    cum = (hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group))))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(q)), F.col(value)))
             .alias(name) for name, q in quantiles.items()]
    return cum.groupBy(*group).agg(*picks)


def delivery_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: attempts, successes, unanswered attempts, exact p50/p95 latency."""
    log = read_table(spark, root, "delivery_attempts").withColumn(
        "day", utc_date("attempted_at"))
    counts = log.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status").between(200, 299), F.lit(1))).alias("ok_attempts"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("no_answer"))
    pct = _nearest_rank(log.filter(F.col("elapsed_ms").isNotNull()), ["day"], "elapsed_ms",
                        {"p50_ms": 0.5, "p95_ms": 0.95})
    return (counts.join(pct, "day", "left")
            .select("day", "attempts", "ok_attempts", "no_answer", "p50_ms", "p95_ms"))


DELIVERY_LATENCY_DAILY_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', attempted_at) AS DATE) AS day FROM delivery_attempts),
c AS (SELECT day, count(*) AS attempts,
             count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok_attempts,
             count(*) FILTER (WHERE http_status IS NULL) AS no_answer FROM d GROUP BY day),
r AS (SELECT day, elapsed_ms, row_number() OVER (PARTITION BY day ORDER BY elapsed_ms) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM d WHERE elapsed_ms IS NOT NULL),
p AS (SELECT day, min(elapsed_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
             min(elapsed_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms FROM r GROUP BY day)
SELECT c.day, attempts, ok_attempts, no_answer, p50_ms, p95_ms FROM c LEFT JOIN p USING (day)
"""


def approx_delivery_latency(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per response class (mergeable quantile sketches)."""
    log = read_table(spark, root, "delivery_attempts").filter(F.col("elapsed_ms").isNotNull())
    status = F.col("http_status")
    cls = (F.when(status.isNull(), F.lit("none"))
           .when(status.between(200, 299), F.lit("2xx"))
           .when(status.between(400, 499), F.lit("4xx"))
           .when(status.between(500, 599), F.lit("5xx"))
           .otherwise(F.lit("other")))
    pct = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    out = log.groupBy(cls.alias("status_class")).agg(F.count(F.lit(1)).alias("n"),
                                                     pct.alias("_p"))
    return out.select("status_class", "n", F.col("_p")[0].cast("long").alias("p50"),
                      F.col("_p")[1].cast("long").alias("p90"),
                      F.col("_p")[2].cast("long").alias("p99"))


# -- rules declared by each page's form ----------------------------------------------------------

def page_form_rules(pages: DataFrame) -> DataFrame:
    """Per page with contact-form controls: the first control of each contact field.

    One row per page with a struct ``<field>_rule`` (``required``, ``kind``)
    for ``name``, ``email`` and ``message``, NULL when the form lacks it, and
    ``has_form``, which is true.
    """
    controls = form_rules_frame(scan_pages(pages, {"controls": FORM_CONTROLS}))
    firsts = [F.min(F.when(F.col("field") == r.field, F.struct("pos", "required", "kind")))
              .alias(f"{r.field}_rule") for r in CONTACT_FORM]
    return controls.groupBy("page_id").agg(F.lit(True).alias("has_form"), *firsts)


def validate_by_page_form(spark: SparkSession, root: str) -> DataFrame:
    """Field errors by the rules declared on the form of the page each submission
    came from; pages without a contact form fall back to the default rules."""
    rules = page_form_rules(read_table(spark, root, "site_pages"))
    subs = submissions(spark, root).join(rules, "page_id", "left")
    has_form = F.coalesce("has_form", F.lit(False))
    codes = {}
    for r in CONTACT_FORM:
        rule = F.col(f"{r.field}_rule")
        required = F.when(has_form, F.coalesce(rule["required"], F.lit(False))) \
            .otherwise(F.lit(r.required))
        check_type = F.when(has_form, F.coalesce(rule["kind"] == "email", F.lit(False))) \
            .otherwise(F.lit(r.kind == "email"))
        if r.kind != "email":
            check_type = F.lit(False)
        present = F.when(has_form, rule.isNotNull()).otherwise(F.lit(True))
        codes[r.field] = field_error(F.col(r.field), r.kind, required, check_type, present)
    return field_errors(subs, "submission_id", CONTACT_FORM, codes)


# -- merging the delivery log in batches -----------------------------------------------------------

def attempt_table(spark: SparkSession, path: str) -> MergedTable:
    """What a status report needs of the delivery log, at ``path``, kept by batches of the log.

    ``latest`` has the last attempt of every submission, ``attempts`` the ids of all
    attempts, which only their count needs.
    """
    return MergedTable(spark, path, {
        "latest": newest_rows(["submission_id"], ["attempted_at", "attempt_id"]),
        "attempts": DataFrame.distinct})


def merge_status_batch(table: MergedTable, batch: DataFrame, number: int | None = None) -> None:
    """Merge one batch of the delivery log into the table.

    Attempts that the table has already change nothing, and batches may come in any order.
    """
    table.append({"latest": batch.select("submission_id", "attempted_at", "attempt_id", "http_status"),
                  "attempts": batch.select("submission_id", "attempt_id")}, number)


def status_table_view(table: MergedTable, submissions_df: DataFrame) -> DataFrame:
    """``submission_id, status, attempts, last_attempt_at`` of every submission, also without attempts.

    Attempts of unknown submissions stay in the table and count once their submission is there.
    """
    counts = table.read("attempts").groupBy("submission_id").agg(F.count("*").alias("attempts"))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(F.col("attempts").isNull(), F.lit("sending"))
              .when(F.col("http_status").between(200, 299), F.lit("sent"))
              .otherwise(F.lit("failed")))
    known = with_errors(submissions_df, CONTACT_FORM).select("submission_id", "accepted")
    return (known.join(counts, "submission_id", "left").join(table.read("latest"), "submission_id", "left")
            .select("submission_id", status.alias("status"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("attempted_at").alias("last_attempt_at")))
