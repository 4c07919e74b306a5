"""Stored client preferences: compaction, theme resolution and theme at load.

The storage log is append-only and uploaded out of time order; the current
value of a key is its latest write by ``(written_at, write_id)``, and an
empty or NULL write clears the key but still wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.operators.sequence import BUCKET, DEFAULT_BUCKET_SECONDS, Sequence
from sitegauge.session import work_root
from sitegauge.sources.storage import job_folder
from sitegauge.sources.tables import read_table
from sitegauge.sources.versioned import MergedTable, newest_rows

THEME_KEY = "theme"


def latest_by_key(df: DataFrame, keys: list[str], order: list[str],
                  values: list[str]) -> DataFrame:
    """Last write wins per key, compared on ``order`` (NULL values win too).

    A grouped max over a struct led by the order columns: partial
    aggregation keeps a hot key from landing whole in one task.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    out = df.groupBy(*keys).agg(winner.alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values],
                      *[F.col(f"_w.{c}").alias(c) for c in order if c not in values])


def current_preference_frame(storage_writes: DataFrame) -> DataFrame:
    return latest_by_key(storage_writes, ["visitor_id", "storage_key"],
                         ["written_at", "write_id"], ["value"])


def current_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each visitor's stored key; a clearing write wins too."""
    df = current_preference_frame(read_table(spark, root, "storage_writes"))
    return df.select("visitor_id", "storage_key", "value", "written_at")


CURRENT_PREFERENCES_SQL = """
SELECT visitor_id, storage_key, arg_max_null(value, (written_at, write_id)) AS value,
       max(written_at) AS written_at
FROM storage_writes GROUP BY visitor_id, storage_key
"""


def _system_theme(prefers_dark: F.Column) -> F.Column:
    return F.when(F.coalesce(prefers_dark, F.lit(False)), F.lit("dark")).otherwise(F.lit("light"))


def resolve_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's theme: the stored one when non-empty, else the system preference."""
    visitors = read_table(spark, root, "visitors").select("visitor_id", "prefers_dark")
    stored = (current_preference_frame(read_table(spark, root, "storage_writes")
                                       .filter(F.col("storage_key") == THEME_KEY))
              .select("visitor_id", F.col("value").alias("stored")))
    df = visitors.join(stored, "visitor_id", "left")
    has_stored = F.col("stored").isNotNull() & (F.col("stored") != "")
    return df.select(
        "visitor_id",
        F.when(has_stored, F.col("stored")).otherwise(_system_theme(F.col("prefers_dark")))
        .alias("theme"),
        F.when(has_stored, F.lit("stored")).otherwise(F.lit("system")).alias("source"))


RESOLVE_PREFERENCES_SQL = """
WITH s AS (SELECT visitor_id, arg_max_null(value, (written_at, write_id)) AS stored
           FROM storage_writes WHERE storage_key = 'theme' GROUP BY visitor_id)
SELECT v.visitor_id,
       CASE WHEN s.stored <> '' THEN s.stored
            WHEN v.prefers_dark THEN 'dark' ELSE 'light' END AS theme,
       CASE WHEN s.stored <> '' THEN 'stored' ELSE 'system' END AS source
FROM visitors v LEFT JOIN s ON s.visitor_id = v.visitor_id
"""


def theme_at_load_frame(interactions: DataFrame, storage_writes: DataFrame,
                        visitors: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Theme applied at each page load, with every load writing its theme back.

    Loads and theme writes of a visitor form one sequence ordered by
    ``(time, kind, id)`` with loads before writes at the same instant, though a
    load sees the writes of its own instant.  What a load writes back is the
    theme it applied, so it changes nothing about the value of the latest write;
    it only makes the system preference, if that was applied, a stored theme.
    So a load needs the latest write and whether a load came after it.
    """
    loads = (interactions.filter(F.col("event_type") == "page_load")
             .select("visitor_id", F.col("ts").alias("_t"), F.lit(0).alias("_rank"),
                     F.col("event_id").alias("_id"), F.lit(None).cast("string").alias("value")))
    writes = (storage_writes.filter(F.col("storage_key") == THEME_KEY)
              .select("visitor_id", F.col("written_at").alias("_t"), F.lit(1).alias("_rank"),
                      F.col("write_id").alias("_id"), "value"))
    seq = Sequence.build(loads.unionByName(writes), ["visitor_id"], ["_t", "_rank", "_id"], bucket_seconds,
                         dedupe=["_rank", "_id"])
    instant = Window.partitionBy("visitor_id", BUCKET, "_t")
    same_write = F.max(F.when(F.col("_rank") == 1, F.struct("_id", "value"))).over(instant)
    written = F.when(F.col("_rank") == 1, F.struct("value"))
    s = seq.derive(seq.df.withColumn("_same", same_write)).scan(prev=["_rank"], last_valid={"_written": written})
    applied = s.df.filter(F.col("_rank") == 0).join(
        visitors.select("visitor_id", "prefers_dark"), "visitor_id", "left")
    same = F.col("_same").isNotNull()
    value = F.when(same, F.col("_same.value")).otherwise(F.col("_written.value"))
    stored = F.when(value != "", value)
    after_load = ~same & F.coalesce(F.col("_prev._rank") == 0, F.lit(False))
    return applied.select(
        F.col("_id").alias("event_id"), "visitor_id", F.col("_t").alias("ts"),
        F.coalesce(stored, _system_theme(F.col("prefers_dark"))).alias("theme"),
        F.when(stored.isNotNull() | after_load, F.lit("stored")).otherwise(F.lit("system")).alias("source"))


def theme_writebacks(loads_with_theme: DataFrame) -> DataFrame:
    """The storage writes that page loads make: their applied theme, at load time."""
    return loads_with_theme.select(
        "visitor_id", F.lit(THEME_KEY).alias("storage_key"), F.col("theme").alias("value"),
        F.col("ts").alias("written_at"), F.col("event_id").alias("load_event_id"), "source")


def stored_themes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Resolve the theme of every page load and write it back as the visitor's stored theme.

    The writes are saved as a Parquet table at ``path`` (by default a new folder
    under the session's work folder) and read from there.
    """
    path = path or f"{job_folder(work_root(spark), 'theme_writebacks', root)}/{uuid.uuid4().hex}"
    loads = theme_at_load_frame(read_table(spark, root, "interactions"),
                                read_table(spark, root, "storage_writes"),
                                read_table(spark, root, "visitors"))
    theme_writebacks(loads).write.parquet(path)
    return spark.read.parquet(path)


def theme_at_load(spark: SparkSession, root: str) -> DataFrame:
    """Colour theme applied at each page load (stored theme, else system preference)."""
    return stored_themes(spark, root).select(
        F.col("load_event_id").alias("event_id"), "visitor_id", F.col("written_at").alias("ts"),
        F.col("value").alias("theme"), "source")


THEME_AT_LOAD_SQL = """
WITH l AS (SELECT DISTINCT event_id, visitor_id, ts FROM interactions
           WHERE event_type = 'page_load'),
w AS (SELECT write_id, visitor_id, written_at, value FROM storage_writes
      WHERE storage_key = 'theme'),
lp AS (SELECT *, lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS pts FROM l),
lw AS (SELECT lp.*,
              (SELECT w.value FROM w WHERE w.visitor_id = lp.visitor_id AND w.written_at <= lp.ts
               ORDER BY w.written_at DESC, w.write_id DESC LIMIT 1) AS wv,
              (SELECT max(w.written_at) FROM w
               WHERE w.visitor_id = lp.visitor_id AND w.written_at <= lp.ts) AS wt
       FROM lp),
r AS (SELECT *, (wt IS NOT NULL AND (pts IS NULL OR wt >= pts)) OR (wt IS NULL AND pts IS NULL)
                AS is_root FROM lw),
k AS (SELECT *, last_value(CASE WHEN is_root THEN {'v': CASE WHEN wt IS NOT NULL AND wv <> ''
                                                          THEN wv END} END IGNORE NULLS)
                OVER (PARTITION BY visitor_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lr FROM r)
SELECT k.event_id, k.visitor_id, k.ts,
       coalesce(k.lr.v, CASE WHEN v.prefers_dark THEN 'dark' ELSE 'light' END) AS theme,
       CASE WHEN k.is_root AND k.lr.v IS NULL THEN 'system' ELSE 'stored' END AS source
FROM k LEFT JOIN visitors v ON v.visitor_id = k.visitor_id
"""


def preference_table(spark: SparkSession, path: str) -> MergedTable:
    """A table of current preferences at ``path``, kept by batches of storage writes.

    ``latest`` has the winning write of every (visitor, key), ``writes`` the ids of all
    writes, which only their count needs.
    """
    return MergedTable(spark, path, {
        "latest": newest_rows(["visitor_id", "storage_key"], ["written_at", "write_id"]),
        "writes": DataFrame.distinct})


def merge_preferences_batch(table: MergedTable, batch: DataFrame, number: int | None = None) -> None:
    """Merge one batch of storage writes into the table.

    Writes that the table has already change nothing, and batches may come in any order.
    """
    table.append({"latest": batch.select("visitor_id", "storage_key", "written_at", "write_id", "value"),
                  "writes": batch.select("visitor_id", "storage_key", "write_id")}, number)


def preference_table_view(table: MergedTable) -> DataFrame:
    """The table as reported: the winning write and the number of distinct writes."""
    keys = ["visitor_id", "storage_key"]
    counts = table.read("writes").groupBy(*keys).agg(F.count("*").alias("writes"))
    return table.read("latest").join(counts, keys).select(*keys, "value", "written_at", "write_id", "writes")


PREFERENCES_UPSERT_SQL = """
SELECT visitor_id, storage_key, arg_max_null(value, (written_at, write_id)) AS value,
       max(written_at) AS written_at, arg_max(write_id, (written_at, write_id)) AS write_id,
       count(DISTINCT write_id) AS writes
FROM storage_writes GROUP BY visitor_id, storage_key
"""


def theme_writebacks_job(spark: SparkSession, root: str) -> DataFrame:
    """Storage writes that page loads make when they persist the theme they applied."""
    return stored_themes(spark, root).drop("source")
