"""Declared schemas of the website tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a file whose
physical schema drifts (an extra column, a widened type) still loads with
the columns and types the jobs were written against, and Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

VISITORS = T.StructType([
    T.StructField("visitor_id", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("prefers_dark", T.BooleanType()),
    T.StructField("locale", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("country", T.StringType()),
])

INTERACTIONS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

STORAGE_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("storage_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

CONTACT_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("message", T.StringType()),
])

DELIVERY_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("submission_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("error", T.StringType()),
])

PLAN_PRICES = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("cadence", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("card_pos", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "site_pages": SITE_PAGES,
    "visitors": VISITORS,
    "interactions": INTERACTIONS,
    "storage_writes": STORAGE_WRITES,
    "contact_submissions": CONTACT_SUBMISSIONS,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "plan_prices": PLAN_PRICES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one website table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
