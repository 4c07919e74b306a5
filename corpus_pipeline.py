"""Prepare a document table for training: five stages, each a filter, an edit or an encoding.

Low-quality documents go first, so that later stages have less to do; one document
of each near-duplicate group stays; secrets are masked in the text; sources are mixed
to their target weights, which repeats documents of small sources; and the result is
encoded.  Every stage gets what the one before returned.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import sitegauge
from sitegauge.llm import near_duplicates, quality_model, secret_scans, segmentation, source_mixing, tables
from sitegauge.llm.pieces import default_model
from sitegauge.session import work_root

# Python workers may start where the package can't be imported
cloudpickle.register_pickle_by_value(sitegauge)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a language model of trusted text does not reject."""
    return quality_model.QualityModel(docs, tables.read(spark, root, "labels")).accepted(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, rows without an id last.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    number = max(docs.columns, key=len) + "_"  # longer than any name of the documents, so it clashes with none
    rows = tables.cut(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(number), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", number)
    first = (groups.join(rows.select(number, "doc_id"), number)
             .groupBy("component_id").agg(F.min(order)[number].alias(number)))
    copies = groups.join(first, number, "left_anti").select(number)
    return rows.join(copies, number, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    return secret_scans.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix reads them: all once, those of small sources up to twice."""
    plan = source_mixing.plan_sources(source_mixing.counted(docs))
    return source_mixing.mix(docs, plan).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids of every text, with the next-best segmentations."""
    return segmentation.encode(docs, default_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the data folder ``root``, each written as Parquet and read again.

    The tables lie in a folder of this run's own under the session's work folder.
    """
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4()}"
    docs = tables.read(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
