"""Readers for the document tables and the cut that ends a long lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sitegauge.session import work_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder.

    Later steps read the saved rows, so a lost executor costs only its running
    tasks.  The folder is the one the session names in ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as Parquet in a new folder under the session's work folder.

    Unlike after :func:`cut`, the planner knows the size of what it reads back.
    """
    folder = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
