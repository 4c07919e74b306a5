"""Saved tables, and file-system checks through Spark's Hadoop configuration.

Works for any file system the cluster is configured for (HDFS, object
stores, local files), because it goes through the session's Hadoop
``FileSystem`` rather than Python's ``os`` module.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from sitegauge.session import work_root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one committed data file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", "."))
               for s in fs.listStatus(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def job_folder(base: str, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source`` under ``base``.

    Reruns over the same source land in the same folder, which is what
    makes saved outcomes and checkpoints resumable.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/sitegauge/{job}/{digest}"


def write_table(df: DataFrame, job: str, source: str, path: str | None = None) -> DataFrame:
    """``df`` saved as a Parquet table and read from there.

    The table lies at ``path``, by default in a new folder under the session's work folder.
    """
    spark = df.sparkSession
    path = path or f"{job_folder(work_root(spark), job, source)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
