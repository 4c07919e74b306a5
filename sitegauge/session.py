"""Session settings the jobs rely on, and the shared work folder.

The jobs assume UTC session time (event days are UTC dates), adaptive query
execution (partition coalescing and skew-join splitting at run time) and
Arrow for the Python page scan.  :func:`configure` applies those to an
existing session; :func:`local_session` builds a small local session for
command-line runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # page bodies reach hundreds of kilobytes: keep Arrow batches to the
    # Python page scan small enough to hold in a worker
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streams with per-visitor state need this store from their first run on
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for command-line runs and tests (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sitegauge")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_root(spark: SparkSession, path: str | None = None) -> str:
    """Shared folder for job outputs, checkpoints and saved state.

    An explicit ``path`` wins; otherwise the cluster's ``spark.checkpoint.dir``
    (or the checkpoint folder the application set on its context) is used, so
    every executor sees the same folder.  There is deliberately no fallback
    to a machine-local temporary folder.
    """
    if path:
        return path.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "no work folder: pass a path or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/")
