"""Connected components of a table of links, found without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm.tables import cut


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``id, component``: the smallest id reachable from every id that has a link.

    Each round gives an id the smallest label among its neighbours, then the
    label of that label, so chains shorten by half at least.  Labels are saved
    after every round.  Ids without a link are absent from the result.
    """
    edges = links.select(F.col(first).alias("id"), F.col(second).alias("other")).where("id != other")
    edges = cut(edges.union(edges.select("other", "id")).distinct())
    labels = edges.groupBy("id").agg(F.min("other").alias("low")).select(
        "id", F.least("id", "low").alias("component"), F.lit(True).alias("moved"))
    labels = cut(labels)
    while not labels.where("moved").isEmpty():
        heard = (edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
                 .groupBy("id").agg(F.min("component").alias("near")))
        lower = cut(labels.join(heard, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")))
        ahead = lower.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = cut(lower.join(ahead, "component").select(
            "id", F.col("next").alias("component"), (F.col("next") != F.col("before")).alias("moved")))
    return labels.select("id", "component")
