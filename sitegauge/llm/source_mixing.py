"""Mix sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 and 1 and
normalised: 1 keeps the shares, 0 gives every source the same weight.  The
exponent is found by bisection, as the one that flattens most while no source is
repeated more often than a limit, or as the largest that reaches a target entropy.
The budget is the smallest that reads every document at least once, so nothing is
dropped; smaller sources are read again until their share of the budget is full.

A source's documents lie in blocks by a hash of their id.  Every pass reads the
blocks in a new random order, and the documents of a block in a random order.
The last pass ends at the document where the budget is used up.

Tokens are runs of characters that are no white space.  Documents without any
appear once.  A null source is a source like others.  Rows that repeat an id
appear together, equally often.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm import tables

BLOCK_TOKENS = 1_000_000
#: exponents tried in one pass over the sources, and passes
TRIED, PASSES = 16, 5


def reading_place(epoch: str) -> Column:
    """Where a pass reads a document, from 0 to 1: its block's turn, then a random place inside.

    The turns of a pass are the blocks' numbers times an odd number, shifted,
    modulo their count, a power of two: an exact permutation without a join.
    """
    seed, count = F.xxhash64("source", epoch), F.col("blocks")
    step = F.pmod(seed, count).bitwiseOR(F.lit(1))
    turn = F.pmod(F.pmod(F.xxhash64("doc_id"), count) * step + F.pmod(F.xxhash64(seed), count), count)
    inside = F.shiftrightunsigned(F.xxhash64("doc_id", epoch, F.lit("place")), 11) / F.lit(float(2**53))
    return (turn + inside) / count


def find_exponent(shares: DataFrame, repeats: float | None = 2.0, entropy: float | None = None) -> float:
    """The exponent that meets the repetition limit or, if given, the target entropy (in nats).

    ``shares`` has the ``share`` of every source.  Each pass tries several
    exponents in one aggregation, which returns a fixed number of values.
    """
    low, high = 0.0, 1.0

    def narrowed(meets: Callable[[float, float, float, float, float], bool]) -> float:
        """The highest exponent tried for which ``meets`` holds."""
        nonlocal low, high
        for _ in range(PASSES):
            tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
            sums = [s for a in tried for s in (F.sum(F.pow("share", F.lit(a))),
                                               F.sum(F.pow("share", F.lit(a)) * F.log("share")))]
            least, most, *sums = shares.agg(F.min("share"), F.max("share"), *sums).first()
            good = [k for k, a in enumerate(tried) if meets(a, sums[2 * k], sums[2 * k + 1], least, most)]
            if not good:
                return tried[0]
            if good[-1] == TRIED:
                return tried[-1]
            low, high = tried[good[-1]], tried[good[-1] + 1]
        return low

    if entropy is not None:
        return narrowed(lambda a, total, logs, *_: math.log(total) - a * logs / total >= entropy)
    # repetition falls as the exponent rises: take the end of the last interval that is over the limit
    found = narrowed(lambda a, _, __, least, most: (most / least) ** (1 - a) > repeats)
    return high if found > 0 or high < 1 else found


def plan_sources(docs: DataFrame, repeats: float | None = 2.0, entropy: float | None = None) -> DataFrame:
    """How to read every source of ``docs`` (doc_id, source, n_tokens).

    Returns ``planned`` (the source), ``weight``, ``passes`` (a fraction: the last one is cut
    short), ``blocks`` and ``last``, the place where the last pass ends.
    """
    sums = tables.cut(docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    blocks = 1 << (total // BLOCK_TOKENS).bit_length()
    shares = sums.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    exponent = find_exponent(shares, repeats, entropy) if total else 1.0
    scale, most = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max("share")).first()
    passes = F.pow(F.lit(most or 1.0) / F.col("share"), F.lit(1 - exponent))
    planned = shares.select(
        F.col("source").alias("planned"), (F.pow("share", F.lit(exponent)) / F.lit(scale or 1.0)).alias("weight"),
        passes.alias("passes"), ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"),
        F.floor(passes).cast("int").alias("epoch"), F.lit(blocks).cast("long").alias("blocks"))
    same = F.col("source").eqNullSafe(F.col("planned"))

    # the last pass reads whole blocks, then documents of the block in which the rest is used up
    placed = (docs.join(planned, same).withColumn("place", reading_place("epoch"))
              .withColumn("turn", F.floor(F.col("place") * F.col("blocks"))))
    upto = Window.partitionBy("planned").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    sized = placed.groupBy("planned", "turn", "rest").agg(F.sum("n_tokens").alias("tokens"))
    ends = (sized.withColumn("read", F.sum("tokens").over(upto)).where("read > rest AND read - tokens <= rest")
            .select(F.col("planned").alias("cut"), F.col("turn").alias("last_turn"),
                    (F.col("rest") - F.col("read") + F.col("tokens")).alias("left")))
    inside = placed.join(ends, F.col("source").eqNullSafe(F.col("cut")) & (F.col("turn") == F.col("last_turn")))
    read = F.sum("n_tokens").over(Window.partitionBy("cut").orderBy("place"))
    last = (inside.withColumn("read", read).groupBy("cut", "last_turn", "blocks")
            .agg(F.max(F.when(F.col("read") <= F.col("left"), F.col("place"))).alias("last"))
            .select("cut", F.coalesce("last", F.col("last_turn") / F.col("blocks")).alias("last")))
    return tables.cut(planned.join(last, F.col("planned").eqNullSafe(F.col("cut")), "left").select(
        "planned", "weight", "passes", "blocks", F.coalesce("last", F.lit(0.0)).alias("last")))


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``docs`` as often as ``plan`` reads it.

    Returns each as ``row``, with ``epoch`` (the pass, from 0) and ``place`` (0 to
    1: read in this order, every stretch of the mix has the target weights).
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("planned")), "left")
    passes = F.coalesce("passes", F.lit(1.0))
    rows = (rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(passes).cast("int") - 1)))
            .withColumn("at", F.coalesce(reading_place("epoch"), F.lit(0.0))))
    whole = F.col("epoch") + 1 <= passes
    part = (passes - F.col("epoch")) / F.when(F.col("last") > 0, F.col("last"))  # the last pass fills what is left
    return rows.where(whole | (F.col("at") <= F.col("last"))).select(
        "row", "epoch", ((F.col("epoch") + F.when(whole, F.col("at")).otherwise(F.coalesce(F.col("at") * part, F.lit(0.0))))
                         / passes).alias("place"))


def counted(docs: DataFrame) -> DataFrame:
    """Id, source and number of tokens of every document."""
    return tables.cut(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
                                  .cast("long").alias("n_tokens")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The reading list of a mix of all documents in which no source is read more than twice."""
    docs = counted(tables.read(spark, root, "documents"))
    return mix(docs, plan_sources(docs)).select("row.*", "epoch", "place")
