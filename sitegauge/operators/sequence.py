"""Ordered per-key sequences that stay parallel when one key is huge.

Per-visitor state (the active billing cadence, whether the menu is open, the
open FAQ panel) is a left-to-right fold over that visitor's events.  A plain
``Window.partitionBy(visitor)`` puts each visitor in one task, and a single
synthetic visitor can hold a large share of the log.

:class:`Sequence` splits every key into time buckets and computes each scan
in two levels, the classic parallel prefix:

1. rows are hash-partitioned on ``(key, bucket)`` and scanned locally with
   windows over ``(key, bucket)``;
2. one summary row per ``(key, bucket)`` (map-side partially aggregated) is
   scanned over buckets with a window over ``key``; that table has one row
   per active bucket, not per event, so even the hottest key is small there;
3. the carried-in value of each bucket is joined back on ``(key, bucket)``,
   which the rows are already partitioned on, so only the small carry table
   moves.

Buckets are monotone in the leading order column, so bucket order agrees
with row order.  A bucket is an hour of a key's rows.  Where a sample shows
that one key has very many rows in an hour, the hour is cut at quantiles of
their times, so each bucket has about the same number of rows.

The supported scans are the ones the jobs need: the previous and next row,
the last non-NULL value so far, running counts, and any state whose change
over a whole bucket can be summarised in one row (:meth:`Sequence.inherit`).
A scan uses its input twice, for the bucket summaries and for the rows, and
both uses share one shuffle.  Every rule runs as one scan, so nothing has to be
saved between scans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence as Seq

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "_bkt"
DEFAULT_BUCKET_SECONDS = 3600
MOST_ROWS = 250_000      # rows of one key and hour from which on the hour is cut
SAMPLE = 0.01            # share of the rows that is counted for that
CUTS = 64                # buckets of such an hour
MOST_BUSY_HOURS = 10_000  # bounds the table of cuts, which every task gets


def busy_hours(df: DataFrame, part: Seq[str], micros: Column, hour: Column, most_rows: int,
               sample: float) -> DataFrame:
    """Hours in which one key has more than ``most_rows`` rows, with the times to cut them at.

    Rows are counted on a sample.  Should there be more than ``MOST_BUSY_HOURS``
    such hours, the busiest are cut; the others stay whole.
    """
    seen = df.sample(sample, seed=7) if sample < 1 else df
    quantiles = F.percentile_approx("_us", [k / CUTS for k in range(1, CUTS)])
    return (seen.select(*part, micros.alias("_us"), hour.alias("_hour")).groupBy(*part, "_hour")
            .agg(F.count("*").alias("_rows"), quantiles.alias("_cuts"))
            .where(F.col("_rows") > most_rows * sample).orderBy(F.desc("_rows")).limit(MOST_BUSY_HOURS)
            .drop("_rows"))


class Sequence:
    """A DataFrame viewed as ordered sequences per key, split into buckets."""

    def __init__(self, df: DataFrame, keys: Seq[str], order: Seq[str]):
        self.df = df
        self.keys = list(keys)
        self.order = list(order)

    def derive(self, df: DataFrame) -> "Sequence":
        """The same sequence over ``df``, a row-wise transformation of this one."""
        return Sequence(df, self.keys, self.order)

    @classmethod
    def build(cls, df: DataFrame, keys: Seq[str], order: Seq[str],
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              dedupe: Seq[str] | None = None, most_rows: int = MOST_ROWS,
              sample: float = SAMPLE) -> "Sequence":
        """Bucket ``df`` on its first order column (a timestamp) and
        partition it on ``(keys, bucket)``.

        ``dedupe`` names columns that identify exact copies (an event id);
        copies share their key and timestamp, hence their bucket, so the
        de-duplication runs inside the same partitioning without a shuffle
        of its own.  Rows without a key or a time are left out.
        """
        keys = list(keys)
        for column in (*keys, order[0]):
            df = df.where(F.col(column).isNotNull())  # as joins infer it: then both their sides share the shuffle
        micros = F.unix_micros(F.col(order[0]))
        hour = micros - F.pmod(micros, F.lit(bucket_seconds * 1_000_000))
        cuts = busy_hours(df, keys, micros, hour, most_rows, sample)
        cut = F.array_max(F.filter("_cuts", lambda time: time <= micros))
        out = (df.withColumn("_hour", hour).join(F.broadcast(cuts), [*keys, "_hour"], "left")
               .withColumn(BUCKET, F.greatest("_hour", cut)).drop("_hour", "_cuts")
               .where(F.col(BUCKET).isNotNull()).repartition(*keys, BUCKET))
        if dedupe:
            out = out.dropDuplicates([*keys, BUCKET, *dedupe])
        return cls(out, keys, order)

    # -- windows -----------------------------------------------------------
    def _row_window(self):
        return Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order)

    def _bucket_window(self):
        return Window.partitionBy(*self.keys).orderBy(BUCKET)

    # -- the scans ---------------------------------------------------------
    def inherit(self, df: DataFrame, summary: Seq[Column],
                carry: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
        """``df``, whose rows are this sequence's, with what each bucket inherits from those before.

        ``summary`` aggregates a bucket to one row.  ``carry`` turns the table of these rows
        into the inherited columns, with a window over the buckets of each key.
        """
        part = [*self.keys, BUCKET]
        return df.join(carry(df.groupBy(*part).agg(*summary), self._bucket_window()), part)

    def scan(self, prev: Seq[str] | None = None, nxt: Seq[str] | None = None,
             last_valid: Mapping[str, Column] | None = None,
             counts: Mapping[str, Column] | None = None) -> "Sequence":
        """Add sequence-wide scan columns in one pass.

        * ``prev``: struct column ``_prev`` with those columns of the
          previous row of the key (NULL for the key's first row);
        * ``nxt``: struct column ``_next`` with those columns of the next row
          (NULL for the last row);
        * ``last_valid``: ``{out: expr}``, ``out`` is the last non-NULL value
          of ``expr`` at or before the row;
        * ``counts``: ``{out: predicate}``, ``out`` is how many rows at or
          before the row satisfy ``predicate``.
        """
        prev = list(prev or [])
        nxt = list(nxt or [])
        last_valid = dict(last_valid or {})
        counts = dict(counts or {})
        df = self.df
        order_cols = [F.col(c) for c in self.order]

        aggs = []
        if prev:
            extra = [F.col(c) for c in prev if c not in self.order]
            aggs.append(F.max(F.struct(*order_cols, *extra)).alias("_s_last"))
        if nxt:
            extra = [F.col(c) for c in nxt if c not in self.order]
            aggs.append(F.min(F.struct(*order_cols, *extra)).alias("_s_first"))
        for name, expr in last_valid.items():
            aggs.append(F.max(F.when(expr.isNotNull(), F.struct(*order_cols, expr.alias("v"))))
                        .alias(f"_s_lv_{name}"))
        for name, pred in counts.items():
            aggs.append(F.sum(F.when(pred, 1).otherwise(0)).alias(f"_s_n_{name}"))
        if not aggs:
            return self

        part = self.keys + [BUCKET]
        summary = df.groupBy(*part).agg(*aggs)
        wb = self._bucket_window()
        before = wb.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = [F.col(c) for c in part]
        if prev:
            carry_cols.append(F.lag("_s_last").over(wb).alias("_c_prev"))
        if nxt:
            carry_cols.append(F.lead("_s_first").over(wb).alias("_c_next"))
        for name in last_valid:
            carry_cols.append(F.last(F.col(f"_s_lv_{name}"), ignorenulls=True).over(before)
                              .getField("v").alias(f"_c_lv_{name}"))
        for name in counts:
            carry_cols.append(F.coalesce(F.sum(f"_s_n_{name}").over(before), F.lit(0))
                              .cast("long").alias(f"_c_n_{name}"))
        carry = summary.select(*carry_cols)

        joined = df.join(carry, on=part, how="inner")
        w = self._row_window()
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols = []
        drop = []
        if prev:
            local = F.lag(F.struct(*[F.col(c) for c in prev])).over(w)
            carried = F.when(F.col("_c_prev").isNotNull(),
                             F.struct(*[F.col("_c_prev").getField(c).alias(c) for c in prev]))
            cols.append(F.coalesce(local, carried).alias("_prev"))
            drop.append("_c_prev")
        if nxt:
            local = F.lead(F.struct(*[F.col(c) for c in nxt])).over(w)
            carried = F.when(F.col("_c_next").isNotNull(),
                             F.struct(*[F.col("_c_next").getField(c).alias(c) for c in nxt]))
            cols.append(F.coalesce(local, carried).alias("_next"))
            drop.append("_c_next")
        for name, expr in last_valid.items():
            local = F.last(expr, ignorenulls=True).over(upto)
            cols.append(F.coalesce(local, F.col(f"_c_lv_{name}")).alias(name))
            drop.append(f"_c_lv_{name}")
        for name, pred in counts.items():
            local = F.sum(F.when(pred, 1).otherwise(0)).over(upto)
            cols.append((F.col(f"_c_n_{name}") + local).cast("long").alias(name))
            drop.append(f"_c_n_{name}")
        replaced = {"_prev", "_next", *last_valid, *counts}
        keep = [c for c in df.columns if c not in replaced]
        out = joined.select(*keep, *cols, *drop).drop(*drop)
        return Sequence(out, self.keys, self.order)

    def segment_scan(self, count: Column, reset: Column,
                     nxt: Seq[str] | None = None) -> "Sequence":
        """Counts since the last reset, in one pass (no dependent second scan).

        Adds ``_since`` (rows satisfying ``count`` after the latest row
        satisfying ``reset``, up to and including this row, or since the key's
        start when there was no reset), ``_reset_seen`` (a reset at or before
        this row) and, when ``nxt`` names columns, ``_next`` as in :meth:`scan`.

        Local windows give each row its count in the bucket and the count as
        of the bucket's latest reset; the bucket summaries (the totals and the
        count at the last reset, both non-decreasing, so their maxima) are
        combined across buckets with running sums: after a reset the carried
        count restarts from the tail that followed it.
        """
        nxt = list(nxt or [])
        part = self.keys + [BUCKET]
        w = self._row_window()
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ones = F.when(count, 1).otherwise(0)
        df = (self.df
              .withColumn("_lc", F.sum(ones).over(upto))
              .withColumn("_lcr", F.last(F.when(reset, F.col("_lc")), ignorenulls=True).over(upto)))
        aggs = [F.max("_lc").alias("_n"), F.max("_lcr").alias("_lcr_last")]
        if nxt:
            extra = [F.col(c) for c in nxt if c not in self.order]
            aggs.append(F.min(F.struct(*[F.col(c) for c in self.order], *extra)).alias("_s_first"))
        summary = df.groupBy(*part).agg(*aggs)
        wb = self._bucket_window()
        through = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = wb.rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn("_S", F.sum("_n").over(through))
        anchor = F.when(F.col("_lcr_last").isNotNull(),
                        F.col("_n") - F.col("_lcr_last") - F.col("_S"))
        carry_cols = [F.col(c) for c in part]
        last_anchor = F.last(anchor, ignorenulls=True).over(before)
        carry_cols.append((F.coalesce(last_anchor, F.lit(0)) + F.col("_S") - F.col("_n"))
                          .cast("long").alias("_c_since"))
        carry_cols.append(last_anchor.isNotNull().alias("_c_reset"))
        if nxt:
            carry_cols.append(F.lead("_s_first").over(wb).alias("_c_next"))
        carry = summary.select(*carry_cols)
        joined = df.join(carry, on=part, how="inner")
        local_reset = F.col("_lcr").isNotNull()
        cols = [
            F.when(local_reset, F.col("_lc") - F.col("_lcr"))
            .otherwise(F.col("_c_since") + F.col("_lc")).cast("long").alias("_since"),
            (local_reset | F.col("_c_reset")).alias("_reset_seen"),
        ]
        if nxt:
            local = F.lead(F.struct(*[F.col(c) for c in nxt])).over(w)
            carried = F.when(F.col("_c_next").isNotNull(),
                             F.struct(*[F.col("_c_next").getField(c).alias(c) for c in nxt]))
            cols.append(F.coalesce(local, carried).alias("_next"))
        keep = [c for c in self.df.columns if c not in ("_since", "_reset_seen", "_next")]
        out = joined.select(*keep, *cols)
        return Sequence(out, self.keys, self.order)
