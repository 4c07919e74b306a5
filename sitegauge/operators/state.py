"""Per-visitor state recovered from an event log.

Each operator takes a :class:`~sitegauge.operators.sequence.Sequence` (events
already ordered per key and bucketed) and adds the state after every event
as columns, using only windows and the two-level scans of ``Sequence``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitegauge.operators.sequence import BUCKET, Sequence


def changes_only(seq: Sequence, value: str, initial: str, previous: str = "previous",
                 last_valid: Mapping[str, Column] | None = None) -> Sequence:
    """Keep the events that select a value other than the active one.

    Every event makes its value active (a repeat leaves it unchanged), so the
    value active before an event is the previous event's value, or
    ``initial`` for the key's first event.  Comparison is NULL-safe: NULL and
    the empty string are values like any other.  ``last_valid`` adds columns as in
    :meth:`Sequence.scan`, over all events.
    """
    s = seq.scan(prev=[value], last_valid=last_valid)
    prior = F.when(F.col("_prev").isNull(), F.lit(initial)).otherwise(F.col("_prev").getField(value))
    df = (s.df.withColumn(previous, prior)
          .filter(~F.col(value).eqNullSafe(F.col(previous)))
          .drop("_prev"))
    return s.derive(df)


def carry_forward(seq: Sequence, out: str, valid: Column, initial: Column) -> Sequence:
    """Attach the last valid value at or before each event.

    ``valid`` yields the value where the event sets one and NULL elsewhere;
    rows before the first valid value get ``initial``.
    """
    s = seq.scan(last_valid={"_lv": valid})
    return s.derive(s.df.withColumn(out, F.coalesce(F.col("_lv"), initial)).drop("_lv"))


def toggle_state(seq: Sequence, out: str, toggle: Column, reset: Column,
                 initial: bool = False, nxt: list[str] | None = None) -> Sequence:
    """On/off state after each event: a toggle flips it, a reset forces it off.

    The state after an event is the parity of the toggles since the last
    reset (inclusive), XOR ``initial`` while no reset has happened yet: one
    segment scan (with the next row too, when ``nxt`` asks for it).
    """
    s = seq.segment_scan(toggle, reset, nxt=nxt)
    odd = (F.col("_since") % 2) == 1
    start_on = ~F.col("_reset_seen") & F.lit(bool(initial))
    state = F.when(reset, F.lit(False)).otherwise(odd != start_on)
    return s.derive(s.df.withColumn(out, state).drop("_since", "_reset_seen"))


def exclusive_selection(seq: Sequence, item: str, pick: Column, reset: Column,
                        out: str = "open_item") -> Sequence:
    """At most one item open: picking another switches, picking the open one closes.

    A run is a maximal stretch of picks of one item with no reset between.
    Before a run the open item is never the run's item, so inside a run the
    k-th pick leaves the item open exactly when k is odd.

    Runs are first counted within each bucket.  Only the run that a bucket begins
    with depends on what came before: if its item was open, odd and even change
    places.  So a bucket has one of two effects: it is a single run, which goes on
    with the run before it if the items are equal, or it ends in a state of its own.
    Combining these over the buckets gives the item open before each.
    """
    w = seq._row_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag(F.when(pick, F.col(item))).over(w)
    df = seq.df.withColumn("_n", F.row_number().over(w)).withColumn(
        "_starts", ~F.coalesce(pick & (before == F.col(item)), F.lit(False)))
    df = df.withColumn("_start", F.last(F.when(F.col("_starts"), F.col("_n")), ignorenulls=True).over(upto))
    df = df.withColumn("_odd", pick & ((F.col("_n") - F.col("_start")) % 2 == 0))
    df = df.withColumn("_first_run", pick & (F.col("_start") == 1))

    def open_before(buckets: DataFrame, order: WindowSpec) -> DataFrame:
        through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last, whole = F.col("_last"), F.col("_last._first_run")
        run = buckets.withColumn("_item", F.when(whole | last["_odd"], last[item])).withColumn(
            "_picks", F.when(whole, last["_n"]).otherwise(last["_odd"].cast("int")))
        run = run.withColumn("_goes_on", F.coalesce(whole & (F.lag("_item").over(order) == F.col("_item")), F.lit(False)))
        run = run.withColumn("_total", F.sum("_picks").over(through))
        earlier = F.last(F.when(~F.col("_goes_on"), F.col("_total") - F.col("_picks")), ignorenulls=True).over(through)
        run = run.withColumn("_after", F.when((F.col("_total") - earlier) % 2 == 1, F.col("_item")))
        return run.select(*seq.keys, BUCKET, F.lag("_after").over(order).alias("_before"))

    df = seq.inherit(df, [F.max(F.struct("_n", item, "_odd", "_first_run")).alias("_last")], open_before)
    swapped = F.col("_first_run") & F.coalesce(F.col("_before") == F.col(item), F.lit(False))
    opened = F.when(pick & (F.col("_odd") != swapped), F.col(item))
    return seq.derive(df.withColumn(out, opened).drop("_n", "_starts", "_start", "_odd", "_first_run", "_before"))


def open_intervals(seq: Sequence, event_type: str, opens: Column,
                   carry: list[str] | None = None) -> Sequence:
    """Pair each opening with the next event of the key.

    Adds ``_next`` (a struct of ``event_type``, the order columns and
    ``carry``) for every row; the caller keeps the openings and decides what
    the next event means (closed, replaced, still open).
    """
    cols = [event_type, *seq.order, *(carry or [])]
    seen = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    s = seq.scan(nxt=seen)
    return s.derive(s.df.withColumn("_opens", opens))
