"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is.

    ``to_date`` on a timestamp uses the session time zone; counting whole
    days since the epoch from the instant's microseconds does not.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


_KEY = "decimal(38,0)"
_SHIFT = str(2 ** 64)
_OFFSET = str(2 ** 63)


def ordering_key(ts: Column | str, tie: Column | str) -> Column:
    """One number that orders rows exactly like ``(ts, tie)`` for a long ``tie``.

    ``unix_micros(ts) * 2^64 + (tie + 2^63)`` as ``decimal(38,0)``.  Unlike a
    struct, a decimal fits Spark's fixed-width aggregation buffers, so
    ``min``/``min_by`` over it run as hash aggregation instead of sorting.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    tie_col = F.col(tie) if isinstance(tie, str) else tie
    return (F.unix_micros(ts_col).cast(_KEY) * F.lit(_SHIFT).cast(_KEY)
            + (tie_col.cast(_KEY) + F.lit(_OFFSET).cast(_KEY)))
