"""A table kept up to date by small batches: changes are appended, merged on read and compacted.

Every batch is written as a run of its own and changes nothing that is there, so
it costs what the batch holds, however large the table is.  Readers combine the
runs by the table's own rules, one for each part, which must give the same result
whatever the order, grouping or repetition of their rows (the greatest row of a key,
distinct rows).  Once several runs have come up that are small against those after
them, they are rewritten as one.  A table of n batches thus has about log n runs,
and a row is rewritten about log n times.

A run lies in a folder named for the batches it covers and counts from the moment
its marker is there, so readers see a compaction entirely or not at all, and what a
lost job leaves half-written is ignored.  One job at a time may write.  Nothing is
removed: :meth:`MergedTable.superseded` names the folders that may go once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.sources import storage

MARKER = "_COMMITTED"
#: so many small runs are put together at a time
RUNS = 4


class Run(NamedTuple):
    first: int
    last: int
    folder: str


def newest_rows(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A rule that keeps the row of every key that is greatest by ``order``, then by its other columns."""
    def rule(rows: DataFrame) -> DataFrame:
        others = order + [c for c in rows.columns if c not in keys + order]
        newest = rows.groupBy(*keys).agg(F.max(F.struct(*others)).alias("newest"))
        return newest.select(*keys, "newest.*").select(*rows.columns)
    return rule


class MergedTable:
    """A table at ``path`` whose parts are combined by ``rules``: a function of all rows for each part."""

    def __init__(self, spark: SparkSession, path: str, rules: dict[str, Callable[[DataFrame], DataFrame]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rules = rules

    def runs(self) -> list[Run]:
        """The runs that make up the table, oldest first: the widest committed one from each batch on."""
        found = []
        for name in storage.child_dirs(self.spark, self.path):
            first, last, _ = name.split("-", 2)
            found.append(Run(int(first), int(last), f"{self.path}/{name}"))
        current: list[Run] = []
        for run in sorted(found, key=lambda r: (r.first, -r.last, r.folder)):
            if (not current or run.first > current[-1].last) and storage.exists(self.spark, f"{run.folder}/{MARKER}"):
                current.append(run)
        return current

    def superseded(self) -> list[str]:
        """Folders that are no part of the table any more, or never became one."""
        current = {run.folder for run in self.runs()}
        folders = (f"{self.path}/{name}" for name in storage.child_dirs(self.spark, self.path))
        return [folder for folder in folders if folder not in current]

    def read(self, part: str) -> DataFrame | None:
        """The rows of ``part`` over all batches, or None before the first."""
        return self._combined(part, self.runs())

    def append(self, parts: dict[str, DataFrame], batch: int | None = None) -> None:
        """Add a batch, by default with the next number; a number that the table has is left alone."""
        runs = self.runs()
        if batch is None:
            batch = runs[-1].last + 1 if runs else 0
        elif any(run.first <= batch <= run.last for run in runs):
            return
        combined = {part: self.rules[part](rows) for part, rows in parts.items()}
        self._compact([*runs, self._write(batch, batch, combined)])

    def _combined(self, part: str, runs: list[Run]) -> DataFrame | None:
        if not runs:
            return None
        rows = self.spark.read.parquet(*(f"{run.folder}/{part}" for run in runs))
        return self.rules[part](rows) if len(runs) > 1 else rows

    def _write(self, first: int, last: int, parts: dict[str, DataFrame]) -> Run:
        folder = f"{self.path}/{first:012d}-{last:012d}-{uuid.uuid4().hex}"
        for part, rows in parts.items():
            rows.write.parquet(f"{folder}/{part}")
        storage.touch(self.spark, f"{folder}/{MARKER}")
        return Run(first, last, folder)

    def _compact(self, runs: list[Run]) -> None:
        """Put the newest runs together, as far back as none is larger than all after it."""
        start, later = len(runs) - 1, storage.size(self.spark, runs[-1].folder)
        while start > 0 and (before := storage.size(self.spark, runs[start - 1].folder)) <= later:
            start, later = start - 1, later + before
        small = runs[start:]
        if len(small) >= RUNS:
            self._write(small[0].first, small[-1].last, {part: self._combined(part, small) for part in self.rules})
