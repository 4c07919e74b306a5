"""Encode texts to SentencePiece ids with their best alternatives, and decode them.

The forward pass over the piece lattice scores the best way to every position.
These scores are the exact heuristic of an A-star search that builds
segmentations from the end of the text, so it completes them best first.  Equal
scores are settled as the tokenizer does: the longer last piece first.

The lattice falls apart into units (see ``pieces``), which are searched one by
one.  The alternatives of a text differ from its best segmentation in the few
units that lose least, so they are given as edits of it: replace ``ids[start:stop]``.

Null texts have null ids, empty ones an empty list.  Decoding gives the text
back exactly, except that the mark U+2581 in a text becomes a space.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.pieces import MARK, Vocabulary, default_model, ends, units
from sitegauge.llm.words import slices

REMEMBERED = 20_000_000  # characters of remembered units, with 40 more for each
LONG_UNIT = 200  # alternatives of longer units are not remembered
_NEVER = float("inf")
EDIT = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])
ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(EDIT))]))
ENCODED = ("doc_id {}, ids array<int>, score double, "
           "alternatives array<struct<score:double,edits:array<struct<start:int,stop:int,ids:array<int>>>>>, exact boolean")


def best_segmentations(vocabulary: Vocabulary, unit: str, count: int) -> Iterator[tuple[float, list[int]]]:
    """The ``count`` best segmentations of a unit as (score, ids), best first.

    The search goes on with the best piece until it reaches the start.  All other pieces on
    the way are detours, of which no more than ``count`` can matter.  Built ends are
    chains of links, so they share what they have in common.
    """
    lattice = [[], *(pieces for _, pieces in ends(vocabulary, unit))]
    best = [0.0]
    for end in range(1, len(lattice)):
        best.append(max(best[end - piece[0]] + piece[1] for piece in lattice[end]))
    # estimated loss, detours taken (settles ties: the longer last piece first), score of the built end, position, chain
    heap = [(-best[-1], (), 0.0, len(unit), None)]
    for _ in range(count):
        if not heap:
            return
        cost, taken, built, at, chain = heapq.heappop(heap)
        detours = []
        while at:
            top = None
            for piece in lattice[at]:
                length, weight, _ = piece
                if top is None and best[at - length] + weight == best[at]:
                    top = piece
                else:
                    detours.append((-(best[at - length] + weight + built), (*taken, (at, -length)), built + weight,
                                    at - length, (at, piece, chain)))
            if len(detours) > 100 * count:
                detours = heapq.nsmallest(count, detours)
            chain, built, at = (at, top, chain), built + top[1], at - top[0]
        for detour in heapq.nsmallest(count, detours):
            heapq.heappush(heap, detour)
        ids = []
        while chain:
            end, (_, _, piece_id), chain = chain
            ids.extend([piece_id] if piece_id >= 0 else vocabulary.unknown_ids(unit[end - 1].replace(" ", MARK)))
        yield -cost, ids


class Units(dict):
    """For every unit: packed ids, their number, the score, and what the second-best way loses."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary, self.held = vocabulary, 0

    def __missing__(self, unit: str) -> tuple[bytes, int, float, float]:
        parts = self.vocabulary.independent(unit)
        if len(parts) > 1:
            packed, counts, scores, gaps = zip(*[self.get(part) or self._solved(part) for part in parts])
            return self._kept(unit, (b"".join(packed), sum(counts), sum(scores), min(gaps)))
        return self._solved(unit)

    def _kept(self, unit: str, found: tuple[bytes, int, float, float]) -> tuple[bytes, int, float, float]:
        self.held += 40 + len(unit)
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self[unit] = found
        return found

    def _solved(self, unit: str) -> tuple[bytes, int, float, float]:
        # the best score to every position, the second-best one, and the last piece of the best way
        best, second, last = [0.0], [-_NEVER], [None]
        for end, pieces in ends(self.vocabulary, unit):
            if len(pieces) == 1:  # unknown or single characters
                chosen = pieces[0]
                top, next_top = best[end - chosen[0]] + chosen[1], -_NEVER
            else:
                top = next_top = -_NEVER
                for piece in pieces:
                    score = best[end - piece[0]] + piece[1]
                    if score > top:
                        top, next_top, chosen = score, top, piece
                    elif score > next_top:
                        next_top = score
            best.append(top)
            second.append(max(next_top, second[end - chosen[0]] + chosen[1]))
            last.append(chosen)
        ids, at = [], len(unit)
        while at:
            length, _, piece_id = last[at]
            if piece_id >= 0:
                ids.append(piece_id)
            else:
                ids.extend(reversed(self.vocabulary.unknown_ids(unit[at - 1].replace(" ", MARK))))
            at -= length
        ids.reverse()
        return self._kept(unit, (array("i", ids).tobytes(), len(ids), best[-1], best[-1] - second[-1]))


def _cheapest(options: list[tuple[float, int, int]], count: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``count`` cheapest sets of options (loss, unit, choice), one choice for a unit at most."""
    options = sorted(options)[:count]
    heap = [(options[0][0], (0,))] if options else []
    found = []
    while heap and len(found) < count:
        loss, taken = heapq.heappop(heap)
        picks = [options[k][1:] for k in taken]
        if len({unit for unit, _ in picks}) == len(picks):
            found.append((loss, sorted(picks)))
        after = taken[-1] + 1
        if after < len(options):
            heapq.heappush(heap, (loss + options[after][0], (*taken, after)))
            heapq.heappush(heap, (loss - options[taken[-1]][0] + options[after][0], (*taken[:-1], after)))
    return found


class Encoder:
    """Encodes texts to their best segmentation and the next ``n`` - 1, and back."""

    def __init__(self, vocabulary: Vocabulary, n: int) -> None:
        self.vocabulary, self.n = vocabulary, n
        self.units = Units(vocabulary)
        self.others = lru_cache(20_000)(self._others)
        self.written = [p.replace(MARK, " ").encode() for p in vocabulary.pieces]
        for byte, k in vocabulary.byte_ids.items():
            self.written[k] = bytes([byte])

    def _others(self, unit: str) -> list[tuple[float, list[int]]]:
        return list(best_segmentations(self.vocabulary, unit, self.n))[1:]

    def encode(self, text: str) -> tuple[np.ndarray, float, list[dict]]:
        """Ids, score, and the alternatives as edits."""
        parts = units(text)
        if not parts:
            return np.zeros(0, np.int32), 0.0, []
        packed, counts, scores, gaps = zip(*map(self.units.__getitem__, parts))
        ids, score = np.frombuffer(b"".join(packed), np.int32), sum(scores)
        if self.n < 2:
            return ids, score, []
        gaps = np.array(gaps)
        few = min(self.n - 1, len(gaps))
        limit = np.partition(gaps, few - 1)[few - 1]
        near = np.concatenate([np.flatnonzero(gaps < limit), np.flatnonzero(gaps == limit)[:few]])[:few]
        ways = {k: (self.others if len(parts[k]) <= LONG_UNIT else self._others)(parts[k]) for k in near.tolist()}
        options = [(scores[k] - way[0], k, choice) for k, found in ways.items() for choice, way in enumerate(found)]
        starts = np.cumsum(counts) - counts
        return ids, score, [
            {"score": score - loss, "edits": [
                {"start": int(starts[k]), "stop": int(starts[k] + counts[k]), "ids": ways[k][choice][1]}
                for k, choice in picks]}
            for loss, picks in _cheapest(options, self.n - 1)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def _encoded(vocabulary: Vocabulary, n: int):
    def run(batches):
        encoder = Encoder(vocabulary, n)
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                texts = batch.column("text")[start:stop].to_pylist()
                rows = [encoder.encode(t or "") for t in texts]
                offsets = np.cumsum([0, *(len(ids) for ids, _, _ in rows)], dtype=np.int32)
                missing = pa.array([t is None for t in texts])
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([r[0] for r in rows])),
                                               mask=missing)
                exact = [None if t is None else encoder.decode(r[0]) == t for t, r in zip(texts, rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], ids, pa.array([r[1] for r in rows], pa.float64()),
                     pa.array([r[2] for r in rows], ALTERNATIVES), pa.array(exact, pa.bool_())],
                    names=["doc_id", "ids", "score", "alternatives", "exact"])
    return run


def encode(docs: DataFrame, model: str, n: int = 4) -> DataFrame:
    """Ids of every text by the model file ``model``, with the ``n`` best segmentations.

    Returns ``doc_id``, ``ids`` and ``score`` of the best one, the others as
    ``alternatives``, and ``exact``: whether decoding the ids gives the text.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(_encoded(Vocabulary.load(model), n), ENCODED.format(dict(docs.dtypes)["doc_id"]))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents."""
    vocabulary = Vocabulary.load(model)

    def run(batches):
        encoder = Encoder(vocabulary, 1)
        for batch in batches:
            texts = [None if ids is None else encoder.decode(np.array(ids, np.int32))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """All documents encoded, each with its four best segmentations (default model: that in TOKENIZER_DIR)."""
    return encode(tables.read(spark, root, "documents"), model or default_model())
