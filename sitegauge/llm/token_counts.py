"""Token counts without tokens.

For every text the number of pieces in its best unigram segmentation.  An
Aho-Corasick automaton enumerates the vocabulary's matches; dynamic programming
carries only the best score and its piece count to each position.  Ties go to the
longer last piece, as the tokenizer decides them.  Characters outside the
vocabulary count as their bytes.

Null and empty texts have 0 tokens.  Repeated rows are counted as they come.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.pieces import Vocabulary, default_model, ends, units
from sitegauge.llm.words import slices

#: characters of the units that a task remembers, with 40 more for each
REMEMBERED = 15_000_000


class UnitCounts(dict):
    """Piece counts of units, found when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary, self.held = vocabulary, 0

    def __missing__(self, unit: str) -> int:
        self.held += 40 + len(unit)
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        scores, counts, after_unknown = [0.0], [0], [False]
        for end, pieces in ends(self.vocabulary, unit):
            best, chosen = -float("inf"), None
            for piece in pieces:
                score = scores[end - piece[0]] + piece[1]
                if score > best:
                    best, chosen = score, piece
            length, _, piece_id = chosen
            more = 1
            if piece_id < 0:
                if self.vocabulary.byte_ids:
                    more = len(unit[end - 1].encode())
                else:  # unknown neighbours form one piece
                    more = int(not after_unknown[end - 1])
            scores.append(best)
            counts.append(counts[end - length] + more)
            after_unknown.append(piece_id < 0)
        self[unit] = counts[-1]
        return counts[-1]


def _counted(vocabulary: Vocabulary):
    def run(batches):
        counts = UnitCounts(vocabulary)
        for batch in batches:
            texts = batch.column("text")
            for start, stop in slices(texts):
                numbers = [sum(map(counts.__getitem__, units(t))) for t in texts[start:stop].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.array(numbers, pa.int64())], names=["doc_id", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, by the pieces of the model file ``model``."""
    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(_counted(Vocabulary.load(model)), f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents, by the model file ``model`` (default: that in TOKENIZER_DIR)."""
    return count_tokens(tables.read(spark, root, "documents"), model or default_model())
