"""Passages of benchmark items in documents, found with a suffix automaton of the items.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
A passage is ten consecutive words of an item, or all words of a shorter one.  The words
of a document inside any such passage are hit.

The automaton has a path for every run of words of any item.  A document's words are
streamed through it, which keeps the longest run that ends at each word, so the time
does not depend on the number of items.  Most documents have no ten words in a row whose
neighbours are also neighbours in an item; array operations over whole batches tell these
apart, and only the others are streamed.

Items are read in blocks of a fixed number of words, as every task needs the automaton;
each block makes one pass over the documents.  Longer items are cut into overlapping parts.

Null and empty texts have no words.  Rows are judged one by one, so repeated or missing
ids of documents do no harm.  Items that share an id count once; without an id their
words are hit, but they are not named.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import tables
from sitegauge.llm.words import MARKS, WordHasher, slices

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WINDOW = 10
BLOCK_WORDS = 100_000  # an automaton of so many words takes about 50 MB
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(SMALL))


class Automaton:
    """All runs of words of some items, with the items that each window belongs to."""

    def __init__(self, items: Iterable[tuple[str | None, list[str]]], window: int) -> None:
        items = [(name, words) for name, words in items if words]
        self.window, self.ids = window, {}
        self.steps, self.link, self.size = [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
        self._find_windows(items)
        self.shortest = min((min(len(words), window) for _, words in items), default=0)
        pairs = {pair for _, words in items for pair in zip(words, words[1:])}
        self.pairs = np.array(sorted(self.ids[a] * len(self.ids) + self.ids[b] for a, b in pairs), np.int64)

    def _extend(self, last: int, word: int) -> int:
        """The state of the run that ends in ``word`` after the run of ``last``."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        new = self._state(self.size[last] + 1, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.steps[last][word]
            self.link[new] = known if self.size[known] == self.size[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, size: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.link.append(0)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, last: int, word: int, state: int) -> int:
        """A state for the shorter runs of ``state``, which now also end elsewhere."""
        short = self._state(self.size[last] + 1, dict(self.steps[state]))
        self.link[short], self.link[state] = self.link[state], short
        while last >= 0 and self.steps[last].get(word) == state:
            self.steps[last][word] = short
            last = self.link[last]
        return short

    def _find_windows(self, items: list[tuple[str | None, list[str]]]) -> None:
        """For each state, the states of the windows that end where its runs end."""
        self.owners: dict[int, set[str]] = {}
        whole = [0] * len(self.size)  # the state of a run's last ``window`` words
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            link = self.link[state]
            whole[state] = whole[link] if self.size[link] >= self.window else state
        for name, words in items:
            state = 0
            for k, word in enumerate(words, 1):
                state = self.steps[state][self.ids[word]]
                if k >= min(self.window, len(words)):
                    self.owners.setdefault(whole[state], set()).update([name] if name is not None else [])
        self.windows: list[tuple[int, ...]] = [()] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            own = (state,) if whole[state] == state and state in self.owners else ()
            self.windows[state] = own + self.windows[self.link[state]]

    def hits(self, words: Iterable[str]) -> Iterator[tuple[int, int, set[str]]]:
        """First and last word and the items of every window that occurs, by last word."""
        state = length = 0  # the longest run of an item that ends at this word
        for k, word in enumerate(words):
            word = self.ids.get(word, -1)
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.size[state]
            state = self.steps[state].get(word, 0)
            length = length + 1 if state else 0
            for found in self.windows[state]:
                size = min(self.size[found], self.window)
                if size <= length:
                    yield k - size + 1, k, self.owners[found]


class Filter:
    """Tells which texts may have a window, by hashes of neighbouring words."""

    def __init__(self, automaton: Automaton) -> None:
        self.hasher, self.automaton = WordHasher(MARKS), automaton
        hashes = self.hasher.words(pa.array(list(automaton.ids)))[0]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes & np.uint64(len(self.seen) - 1)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each text, and whether it may have a window."""
        hashes, first = self.hasher.words(texts)
        maybe = np.zeros(len(texts), bool)
        at = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        found = np.searchsorted(self.hashes, hashes[at])
        known = self.hashes[np.minimum(found, len(self.hashes) - 1)] == hashes[at]
        at, ids = at[known], self.order[found[known]]
        if len(at):
            joined = (at[1:] == at[:-1] + 1) & np.isin(ids[:-1] * len(self.order) + ids[1:], self.automaton.pairs)
            heads = np.flatnonzero(np.append(True, ~joined))
            long = np.diff(np.append(heads, len(at))) >= self.automaton.shortest
            heads, sizes = at[heads[long]], np.diff(np.append(heads, len(at)))[long]
            # a run may go on into the next texts: all of them are looked at
            rows = np.searchsorted(first, heads, side="right") - 1
            ends = np.searchsorted(first, heads + sizes - 1, side="right") - 1
            for row, end in zip(rows, ends):
                maybe[row:end + 1] = True
        return np.diff(first), maybe


def joined_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of words as disjoint ranges that do not touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _searched(shared):
    """Adds the hits of one automaton to those found before."""
    def run(batches):
        sieve = Filter(shared.value)
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            for begin, end in slices(batch.column("row").combine_chunks().field("text")):
                part = batch.slice(begin, end - begin).combine_chunks()
                texts = part.column("row").combine_chunks().field("text")
                counts, maybe = sieve(texts)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for k in np.flatnonzero(maybe):
                    text = texts[k].as_py()
                    hits = list(shared.value.hits(words_of(text)))
                    if hits:
                        at = [match.span() for match in WORD.finditer(text)]
                        before = [(span["first"], span["last"]) for span in spans[k]]
                        spans[k] = [{"first": a, "last": b, "start": at[a][0], "stop": at[b][1]}
                                    for a, b in joined_spans(before + [hit[:2] for hit in hits])]
                        items[k] = sorted(set(items[k]).union(*(hit[2] for hit in hits)))
                yield from pa.table({"row": part.column("row"), "n_words": counts.astype(np.int64),
                                     "spans": pa.array(spans, SPANS),
                                     "items": pa.array(items, pa.list_(pa.string()))}).to_batches()
    return run


def blocks(items: Iterable[tuple[str | None, str | None]], window: int,
           limit: int) -> Iterator[list[tuple[str | None, list[str]]]]:
    """Items in blocks of about ``limit`` words; parts of a longer item share ``window - 1`` words."""
    block, size = [], 0
    for name, text in items:
        words = words_of(text)
        for start in range(0, max(len(words) - window + 1, 1), limit):
            part = words[start:start + limit + window - 1]
            if block and size + len(part) > limit:
                yield block
                block, size = [], 0
            block.append((name, part))
            size += len(part)
    yield block


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What each document shares with the items (``item_id``, ``text``).

    Returns ``row`` (all columns of the document), ``n_words``, ``spans`` of hit words
    (numbers of the first and last word, start and stop in code points) and ``items``,
    the ids of the items with a window in the text, sorted as strings.
    """
    context = docs.sparkSession.sparkContext
    row = F.struct("*")
    found = docs.select(row.alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast(
        "array<struct<first:int,last:int,start:int,stop:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    rows = items.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for block in blocks(map(tuple, rows), window, block_words):
        found = found.mapInArrow(_searched(context.broadcast(Automaton(block, window))), found.schema)
    return found


def n_hit() -> Column:
    """The number of hit words of a document."""
    return F.aggregate("spans", F.lit(0), lambda n, span: n + span["last"] - span["first"] + 1).cast("long")


def decontaminated(docs: DataFrame, items: DataFrame, longest: int = 12, share: float = 0.5,
                   window: int = WINDOW) -> DataFrame:
    """``docs`` without what they share with the items.

    A document goes if more than ``share`` of its words are hit.  In the others, every
    span of more than ``longest`` words is cut from the text; shorter ones are left, as
    common phrases.  ``n_chars`` follows the text, if there is such a column.
    """
    found = overlaps(docs, items, window).where(n_hit() <= F.col("n_words") * share)
    text, cut = F.col("row.text"), F.filter("spans", lambda span: span["last"] - span["first"] >= longest)
    kept = F.arrays_zip(F.concat(F.array(F.lit(0)), cut["stop"]).alias("start"),
                        F.concat(cut["start"], F.array(F.length(text))).alias("stop"))
    kept = F.array_join(F.transform(kept, lambda part: F.substring(text, part["start"] + 1, part["stop"] - part["start"])), "")
    changed = {"text": F.when(F.size(cut) > 0, kept).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size(cut) > 0, F.length(kept)).otherwise(F.col("row.n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return found.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document shares with benchmark items, and with which."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    found = overlaps(docs, tables.read(spark, root, "benchmark"))
    return found.select("row.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
