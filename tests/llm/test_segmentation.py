"""Segmentations and token counts against the tokenizer library."""

import random
import time

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from sitegauge.llm import segmentation, token_counts
from sitegauge.llm.pieces import Vocabulary, default_model, ends


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


@pytest.fixture(scope="module")
def library(vocabulary):
    """The tokenizer library with the same pieces and weights, as a unigram model."""
    model = model_format.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for k, weight in vocabulary.weights.items():
        model.pieces[k].score = weight
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def texts():
    rng = random.Random(8)
    letters = "etaoinshrdlu  \néüß,.ABC0123"
    made_up = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(300)]
    return ["Hello world", "  two  spaces ", "日本語と😀 emoji", "\t\x00", "a" * 300, "naïve—dash", *made_up]


def test_ids_and_counts_equal_the_library(vocabulary, library):
    encoder, counts = segmentation.Encoder(vocabulary, 1), token_counts.UnitCounts(vocabulary)
    for text in texts():
        ids = encoder.encode(text)[0]
        assert ids.tolist() == library.encode(text), text
        assert sum(map(counts.__getitem__, token_counts.units(text))) == len(ids), text
        assert encoder.decode(ids) == text


def test_alternatives_are_the_next_best(vocabulary, library):
    encoder = segmentation.Encoder(vocabulary, 6)
    for text in texts()[:80]:
        ids, score, others = encoder.encode(text)
        whole = list(segmentation.best_segmentations(vocabulary, " " + text, 6)) if len(text) < 12 else []
        if whole:
            assert [score, *(o["score"] for o in others)] == pytest.approx([s for s, _ in whole])
        seen = {tuple(ids.tolist())}
        last = score
        for other in others:
            changed = ids.tolist()
            for edit in reversed(other["edits"]):
                changed[edit["start"]:edit["stop"]] = edit["ids"]
            assert tuple(changed) not in seen and other["score"] <= last + 1e-9
            seen.add(tuple(changed))
            last = other["score"]
            assert library.decode(changed) == text


def all_ways(vocabulary, unit):
    """Score and ids of every segmentation, the best first; ties by the lengths of the last pieces, longest first."""
    def ways(end):
        if not end:
            yield 0.0, (), []
        for length, weight, piece in (lattice[end - 1][1] if end else ()):
            ids = [piece] if piece >= 0 else vocabulary.unknown_ids(unit[end - 1].replace(" ", "▁"))
            for score, lengths, before in ways(end - length):
                yield score + weight, (-length, *lengths), before + ids
    lattice = ends(vocabulary, unit)
    return [(score, ids) for score, _, ids in sorted(ways(len(unit)), key=lambda way: (-way[0], way[1]))]


def test_best_ways_equal_a_full_enumeration(vocabulary):
    for text in ["the", " aaaaaaa", " banana", " é日x", " 0000", " thereof", " nananana", " ......."]:
        want = all_ways(vocabulary, text)
        assert list(segmentation.best_segmentations(vocabulary, text, 9)) == want[:9], text
        assert segmentation.Units(vocabulary)[text][2:] == (want[0][0], want[0][0] - want[1][0] if want[1:] else float("inf"))


def test_long_texts_without_spaces(vocabulary, library):
    rng = random.Random(2)
    for letters in ("abcdefABCDEF0123456789+/", "日本語の文章は空白を使わない"):
        text = "".join(rng.choices(letters, k=50_000))
        started = time.process_time()
        ids, score, others = segmentation.Encoder(vocabulary, 4).encode(text)
        assert time.process_time() - started < 20
        # the vocabulary has no pieces of two of the Japanese characters, so there is one way only
        assert len(others) == (3 if letters.isascii() else 0) and all(other["score"] <= score for other in others)
        assert segmentation.Encoder(vocabulary, 1).decode(ids) == text
        # the library adds scores in single precision, which is exact for short texts only
        short = text[:1500]
        assert segmentation.Encoder(vocabulary, 1).encode(short)[0].tolist() == library.encode(short)


def test_tables_with_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "one two", 0), (3, "one two", 0), (None, "x", 0), (4, "word " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = segmentation.encode(docs, default_model())
    got = encoded.collect()
    counts = token_counts.count_tokens(docs, default_model()).collect()
    assert [r.n_tokens for r in counts] == [len(r.ids or []) for r in got]
    assert got[0].ids is None and got[1].ids == [] and all(r.exact for r in got[1:])
    decoded = segmentation.decode(encoded, default_model()).collect()
    assert [(r.doc_id, r.text) for r in decoded] == [(d, t) for d, t, _ in rows]
    assert segmentation.encode(docs.limit(0), default_model()).count() == 0
