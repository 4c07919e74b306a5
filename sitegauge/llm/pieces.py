"""Piece vocabularies read from SentencePiece model files, and the lattice of a text.

A model's own weights are used when it is a unigram model.  A merge (BPE) model
has only the ranks of its merges; by Zipf's law a piece of rank r then weighs
-log(r + 2), in steps of 1/1024, so that sums are exact and equal sums are ties.

Spaces become the mark U+2581, with one more before the text.  No piece holds a
mark after another character, so the lattice of a text falls apart where a run of
marks begins.  Each such unit is solved on its own and remembered, which gives
the best segmentation of the whole text.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass, field

import ahocorasick
from sentencepiece import sentencepiece_model_pb2 as model_format

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: how much less than the lightest piece an unknown character weighs
UNKNOWN_PENALTY = 10.0
UNIT = re.compile(" +[^ ]*")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Vocabulary:
    """Pieces with their ids and weights; small enough to travel with every task."""

    pieces: list[str]
    weights: dict[int, float]
    byte_ids: dict[int, int]
    unknown_id: int
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)
    #: characters that stand side by side in some piece
    _neighbours: frozenset[str] = field(default=frozenset(), repr=False)

    def __post_init__(self) -> None:
        self.unknown = (1, min(self.weights.values()) - UNKNOWN_PENALTY, -1)
        self._neighbours = frozenset(piece[k:k + 2] for piece in map(self.pieces.__getitem__, self.weights)
                                     for k in range(len(piece) - 1))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is are supported")
        kinds = model_format.ModelProto.SentencePiece
        ranked = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        weights, byte_ids, unknown = {}, {}, 0
        for k, piece in enumerate(model.pieces):
            if piece.type == kinds.NORMAL:
                if MARK in piece.piece.lstrip(MARK):
                    raise ValueError(f"piece {piece.piece!r} spans two words")
                weights[k] = -round(math.log(2 - piece.score) * 1024) / 1024 if ranked else piece.score
            elif piece.type == kinds.BYTE:
                byte_ids[int(piece.piece[3:-1], 16)] = k
            elif piece.type == kinds.UNKNOWN:
                unknown = k
        return cls([p.piece for p in model.pieces], weights, byte_ids, unknown)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text in one pass; at each end the longest comes first."""
        if self._automaton is None:
            found = ahocorasick.Automaton()
            for k, weight in self.weights.items():
                found.add_word(self.pieces[k], (len(self.pieces[k]), weight, k))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def independent(self, unit: str) -> list[str]:
        """The parts of a unit that no piece joins; their lattices are independent too."""
        marked, start, parts = unit.replace(" ", MARK), 0, []
        for k in range(1, len(unit)):
            if marked[k - 1:k + 1] not in self._neighbours:
                parts.append(unit[start:k])
                start = k
        parts.append(unit[start:])
        return parts

    def unknown_ids(self, character: str) -> list[int]:
        """An unknown character as its bytes, where the vocabulary has them."""
        if self.byte_ids:
            return [self.byte_ids[b] for b in character.encode()]
        return [self.unknown_id]


def units(text: str | None) -> list[str]:
    """The parts of a text whose lattices are independent: runs of spaces, each with the word after it."""
    return UNIT.findall(" " + text.replace(MARK, " ")) if text else []


def ends(vocabulary: Vocabulary, unit: str) -> list[tuple[int, list[tuple[int, float, int]]]]:
    """For every end in a unit the pieces there as (length, weight, id), the longest first; id -1: unknown."""
    marked = unit.replace(" ", MARK)
    found = [[] for _ in marked]
    for last, piece in vocabulary.automaton.iter(marked):
        found[last].append(piece)
    for pieces in found:
        if not pieces or pieces[-1][0] != 1:
            pieces.append(vocabulary.unknown)
    return list(enumerate(found, 1))
