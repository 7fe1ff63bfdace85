"""A linear-chain conditional random field over word shapes, in numpy.

Texts are cut into runs of letters, runs of digits, white space and single
marks.  Each piece is described by its shape and its neighbours' shapes only,
so a small labelled table is enough to train on and the model carries over to
words it has never seen.  Words that say what a number is for have shapes of
their own, since a bare number shows its kind by nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

PIECE = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
MARKS = "+-.()@_%:/,#="
REACH = 6  # neighbours seen on either side
CALL_WORDS = "call cell contact dial fax handy mobil mobile phone reach ring sms tel telefon telephone whatsapp"
NAME_WORDS = "account article case code id ids index invoice isbn issn item key order part record ref reference serial ticket timestamp user version"

# Shape numbers: 0 outside the text, then white space, other marks, letters, digits by length, and each known mark.
_LETTERS, _DIGITS, _KNOWN = 3, 7, 24
_WORDS = {w: _KNOWN + len(MARKS) + k for k, some in enumerate((CALL_WORDS, NAME_WORDS)) for w in some.split()}
SHAPES = _KNOWN + len(MARKS) + 2


def shape(piece: str) -> int:
    """The number of a piece's shape."""
    if piece[0].isspace():
        return 1
    if "0" <= piece[0] <= "9":
        return _DIGITS + min(len(piece), 17) - 1
    if piece[0].isalpha():
        if word := _WORDS.get(piece.lower()):
            return word
        return _LETTERS + (0 if piece.islower() else 1 if piece.istitle() else 2 if piece.isupper() else 3)
    return _KNOWN + MARKS.index(piece) if piece in MARKS else 2


def pieces(text: str) -> tuple[list[int], np.ndarray]:
    """Where each piece starts, with the text's end last, and the pieces' shapes."""
    found = PIECE.findall(text)
    starts = np.cumsum([0, *map(len, found)]).tolist()
    return starts, np.array([shape(p) for p in found], dtype=np.int64)


class ShapeTagger:
    """Scores tags by the shapes around a piece and by the tag before it."""

    def __init__(self, tags: Sequence[str]):
        self.tags = list(tags)
        n = len(self.tags)
        self.emit = np.zeros((2 * REACH + 1, SHAPES, n))
        self.move = np.zeros((n, n))

    def _scores(self, shapes: np.ndarray) -> np.ndarray:
        """Scores of (sequence, place, tag); shapes are padded with 0."""
        wide = np.pad(shapes, ((0, 0), (REACH, REACH)))
        return sum(self.emit[k][wide[:, k:k + shapes.shape[1]]] for k in range(2 * REACH + 1))

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> None:
        """Maximise the likelihood of labelled (shapes, tags) sequences by adaptive gradient steps."""
        if not sequences:
            return
        longest = max(len(s) for s, _ in sequences)
        shapes = np.zeros((len(sequences), longest), dtype=np.int64)
        truth = np.zeros_like(shapes)
        there = np.zeros(shapes.shape, dtype=bool)
        for i, (s, t) in enumerate(sequences):
            shapes[i, :len(s)], truth[i, :len(s)], there[i, :len(s)] = s, t, True
        wide = np.pad(shapes, ((0, 0), (REACH, REACH)))
        n, past = len(self.tags), [np.full(x.shape, 1e-8) for x in (self.emit, self.move)]
        for _ in range(steps):
            scores = self._scores(shapes)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                before = forward[:, t - 1, :, None] + self.move
                forward[:, t] += np.where(there[:, t, None], np.logaddexp.reduce(before, axis=1), 0)
            for t in range(longest - 2, -1, -1):
                after = self.move + (scores[:, t + 1] + backward[:, t + 1])[:, None]
                backward[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(after, axis=2), 0)
            total = forward + backward
            total -= np.logaddexp.reduce(total, axis=2, keepdims=True)
            error = (np.eye(n)[truth] - np.exp(total)) * there[..., None]
            emit = np.zeros_like(self.emit)
            for k in range(2 * REACH + 1):
                np.add.at(emit[k], wide[:, k:k + longest], error)
            pairs = there[:, 1:]
            joint = forward[:, :-1, :, None] + self.move + (scores[:, 1:] + backward[:, 1:])[:, :, None]
            joint -= np.logaddexp.reduce(joint.reshape(*pairs.shape, -1), axis=2)[..., None, None]
            move = np.zeros_like(self.move)
            np.add.at(move, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
            move -= (np.exp(joint) * pairs[..., None, None]).sum(axis=(0, 1))
            for weights, gradient, seen in zip((self.emit, self.move), (emit, move), past):
                gradient = gradient / len(sequences) - decay * weights
                seen += gradient**2
                weights += rate * gradient / np.sqrt(seen)

    def decode(self, sequences: list[np.ndarray], batch_cells: int = 200_000) -> list[np.ndarray]:
        """The best tags of each sequence of shapes by the Viterbi algorithm, in batches of similar length."""
        out: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        while order:
            some = order[-max(1, batch_cells // len(sequences[order[-1]])):]
            del order[-len(some):]
            longest = len(sequences[some[-1]])
            shapes = np.zeros((len(some), longest), dtype=np.int64)
            for row, i in enumerate(some):
                shapes[row, :len(sequences[i])] = sequences[i]
            scores, come = self._scores(shapes), np.zeros((longest, len(some), len(self.tags)), dtype=np.int8)
            ends = np.array([len(sequences[i]) for i in some]) - 1
            best = scores[:, 0]
            final = best.copy()
            for t in range(1, longest):
                ways = best[:, :, None] + self.move
                come[t] = ways.argmax(axis=1)
                best = ways.max(axis=1) + scores[:, t]
                final[ends == t] = best[ends == t]
            tag = final.argmax(axis=1)
            tags = np.zeros((len(some), longest), dtype=np.int64)
            for t in range(longest - 1, -1, -1):
                inside = t <= ends
                tags[inside, t] = tag[inside]
                tag = np.where(inside, come[t][np.arange(len(some)), tag], tag)
            for row, i in enumerate(some):
                out[i] = tags[row, :ends[row] + 1]
        return out
