"""Sets of word shingles as 64-bit hashes, computed for whole texts in numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(11)
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]  # case of A-Z doesn't count
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_POWERS = np.ones((2, 1), dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, at least ``n`` of each."""
    global _POWERS
    if _POWERS.shape[1] < n:
        rows = np.full((2, max(n, 1 << 16)), np.uint64(1))
        rows[0, 1:], rows[1, 1:] = np.uint64(_STEP), np.uint64(_BACK)
        _POWERS = np.cumprod(rows, axis=1, dtype=np.uint64)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of the text, A-Z in lower case; words are separated by ASCII white space."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, none without words."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    runs = np.full(n, np.uint64(min(len(words), size)))
    for k in range(min(size, len(words))):
        runs = mix(runs * np.uint64(3) + words[k:k + n])
    return np.unique(runs)
