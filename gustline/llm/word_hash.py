"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than the ASCII white space codes 32 and
9 to 13.  All words of a slice of texts are hashed with a handful of numpy
passes over its bytes (a polynomial hash read off prefix sums), which costs
nanoseconds a byte instead of a Python step a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
_PIECE = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_TURN = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW = _powers(_BASE, _PIECE)
_INV = _powers(pow(_BASE, -1, 1 << 64), _PIECE)


@dataclass
class Words:
    """Words of a list of texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # all bytes, each text followed by a line feed
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span; the spans are in order and may overlap."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        low = int(start[a])
        b = max(a + 1, int(np.searchsorted(end, low + _PIECE - 1, "right")))
        size = int(end[b - 1]) - low
        power, inverse = _POW, _INV
        if size >= _PIECE:  # one span longer than a piece
            power, inverse = _powers(_BASE, size + 1), _INV[:1]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODE[data[low:low + size]] * power[:size], out=sums[1:])
        s = start[a:b] - low
        out[a:b] = (sums[end[a:b] - low] - sums[s]) * inverse[s]
        a = b
    return mix(out)


def split_words(raw: list[bytes]) -> Words:
    """Words of texts given as UTF-8 bytes, hashed as they are written."""
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data].view(np.int8), prepend=1))
    start, end = edges[::2], edges[1::2]
    stops = np.cumsum([len(t) + 1 for t in raw]) if raw else np.zeros(0, np.int64)
    first = np.concatenate(([0], np.searchsorted(start, stops))).astype(np.int64)
    return Words(data, start, end, first, hash_spans(data, start, end))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _TURN[k]
    return mix(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    runs = windows(words.hash, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mix(windows(words.hash[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
