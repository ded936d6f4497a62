"""Words, word hashes and shingles of UTF-8 text, vectorized over its bytes.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, none of which occurs inside a multi-byte character. Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Bytes hashed at a time, so that memory stays bounded for long texts.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_IS_WORD = np.array([b not in WHITE_SPACE for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64 and their inverses."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return tuple(out)


def bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of ``data`` start and end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``."""
    raw = np.frombuffer(data, np.uint8)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + PIECE, side="right")))
        piece = raw[base : ends[last - 1]]
        powers, inverses = _powers(max(PIECE, 1 << len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * powers[: len(piece)], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[end] - sums[begin]) * inverses[begin]
        first = last
    return mixed(out)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    out = words[: len(words) - size + 1]
    for k in range(1, size):
        out = mixed(out + words[k : len(words) - size + 1 + k] * np.uint64(2 * k + 1))
    return out


def shingles(data: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of the text's ``size``-word shingles, with
    A-Z lower-cased. A text with fewer words is one shingle, one without words
    has none."""
    data = data.translate(LOWER_ASCII)
    starts, ends = bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes(data, starts, ends), min(size, len(starts))))
