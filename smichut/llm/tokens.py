"""Helpers that encode texts piece by piece, keeping what was encoded before."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Pieces kept by a worker. Frequent pieces come early, so the first ones stay.
KEPT_PIECES = 150_000

# Texts taken out of an Arrow batch at a time.
SLICE = 256

# Characters of text that are split into pieces at a time.
BLOCK_CHARS = 1 << 20

# Latin letters that no normalization changes but for their case.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"

# Pieces of such letters and ASCII punctuation, with at most a space before
# them. Without digits, apostrophes and "<", every split pattern in use parts
# them just where letters and punctuation meet.
PLAIN = re.compile(rf" ?[{LATIN}!-&(-/:;=-@\[-`{{-~]+")
PLAIN_WORDS = re.compile(rf" ?[{LATIN}]+| ?[^ {LATIN}]+")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the
# others as the characters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_level(text: str) -> str:
    """``text`` with one character for each of its bytes."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", "\u0120")
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def tokenizer_file(path: str | None, name: str) -> str:
    """The definition of a tokenizer: the file ``path``, or the file ``name``
    in the folder named by the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(
    texts: list,
    split: Callable[[object], list],
    encode: Callable[[list], list[bytes]],
    kept: dict,
) -> Iterator[bytes]:
    """Each text's tokens as bytes: those of its pieces, joined. ``encode``
    is called once for the pieces of a block of texts that ``kept`` lacks."""
    start = 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end]) <= BLOCK_CHARS):
            chars += len(texts[end])
            end += 1
        pieces = [split(text) for text in texts[start:end]]
        missing = list(set().union(*pieces).difference(kept))
        fresh = dict(zip(missing, encode(missing)))
        full = len(kept) + len(fresh) > KEPT_PIECES
        kept.update(fresh)
        for parts in pieces:
            yield b"".join(map(kept.__getitem__, parts))
        if full:
            for piece in fresh:
                del kept[piece]
        start = end


def sliced(texts: pa.Array, empty: str | bytes) -> Iterator[list]:
    """The texts in lists of bounded length, null ones as ``empty``."""
    for start in range(0, len(texts), SLICE):
        yield [text or empty for text in texts.slice(start, SLICE).to_pylist()]


def id_lists(rows: list[bytes], kind: str) -> pa.Array:
    """Rows of token ids, packed as integers of ``kind``, as an array of lists."""
    size = np.dtype(kind).itemsize
    offsets = np.cumsum([0, *(len(row) // size for row in rows)])
    ids = np.empty(offsets[-1], np.int32)
    for row, start, end in zip(rows, offsets, offsets[1:]):
        ids[start:end] = np.frombuffer(row, kind)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
