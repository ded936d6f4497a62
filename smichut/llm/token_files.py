"""Token files: every shard of the corpus as one compressed wavelet matrix.

Documents are encoded and laid out in the order of their ids. A shard's tokens
are stored as bit planes, highest bit first, each plane sorted stably by the
bits above it. Counting the ones before a position in each plane then answers
which token stands at a position, how often a token occurs before it, and where
its occurrences are, without unpacking the shard.

Shards are written through Spark as one Parquet file each, so they can lie in
any store and a lost task leaves nothing half-written.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smichut.llm.tokens import BYTE_CHARACTERS, sliced, tokenizer_file
from smichut.operators.sizing import small_side
from smichut.plans.workspace import run_dir

END_ID = 0

# A shard is closed once it holds this many tokens; documents are never cut.
SHARD_TOKENS = 1 << 20

_BLOCK = 512  # bits per entry of the rank directory
_HEADER = struct.Struct("<4sBQ")
_MAGIC = b"WMX1"


class WaveletMatrix:
    """A sequence of token ids with access, counting and lookup."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = []
        for level in reversed(range(levels)):
            ones = (tokens >> level & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            tokens = np.concatenate((tokens[~ones], tokens[ones]))
        return cls(size=len(tokens), planes=planes)

    def to_bytes(self) -> bytes:
        body = b"".join(plane.tobytes() for plane in self.planes)
        return _HEADER.pack(_MAGIC, len(self.planes), self.size) + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, levels, size = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        body = np.frombuffer(zstandard.decompress(data[_HEADER.size :]), np.uint8)
        return cls(size, list(body.reshape(levels, -1)))

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.size, bitorder="little").view(bool)

    def _ones(self, plane: int, position: int) -> int:
        """Ones before ``position`` in a plane."""
        if self._ranks is None:
            self._ranks = []
            for bits in self.planes:
                blocks = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), np.arange(0, len(bits), _BLOCK // 8)) if len(bits) else []
                self._ranks.append(np.concatenate(([0], np.cumsum(blocks, dtype=np.int64))))
        block = position // _BLOCK
        part = self.planes[plane][block * _BLOCK // 8 : position // 8 + 1]
        whole = int(np.bitwise_count(part[: position // 8 - block * _BLOCK // 8]).sum())
        rest = int(part[-1] & ((1 << position % 8) - 1)).bit_count() if position % 8 else 0
        return int(self._ranks[plane][block]) + whole + rest

    def access(self, position: int) -> int:
        """The token at ``position``."""
        token = 0
        for plane in range(len(self.planes)):
            before = self._ones(plane, position)
            bit = self._ones(plane, position + 1) - before
            token = token << 1 | bit
            position = self.size - self._ones(plane, self.size) + before if bit else position - before
        return token

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                zeros = self.size - self._ones(plane, self.size)
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end``."""
        a, b = self._interval(token, self.size if end is None else end)
        return b - a

    def occurrences(self, token: int) -> np.ndarray:
        """The positions of ``token``, ascending."""
        at = np.arange(*self._interval(token, self.size))
        for plane in reversed(range(len(self.planes))):
            bits = self._bits(plane)
            if token >> (len(self.planes) - 1 - plane) & 1:
                at = np.flatnonzero(bits)[at - (self.size - self._ones(plane, self.size))]
            else:
                at = np.flatnonzero(~bits)[at]
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, as unsigned 32-bit integers."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for level, plane in enumerate(reversed(range(len(self.planes)))):
            bits, below = self._bits(plane), out
            zeros = self.size - int(np.count_nonzero(bits))
            out = np.empty(self.size, kind)
            out[~bits] = below[:zeros]
            out[bits] = below[zeros:] | kind(1 << level)
        return out.astype(np.uint32)


# Bytes of text encoded at a time, and words that the model takes in one string.
_TEXT_BYTES = 8 << 20
_WORDS = 100

# UTF-8 holds neither of these bytes. One ends each text; the other parts words,
# as no token joins it to its neighbours.
_END, _BETWEEN = b"\xff", b"\xc0"

# The split pattern that the cuts below follow.
_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Kinds of ASCII characters: letters 1, digits 2, other signs 3. The apostrophe
# has none, as it can belong to the letters behind it.
_KINDS = np.array(
    [0 if not 32 < b < 127 or b == 39 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)],
    np.uint8,
)

# Bytes that surely begin a character other than white space.
_SOLID = np.array([32 < b < 127 or 0xC3 <= b < 0xF5 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])

_CHARACTERS = np.array([BYTE_CHARACTERS.get(b, b) for b in range(256)], np.uint32)


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte's character, with letters up to U+027F; else 0."""
    kinds = _KINDS[data]
    first = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))
    # Among these letters lie the signs for times and divided by.
    first = first[(data[first] != 0xC3) | (data[first + 1] & 0xDF != 0x97)]
    kinds[first] = kinds[first + 1] = 1
    return kinds


class _Encoder:
    """Encodes texts in pieces, cut only where the tokenizer's split pattern
    always parts tokens. Each different piece of a block is encoded once: words
    many at a time by the model alone, others by the whole tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = Tokenizer(self.tokenizer.model)
        described = json.loads(definition)
        # Texts that hold one of these strings are not cut.
        self.uncut = [token["content"].encode() for token in described["added_tokens"]]
        split = described["pre_tokenizer"] or {}
        if described["normalizer"] or any(split.get(key) != value for key, value in _SPLIT.items()):
            self.uncut = [b""]

    def pieces(self, texts: list[bytes]) -> pa.DictionaryArray:
        """The pieces of all texts, with ``_END`` behind each text."""
        joined = _END.join([*texts, b""])
        data = np.frombuffer(joined, np.uint8)
        kinds, solid, line = _kinds(data), _SOLID[data], data == 10
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) | line[:-1] & solid[1:]
        cuts[:-2] |= (line | (data == 32))[:-1] & solid[1:]
        ends = np.flatnonzero(data == _END[0])
        for text, end in zip(texts, ends):
            if any(token in text for token in self.uncut):
                cuts[end - len(text) : end] = False
        cuts[0] = cuts[ends] = cuts[ends + 1] = True
        at = np.flatnonzero(cuts).astype(np.int32)
        buffers = [None, pa.py_buffer(at), pa.py_buffer(joined)]
        return pa.Array.from_buffers(pa.binary(), len(at) - 1, buffers).dictionary_encode()

    def are_words(self, pieces: pa.Array) -> np.ndarray:
        """Which pieces are of one kind, but for white space in front."""
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        sizes = pc.binary_length(pieces).to_numpy()
        starts, kinds = np.cumsum(sizes) - sizes, _kinds(data)
        kinds[starts] |= (data[starts] == 32) | (data[starts] == 10)
        found = np.minimum.reduceat(kinds, starts) > 0
        for token in self.uncut:
            found &= ~pc.match_substring(pieces, token).to_numpy(zero_copy_only=False)
        return found

    def words(self, words: list[bytes]) -> pa.Array:
        """Tokens of words that the split pattern leaves whole, as lists."""
        parts = [_BETWEEN.join([*words[i : i + _WORDS], b""]) for i in range(0, len(words), _WORDS)]
        texts = [_CHARACTERS[np.frombuffer(part, np.uint8)].tobytes().decode("utf-32-le") for part in parts]
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in found)])
        between = ids == self.model.token_to_id(chr(_CHARACTERS[_BETWEEN[0]]))
        offsets = np.append(0, np.flatnonzero(between) - np.arange(len(words)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[~between]))

    def others(self, pieces: list[bytes]) -> pa.Array:
        """Tokens of any pieces, as lists; those of ``_END`` are the end token."""
        texts = [piece.decode() if piece != _END else "" for piece in pieces]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids if piece != _END else [END_ID] for piece, e in zip(pieces, found)]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's tokens, with the end token."""
        pieces = self.pieces(texts)
        different, indices = pieces.dictionary, pieces.indices.to_numpy()
        words = self.are_words(different)
        tokens = pa.concat_arrays([
            self.words(different.filter(pa.array(words)).to_pylist()),
            self.others(different.filter(pa.array(~words)).to_pylist()),
        ])
        place = np.where(words, np.cumsum(words), words.sum() + np.cumsum(~words)) - 1
        rows = tokens.take(pa.array(place[indices]))
        ends = np.flatnonzero(indices == different.index(_END).as_py())
        return np.split(rows.flatten().to_numpy(), rows.offsets.to_numpy()[ends[:-1] + 1])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in lists of about ``_TEXT_BYTES``, null ones as empty."""
    block: list[bytes] = []
    size = 0
    for part in sliced(texts.cast(pa.binary()), b""):
        for text in part:
            block.append(text)
            size += len(text)
            if size >= _TEXT_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


_SHARDS = "part int, seq int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, matrix binary"


def write_token_files(docs: DataFrame, folder: str, path: str | None = None) -> None:
    """Encode ``text`` with a byte-level tokenizer, end each document with the
    token 0, and write the shards, in the order of ``doc_id``, into ``folder``.

    Null ids come first; rows with equal ids are ordered by text. Null texts
    are empty. One shard is one file: its documents' ids and numbers of
    tokens, and the wavelet matrix.
    """
    definition = tokenizer_file(path, "byte_bpe_50k.json")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        ids: list[int] = []
        rows: list[np.ndarray] = []
        size = seq = 0

        def closed() -> pa.RecordBatch:
            lengths = [len(row) for row in rows]
            matrix = WaveletMatrix.of(np.concatenate(rows)).to_bytes()
            values = ([part], [seq], [ids], [lengths], [sum(lengths)], [matrix])
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            names = ["part", "seq", "doc_ids", "lengths", "n_tokens", "matrix"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            tokens = (row for block in _blocks(batch.column("text")) for row in encoder.encode(block))
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), tokens):
                ids.append(doc_id)
                rows.append(row)
                size += len(row)
                if size >= SHARD_TOKENS:
                    yield closed()
                    ids, rows, size, seq = [], [], 0, seq + 1
        if rows:
            yield closed()

    order = ["doc_id", F.xxhash64("text")]
    laid_out = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    laid_out.mapInArrow(shards, _SHARDS).write.option("maxRecordsPerFile", 1).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the token files of ``folder``: ``doc_id``, ``start``
    (tokens of all documents before it) and ``tokens``, an array of integers.
    """
    files = spark.read.schema(_SHARDS).parquet(folder)
    # Totals of the tasks that wrote the shards are few enough for one task.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", before.alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    starts = files.select("part", "seq", within.alias("within")).join(parts, "part")
    starts = small_side(starts.select("part", "seq", (F.col("before") + F.col("within")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                tokens = WaveletMatrix.from_bytes(shard["matrix"]).tokens().view(np.int32)
                at = np.cumsum([0, *shard["lengths"]])
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens))
                values = [pa.array(shard["doc_ids"], pa.int64()), pa.array(at[:-1] + shard["start"]), lists]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", "start", "tokens"])

    return files.join(starts, ["part", "seq"]).mapInArrow(documents, "doc_id bigint, start bigint, tokens array<int>")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back where each one starts,
    its number of tokens and their checksum."""
    folder = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)

    def checksum(lists: pa.Array) -> pa.Array:
        from zlib import crc32

        values, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(at, at[1:])], pa.int64())

    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.arrow_udf(checksum, "bigint")("tokens").alias("ids_crc32"),
    )
