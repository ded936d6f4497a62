"""Long passages that occur more than once in a corpus, found by prefix-free
parsing and removed.

A rolling hash of 16 bytes triggers the start of a new phrase wherever it is low
enough, so equal passages are cut into equal phrases wherever they stand.
A passage is a string of ``length`` bytes; all passages that start in one phrase
contain the next trigger, and mostly the seed behind it, a string of 128 bytes.
That settles nearly all passages with one row for each phrase:

* where a seed occurs once, no passage around it can be repeated;
* where the string from the first of a phrase's passages to the end of the last
  occurs twice, all of them are repeated.

What is left are the phrases in which a repeated stretch begins or ends. Only
their passages are compared one by one.

Strings are compared by 64-bit hashes. With ``n`` different strings, one that
occurs once is taken for repeated with a probability of ``n / 2**64``. Equal keys
are counted before they are joined back, and rows are never gathered by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm import words
from smichut.llm.tokens import SLICE
from smichut.operators.sizing import saved

LENGTH = 400
SEED = 128
TRIGGER = 16

# Mean bytes between triggers.
PHRASE = 48

# Bytes hashed at a time, and the codes and factor of the rolling hash.
_BLOCK = 1 << 16
_CODES = words.mixed(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15


def triggers(data: bytes) -> np.ndarray:
    """Positions whose next 16 bytes have a low hash."""
    found = [np.empty(0, np.int64)]
    for start in range(0, len(data) - TRIGGER + 1, _BLOCK):
        rolled = _CODES[np.frombuffer(data, np.uint8)[start : start + _BLOCK + TRIGGER - 1]]
        # Hashes of 2, 4, 8 and 16 bytes, each from two of half the size.
        size, factor = 1, _FACTOR
        while size < TRIGGER:
            rolled = rolled[:-size] * np.uint64(factor) + rolled[size:]
            size, factor = 2 * size, factor * factor % 2**64
        found.append(start + np.flatnonzero(rolled * np.uint64(_FACTOR) < 2**64 // PHRASE))
    return np.concatenate(found)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers in the ranges from ``starts`` to ``ends``, exclusive."""
    sizes = np.maximum(ends - starts, 0)
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Parse:
    """The phrases of some texts. Positions count from the start of the first
    text, and text ``t`` starts at ``begin[t]``.

    Phrase ``i`` lies in text ``text[i]``. Those of its passages that hold the
    whole seed at its end ``ends[i]`` start in ``[firsts[i], lasts[i])``; ``far``
    has the starts of all passages without such a seed.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.data, self.length = b"".join(texts), length
        sizes = np.array([len(text) for text in texts], np.int64)
        close = np.cumsum(sizes)
        self.begin = close - sizes
        limits = np.maximum(close - length + 1, self.begin)
        at = triggers(self.data)
        text = np.searchsorted(close, at, side="right")
        inside = (at > self.begin[text]) & (at + SEED <= close[text])
        self.ends, self.text = at[inside], text[inside]
        begins = np.maximum(np.append(-1, self.ends)[:-1], self.begin[self.text])
        seeded = self.ends - (length - SEED)
        self.firsts = np.maximum(begins, seeded)
        self.lasts = np.maximum(self.firsts, np.minimum(self.ends, limits[self.text]))
        last = np.append(-1, self.ends)[np.searchsorted(self.text, np.arange(len(texts)), side="right")]
        self.far = np.sort(
            np.concatenate([
                _ranges(begins, np.minimum(seeded, limits[self.text])),
                _ranges(np.maximum(last, self.begin), limits),
            ])
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The texts that passages at ``positions`` lie in."""
        return np.searchsorted(self.begin, positions, side="right") - 1

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each phrase's seed, and of the string of its passages (of
        the seed where no passage starts in the phrase)."""
        seeds = words.hashes(self.data, self.ends, self.ends + SEED)
        whole = seeds.copy()
        some = self.lasts > self.firsts
        whole[some] = words.hashes(self.data, self.firsts[some], self.lasts[some] - 1 + self.length)
        return seeds, whole

    def ending_at(self, lists: pa.Array) -> np.ndarray:
        """Which phrases end at the positions listed for each text, counted from
        the text's own start."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        places = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(self.begin, sizes)
        return np.isin(self.ends, places)

    def open_starts(self, repeated: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Starts of passages to compare one by one: those without a seed, and
        those of the phrases in ``asked``, unless they hold a seed that is not
        ``repeated``."""
        starts = np.sort(np.concatenate([self.far, _ranges(self.firsts[asked], self.lasts[asked])]))
        single = np.append(self.ends[~repeated], len(self.data) + self.length)
        following = single[np.searchsorted(single, starts, side="right")]
        return starts[following > starts + self.length - SEED]

    def passages(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the passages at ``starts``, as signed integers."""
        return words.hashes(self.data, starts, starts + self.length).view(np.int64)

    def covered(self, starts: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each text, the maximal runs of bytes in passages at the sorted
        ``starts``."""
        spans: list[list[tuple[int, int]]] = [[] for _ in self.begin]
        if len(starts):
            text = self.text_of(starts)
            breaks = np.flatnonzero((np.diff(starts) > self.length) | (np.diff(text) > 0)) + 1
            firsts, lasts = np.append(0, breaks), np.append(breaks, len(starts)) - 1
            own = text[firsts]
            ends = starts[lasts] + self.length - self.begin[own]
            for t, a, b in zip(own, (starts[firsts] - self.begin[own]).tolist(), ends.tolist()):
                spans[t].append((a, b))
        return spans


def _sliced(*columns: pa.Array) -> Iterator[tuple[list[bytes], ...]]:
    """Slices of a batch: the texts of the first column, and the others."""
    for start in range(0, len(columns[0]), SLICE):
        texts, *others = (column.slice(start, SLICE) for column in columns)
        yield texts.to_pylist(), *others


def _in_lists(text: np.ndarray, n: int, names: list[str], *values: np.ndarray) -> pa.Array:
    """Structs of ``values`` in ``n`` lists, by the sorted list numbers ``text``."""
    offsets = np.append(0, np.cumsum(np.bincount(text, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(v) for v in values], names))


def _own_key(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _parsed(texts: DataFrame, length: int) -> DataFrame:
    """A row for each phrase of each text: ``text_key``, ``n_bytes``, ``at``
    (its end), ``seed`` and ``whole``. Texts with passages without a seed have
    one more row, with ``at`` -1."""

    names = ["at", "seed", "whole"]

    def parse(batch: pa.Array) -> pa.Array:
        out = [_in_lists(np.empty(0, np.int64), 0, names, np.empty(0, np.int32), *[np.empty(0, np.int64)] * 2)]
        for (texts,) in _sliced(batch):
            parsed = Parse(texts, length)
            seeds, wholes = (keys.view(np.int64) for keys in parsed.keys())
            far = np.unique(parsed.text_of(parsed.far))
            own = np.array([_own_key(texts[t]) for t in far], np.int64)
            text = np.concatenate([parsed.text, far])
            order = np.argsort(text, kind="stable")
            at = np.concatenate([parsed.ends - parsed.begin[parsed.text], np.full(len(far), -1)])
            columns = (at.astype(np.int32), np.concatenate([seeds, own]), np.concatenate([wholes, own]))
            out.append(_in_lists(text[order], len(texts), names, *(c[order] for c in columns)))
        return pa.concat_arrays(out)

    phrases = F.arrow_udf(parse, "array<struct<at: int, seed: bigint, whole: bigint>>")
    return texts.select("text_key", "n_bytes", F.inline(phrases("data")))


def _more_than_once(keys: DataFrame, name: str) -> DataFrame:
    """The values of ``name`` that occur twice or more."""
    return saved(keys.groupBy(name).count().filter("count > 1").select(name))


def _marked(texts: DataFrame, length: int) -> DataFrame:
    """For each text in which a repeated passage is possible, the ends of the
    phrases with ``repeated`` seeds, of those whose passages are all repeated
    (``whole``) and of those to compare one by one (``asked``)."""
    phrases = _parsed(texts, length)
    seeds = _more_than_once(phrases.select("seed"), "seed").withColumn("again", F.lit(True))
    marked = saved(phrases.join(seeds, "seed", "left").filter("again or at < 0").drop("again"))
    wholes = _more_than_once(marked.filter("at >= 0").select("whole"), "whole").withColumn("again", F.lit(True))
    settled = saved(
        marked.join(wholes, "whole", "left").withColumn("settled", F.coalesce("again", F.lit(False))).drop("again")
    )
    # Phrases to compare may equal part of a settled one, so one of each kind of
    # settled phrase with the same seed is compared too.
    unsettled = saved(settled.filter("not settled and at >= 0").select("seed").distinct())
    place = F.struct("text_key", "n_bytes", "at")
    partners = (
        settled.filter("settled").join(unsettled, "seed", "left_semi")
        .groupBy("whole").agg(F.min(place).alias("one")).select("one.*", F.lit(True).alias("asks"))
    )
    rows = settled.select("text_key", "n_bytes", "at", "settled", (~F.col("settled")).alias("asks"))
    every = rows.unionByName(partners.withColumn("settled", F.lit(True)))
    ends = lambda condition: F.collect_set(F.when(F.expr(f"at >= 0 and {condition}"), F.col("at")))
    return every.groupBy("text_key", "n_bytes").agg(
        ends("true").alias("repeated"), ends("settled").alias("whole"), ends("asks").alias("asked")
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each different text in ``texts`` that holds a repeated passage:
    ``text_key``, ``n_bytes`` and ``spans``, its maximal runs of bytes
    (``start``, ``end``, exclusive) in repeated passages, and ``kept_sha256``,
    the digest of the bytes outside of them.

    ``texts`` has the columns of :func:`keyed`. A passage is repeated if its
    bytes also start anywhere else, in the same text too; repeated rows count.
    """
    if length <= SEED + TRIGGER:
        raise ValueError(f"passages must be longer than {SEED + TRIGGER} bytes")
    distinct = texts.groupBy("text_key", "n_bytes").agg(F.first("data").alias("data"), F.count("*").alias("copies"))
    work = saved(distinct.join(_marked(texts, length), ["text_key", "n_bytes"]))

    def compared(*batch: pa.Array) -> pa.Array:
        out = []
        for texts, repeated, asked, copies in _sliced(*batch):
            parsed = Parse(texts, length)
            starts = parsed.open_starts(parsed.ending_at(repeated), parsed.ending_at(asked))
            passages, text = parsed.passages(starts), parsed.text_of(starts)
            order = np.lexsort((passages, text))
            passages, text = passages[order], text[order]
            new = np.flatnonzero(np.append(True, (np.diff(passages) != 0) | (np.diff(text) != 0))[: len(text)])
            times = np.diff(np.append(new, len(text))) * copies.to_numpy()[text[new]]
            times = np.minimum(times, 2).astype(np.int32)
            out.append(_in_lists(text[new], len(texts), ["passage", "times"], passages[new], times))
        return pa.concat_arrays(out)

    passages = F.arrow_udf(compared, "array<struct<passage: bigint, times: int>>")
    single = work.select("text_key", "n_bytes", F.inline(passages("data", "repeated", "asked", "copies")))
    again = saved(single.groupBy("passage").agg(F.sum("times").alias("n")).filter("n > 1").select("passage"))
    hits = single.join(again, "passage", "left_semi").groupBy("text_key", "n_bytes").agg(F.collect_list("passage").alias("hits"))

    def cut(*batch: pa.Array) -> pa.Array:
        out = []
        for texts, repeated, whole, asked, hits in _sliced(*batch):
            parsed = Parse(texts, length)
            starts = parsed.open_starts(parsed.ending_at(repeated), parsed.ending_at(asked))
            starts = starts[np.isin(parsed.passages(starts), hits.flatten())]
            settled = parsed.ending_at(whole)
            near = _ranges(parsed.firsts[settled], parsed.lasts[settled])
            for text, spans in zip(texts, parsed.covered(np.unique(np.concatenate([starts, near])))):
                kept, end = hashlib.sha256(), 0
                for a, b in [*spans, (len(text), 0)]:
                    kept.update(text[end:a])
                    end = b
                found = {"spans": [{"start": a, "end": b} for a, b in spans], "kept_sha256": kept.hexdigest()}
                out.append([found] if spans else [])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.list_(pa.struct([("spans", pa.list_(span)), ("kept_sha256", pa.string())])))

    # Texts without spans give no rows. A filter on the result would cut every
    # text twice, in twice as many Python workers.
    result = F.arrow_udf(cut, "array<struct<spans: array<struct<start: bigint, end: bigint>>, kept_sha256: string>>")
    return work.join(hits, ["text_key", "n_bytes"], "left").select(
        "text_key", "n_bytes", F.inline(result("data", "repeated", "whole", "asked", "hits"))
    )


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with the UTF-8 bytes of ``text`` as ``data`` (of
    a null text: none), their number ``n_bytes``, and ``text_key``, which
    together stand for the text."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(*columns, data.alias("data")).select(
        *columns, "data", F.octet_length("data").alias("n_bytes"), F.xxhash64("data").alias("text_key")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes that
    occur more than once in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = saved(repeated_spans(keyed(docs)))
    own = keyed(docs, "doc_id").select("doc_id", "text_key", "n_bytes", F.sha2("data", 256).alias("sha256"))
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return own.join(spans, ["text_key", "n_bytes"], "left").select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
