"""License scan: named licenses and short notices with a few edits.

A text is read as its lower-cased words. Names of licenses are found where
their words stand consecutively. Notices may differ by a bounded number of
edits: cut into one more piece than that number, an edited notice still holds
one piece unchanged, so exact searches for the pieces find every candidate and
only their surroundings are compared with bounded-error matching.
"""

from __future__ import annotations

from bisect import bisect
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm.words import LOWER_ASCII

NAMES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc",
}
CHARS_PER_EDIT = 10

# Digits, a-z and every byte of a non-ASCII character; all others part words.
_WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in LOWER_ASCII
)


class Notice:
    """A notice, the edits it may have, and the exact pieces that betray it."""

    def __init__(self, text: str, label: str):
        self.label, self.size = label, len(text)
        self.edits = len(text) // CHARS_PER_EDIT
        raw, cuts = text.encode(), self.edits + 1
        at = [len(raw) * k // cuts for k in range(cuts + 1)]
        self.seeds = [(a, raw[a:b]) for a, b in zip(at, at[1:])]
        pattern = regex.compile(
            rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(raw, special_only=True), self.edits)
        )

        @lru_cache(maxsize=1 << 14)
        def best(window: bytes) -> tuple[int, int, int] | None:
            found = pattern.search(window)
            return found and (found.start(), found.end(), sum(found.fuzzy_counts))

        self.best = best

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and number of edits of each match in ``text``. Of matches
        that overlap, the one with the fewest edits stays, the first of equals.

        Each place that a seed points to is searched by itself. What surrounds
        it is too short for two notices, so none hides another."""
        places = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                places.add(at - offset)
                at = text.find(seed, at + 1)
        found = set()
        for place in places:
            low, high = max(0, place - self.edits), place + self.size + self.edits
            # Only whole words are compared.
            if low and text[low - 1] != 32:
                low = text.find(b" ", low, high) + 1 or high
            if high < len(text) and text[high] != 32:
                high = text.rfind(b" ", low, high)
            if high - low >= self.size - self.edits and (match := self.best(text[low:high])):
                found.add((match[2], low + match[0], low + match[1]))
        kept: list[tuple[int, int, int]] = []
        for edits, start, end in sorted(found):
            at = bisect(kept, (start, end, edits))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, edits))
        return kept


def positions(text: bytes, phrase: bytes) -> list[int]:
    """Where ``phrase`` stands as whole words in space-joined words."""
    found, at = [], text.find(phrase)
    while at >= 0:
        end = at + len(phrase)
        if (at == 0 or text[at - 1] == 32) and (end == len(text) or text[end] == 32):
            found.append(at)
        at = text.find(phrase, at + 1)
    return found


def _scan(data: bytes, notices: list[Notice]) -> tuple[int, float, pa.StructArray]:
    """Number of words, score and spans of a text."""
    words = data.translate(_WORD_BYTES).split()
    text = b" ".join(words)
    named = sorted((at, at + len(name), 0, label) for name, label in NAMES.items() for at in positions(text, name))
    close, score = [], 1.0 if named else 0.0
    for notice in notices:
        for start, end, edits in notice.matches(text):
            close.append((start, end, edits, notice.label))
            score = max(score, 1 - edits / notice.size)
    spans = named + sorted(close)
    starts, ends, edits, labels = zip(*spans) if spans else ((), (), (), ())
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    columns = [
        pa.array(labels, pa.string()),
        pa.array(np.searchsorted(spaces, np.array(starts, np.int64))),
        pa.array(np.searchsorted(spaces, np.array(ends, np.int64))),
        pa.array(edits, pa.int64()),
        pa.array(np.arange(len(spans)) < len(named)),
    ]
    return len(words), score, pa.StructArray.from_arrays(columns, ["label", "first", "last", "edits", "named"])


def with_licenses(docs: DataFrame, out: str = "licenses", notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add the struct ``out``: ``n_words``, ``score`` (1 for a license named or
    quoted exactly, less for each edit, 0 for none) and ``spans``, an array of
    ``label``, ``first`` and ``last`` word (from 0), ``edits`` and ``named``
    (found by name, not by notice). Null and empty texts have no words."""

    @F.arrow_udf(
        "struct<n_words: bigint, score: double, spans: array<struct<"
        "label: string, first: bigint, last: bigint, edits: bigint, named: boolean>>>"
    )
    def find(texts: pa.Array) -> pa.Array:
        compiled = [Notice(text, label) for text, label in notices.items()]
        # One text at a time leaves Arrow's memory, as texts may be very long.
        rows = [_scan(text.as_py() or b"", compiled) for text in texts]
        counts, scores, spans = zip(*rows) if rows else ((), (), ())
        at = pa.array(np.cumsum([0, *map(len, spans)]), pa.int32())
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(scores, pa.float64()),
                pa.ListArray.from_arrays(at, pa.concat_arrays([_scan(b"", [])[2], *spans])),
            ],
            ["n_words", "score", "spans"],
        )

    return docs.withColumn(out, find(F.col("text").cast("binary")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_licenses(docs).select("doc_id", "licenses.*")
    named = F.filter("spans", lambda s: s["named"])
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["first"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        "score",
    )
