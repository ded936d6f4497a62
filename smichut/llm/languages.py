"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier for each bit tells
from a text's byte n-grams whether its language is among those with a 1 there.
A text gets the language whose codeword loses least against all answers, each
weighted by its confidence, so a few wrong answers do no harm. When the second
best is close, the prediction is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm.words import LOWER_ASCII, PIECE, mixed
from smichut.operators.sizing import small_side

# Hashed n-gram features, and the lengths of the n-grams in bytes.
FEATURES = 1 << 16
LENGTHS = (2, 3, 4)

# Texts of each language that the classifiers learn from, about. All are used
# where there are fewer.
TRAINING_TEXTS = 4_000

# Tasks that count the n-grams of one language.
COUNTING_TASKS = 8

# Lead in total loss under which a prediction counts as ambiguous.
CLOSE = 1.0

_LETTER_FREE = bytes(b if b > 96 and b < 123 or b > 127 else 32 for b in LOWER_ASCII)


def features(data: bytes) -> Iterator[np.ndarray]:
    """Hashed n-grams of the text's lower-cased words, each between spaces, by
    pieces of the text."""
    clean = b" ".join(data.translate(_LETTER_FREE).split())
    text = np.frombuffer(b" " + clean + b" " if clean else b"", np.uint8)
    for at in range(0, len(text) - 1, PIECE):
        raw = text[at : at + PIECE + max(LENGTHS) - 1].astype(np.uint64)
        grams, window = [], raw
        for length in range(2, max(LENGTHS) + 1):
            window = window[:-1] << np.uint64(8) | raw[length - 1 :]
            if length in LENGTHS:
                grams.append(window[:PIECE] + np.uint64(length << 40))
        yield (mixed(np.concatenate(grams)) >> np.uint64(64 - 16)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every way to part up to six
    languages in two, seeded random ways for more."""
    if languages < 2:
        return np.empty((languages, 0), np.int8)
    if languages <= 6:
        columns = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(columns, np.int8).reshape(-1, languages).T
    bits = 12 * math.ceil(math.log2(languages))
    draw = np.random.default_rng(languages)
    halves = np.resize([1, -1], languages).astype(np.int8)
    return np.array([draw.permutation(halves) for _ in range(bits)]).T


class Model:
    """Languages, their codewords and a weight for each feature and bit."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        self.weights = np.empty((counts.shape[1], self.codes.shape[1]), np.float32)
        for bit, sides in enumerate(self.codes.T):
            self.weights[:, bit] = np.log(shares[sides > 0].mean(axis=0) / shares[sides < 0].mean(axis=0))

    def predict(self, data: bytes | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether it is ambiguous.
        ``und`` stands for texts without letters; of languages that lose
        equally little, the first by code point is taken."""
        if not self.languages or not any(map(str.isalpha, data.decode() if data else "")):
            return "und", 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        answers, total = np.zeros(self.codes.shape[1]), 0
        for grams in features(data):
            total += len(grams)
            for at in range(0, len(grams), 1 << 16):
                answers += self.weights[grams[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        # Neighbouring n-grams overlap, so their evidence counts in part.
        answers /= len(LENGTHS) * math.sqrt(max(1, total) / 10)
        loss = np.logaddexp(0, -self.codes * answers).sum(axis=1)
        best = int(loss.argmin())
        lead = np.partition(loss, 1)[1] - loss[best]
        odds = np.exp(loss[best] - loss)
        return self.languages[best], float(1 / odds.sum()), bool(lead < CLOSE)


def trained(labelled: DataFrame) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are left
    out. Every task draws its part of a bounded sample before the texts are
    shuffled, and several tasks count the n-grams of each language."""
    known = labelled.filter("lang is not null and text is not null")
    rates = known.groupBy("lang").agg(F.least(F.lit(1.0), TRAINING_TEXTS / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(small_side(rates), "lang").filter(draw < F.col("rate")).select("lang", "text").distinct()
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(COUNTING_TASKS))

    def count(table: pa.Table) -> pa.Table:
        total = np.zeros(FEATURES, np.float32)
        for text in table.column("text"):
            counts = np.zeros(FEATURES, np.int64)
            for grams in features(text.as_py().encode()):
                counts += np.bincount(grams, minlength=FEATURES)
            # Long texts weigh more, but less than in proportion.
            total += counts / math.sqrt(max(1, counts.sum()))
        return pa.table({"lang": table.column("lang")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    totals: dict[str, np.ndarray] = {}
    parts = sample.groupBy("lang", part).applyInArrow(count, "lang string, counts binary")
    for row in sorted(parts.collect()):
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, np.float32)
    return Model(list(totals), np.array(list(totals.values())).reshape(-1, FEATURES))


def with_language(docs: DataFrame, model: Model, out: str = "language") -> DataFrame:
    """Add the struct ``out``: ``lang``, ``score`` and ``ambiguous``. Null
    texts and texts without letters get ``und`` and score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        rows = [shared.value.predict(data) for data in texts.to_pylist()]
        columns = zip(*rows) if rows else ((), (), ())
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "ambiguous"])

    kind = "struct<lang: string, score: double, ambiguous: boolean>"
    return docs.withColumn(out, F.arrow_udf(predict, kind)(F.col("text").cast("binary")))


def held_out() -> Column:
    """Whether a document takes no part in training: one in five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four in five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = trained(docs.filter(~held_out()).select("text", "lang"))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )
