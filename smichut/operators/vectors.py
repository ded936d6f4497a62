"""Word vectors from weighted word pairs, by subspace iteration.

The weights form a matrix with a row for each first word and a column for each
second word. Its strongest directions are found by multiplying a narrow block of
columns with the matrix and its transpose in turn, which are joins and sums.
Only products of the block with itself, whose size is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.sizing import saved

# Numbers in a vector, and columns of the block. Spare columns speed it up.
LENGTH = 50
WIDTH = 100

# The iteration ends when a step adds less than this share to what the vectors explain.
LEAST_GAIN = 0.002
_TINY = 1e-12


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), WIDTH)


def products(block: DataFrame) -> np.ndarray:
    """The inner products of the columns of ``block`` (``word``, ``v``)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for batch in batches:
            rows = _matrix(batch.column("v"))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(WIDTH * WIDTH)), pa.array(total.ravel())], ["cell", "part"])

    parts = block.select("v").mapInArrow(add_up, "cell bigint, part double")
    out = np.zeros(WIDTH * WIDTH)
    for row in parts.groupBy("cell").agg(F.sum("part").alias("total")).collect():
        out[row.cell] = row.total
    return out.reshape(WIDTH, WIDTH)


def turned(block: DataFrame, by: np.ndarray) -> DataFrame:
    """``block`` with each vector multiplied by the small matrix ``by``."""

    def turn(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors) @ by
        at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * by.shape[1])
        return pa.ListArray.from_arrays(at, pa.array(rows.ravel()))

    return block.select("word", F.arrow_udf(turn, "array<double>")("v").alias("v"))


def upright(squares: np.ndarray) -> np.ndarray:
    """What makes the columns with these inner products orthonormal. Columns
    that depend on others become zero."""
    sizes, directions = np.linalg.eigh(squares)
    used = sizes > _TINY * max(sizes.max(), _TINY)
    return directions * np.where(used, 1 / np.sqrt(np.where(used, sizes, 1)), 0)


def times(weights: DataFrame, block: DataFrame, word: str, other: str) -> DataFrame:
    """For each ``word`` the sum of its others' vectors, times their weights."""
    joined = weights.join(block.withColumnRenamed("word", other), other)
    sums = ", ".join(f"sum(weight * v[{k}])" for k in range(WIDTH))
    return saved(joined.groupBy(F.col(word).alias("word")).agg(F.expr(f"array({sums})").alias("v")))


def word_vectors(weights: DataFrame) -> DataFrame:
    """``word``, ``role`` (``first`` or ``second``) and ``vector``, 50 numbers.

    ``weights`` has ``word``, ``partner`` and ``weight``, one row for each pair.
    The inner product of a word's ``first`` and a partner's ``second`` vector
    comes close to their weight, and to 0 for pairs that have none, with nearly
    the least squared error that vectors of this length allow. Reruns agree but
    for rounding. An empty table gives no rows.
    """
    weights = saved(weights.select("word", "partner", "weight"))
    sign = lambda k: F.when(F.xxhash64("partner", k) % 2 == 0, 1.0).otherwise(-1.0)
    start = F.transform(F.sequence(F.lit(1), F.lit(WIDTH)), sign)
    second = saved(weights.select("partner").distinct().select(F.col("partner").alias("word"), start.alias("v")))
    explained = 0.0
    while True:
        second = saved(turned(second, upright(products(second))))
        first = times(weights, second, "word", "partner")
        squares = products(first)
        sizes, directions = np.linalg.eigh(squares)
        strongest = np.maximum(sizes[::-1][:LENGTH], 0)
        if strongest.sum() <= explained * (1 + LEAST_GAIN):
            break
        explained = strongest.sum()
        second = times(weights, turned(first, upright(squares)), "partner", "word")
    # Both roles share the strength of each direction evenly.
    kept, root = directions[:, ::-1][:, :LENGTH], strongest**0.25
    used = strongest > _TINY * max(strongest.max(), _TINY)
    first = turned(first, kept * np.where(used, 1 / np.where(used, root, 1), 0))
    second = turned(second, kept * root)
    named = lambda block, role: block.select("word", F.lit(role).alias("role"), F.col("v").alias("vector"))
    return named(first, "first").union(named(second, "second"))
