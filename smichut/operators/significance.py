"""Pairs that occur together more often than chance explains: log-likelihood
ratio test (Dunning 1993) with a bounded share of false finds (Benjamini and
Hochberg 1995)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.operators.selection import numbered
from smichut.operators.sizing import small_side


def log_likelihood(c: Column, c1: Column, c2: Column, n: Column) -> Column:
    """The log-likelihood ratio of the two-by-two table of a pair.

    All four cells differ from their expected values by the same amount, which
    is taken from exact products. Its ratio to each expected value then keeps
    full precision where the counts are large and the difference is small.
    """
    exact = lambda x: x.cast("decimal(19,0)")
    excess = (exact(c) * exact(n) - exact(c1) * exact(c2)).cast("double") / n
    cells = [(c, c1, c2, excess), (c1 - c, c1, n - c2, -excess), (c2 - c, n - c1, c2, -excess), (n - c1 - c2 + c, n - c1, n - c2, excess)]
    terms = [
        F.when(observed > 0, observed * F.log1p(off / (row.cast("double") * column / n))).otherwise(0.0)
        for observed, row, column, off in cells
    ]
    return F.greatest(2 * sum(terms[1:], terms[0]), F.lit(0.0))


def _tail(values: pa.Array) -> pa.Array:
    """The probability that a chi-squared variable with one degree of freedom
    reaches each value."""
    return pa.array([math.erfc(math.sqrt(x / 2)) for x in values.to_pylist()], pa.float64())


def significant_pairs(counts: DataFrame, false_share: float = 0.01, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """Pairs of contingency rows that occur together significantly often:
    ``keys, w1, w2, c, expected, log_likelihood``.

    In each group of ``m`` pairs, those up to the last one in order of
    probability that has ``p <= false_share * place / m`` are significant, ties
    included. Places come from a distributed sort, so a group may be large.
    """
    keys = list(keys)
    c, c1, c2, n = (F.col(x) for x in ("c", "c1", "c2", "n"))
    tested = counts.select(
        *keys, "w1", "w2", "c", (c1.cast("double") * c2 / n).alias("expected"),
        log_likelihood(c, c1, c2, n).alias("log_likelihood"),
    )
    placed = numbered(tested, keys, [F.col("log_likelihood").desc()]).withColumn(
        "p", F.arrow_udf(_tail, "double")("log_likelihood")
    )
    passing = F.col("p") <= false_share * (F.col("number") + 1) / F.col("group_size")
    limits = small_side(placed.where(passing).groupBy(*keys).agg(F.max("p").alias("limit")))
    found = placed.join(limits, keys).where((F.col("p") <= F.col("limit")) & (F.col("c") > F.col("expected")))
    return found.select(*keys, "w1", "w2", "c", "expected", "log_likelihood")
