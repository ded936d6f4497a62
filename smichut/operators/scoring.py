"""Scores of contingency rows: PMI, probability, NPMI and each pair's share of
its period's summed NPMI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.functions import scores as S
from smichut.operators.sizing import small_side

# Scores carry nine decimals, so a decimal sum with nine places is exact and
# independent of the order in which partitions are added.
_SUM_TYPE = "decimal(38,9)"


def score_pairs(counts: DataFrame) -> DataFrame:
    """Add ``pmi``, ``p`` and ``npmi`` to contingency rows; narrow, no shuffle."""
    c, c1, c2, n = (F.col(x) for x in ("c", "c1", "c2", "n"))
    return counts.withColumns(
        {"pmi": S.pmi(c, c1, c2, n), "p": S.probability(c, n), "npmi": S.npmi(c, c1, c2, n)}
    )


def npmi_totals(scores: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """``keys, npmi_sum``: the sum of the period's non-NULL scores over all its
    pairs, negative ones included, before any threshold (NULL when a period
    has no score at all)."""
    total = F.sum(F.col("npmi").cast(_SUM_TYPE)).cast("double")
    return scores.groupBy(*keys).agg(total.alias("npmi_sum"))


def with_relative_npmi(scores: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """Add ``npmi_sum`` and ``rel_npmi = npmi / npmi_sum`` (NULL when the sum
    is 0 or the score NULL).

    The per-period sums are aggregated first and joined back as a
    size-checked broadcast, so the pair table is never shuffled by period.
    When a period's sum is negative the share flips sign and negative scores
    get positive shares; the formula is kept as written.
    """
    totals = small_side(npmi_totals(scores, keys))
    joined = scores.join(totals, list(keys))
    return joined.withColumn("rel_npmi", S.relative_share(F.col("npmi"), F.col("npmi_sum")))
