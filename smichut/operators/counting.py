"""Contingency counts per period.

``keys`` are the grouping columns that define one independent corpus, by
default just the period (``("decade",)``); a per-language run uses
``("lang", "decade")``. All counts are sums of ``occ``, never row counts.

Marginals are positional: ``c1`` counts a word only where it comes first,
``c2`` only where it comes second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.sizing import saved, small_side


def pair_counts(bigrams: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """``keys, w1, w2, c``: yearly rows rolled up per period.

    Spark aggregates partially before the shuffle, so a hot pair or word is
    combined map-side and each task ships one row per distinct pair it saw.
    """
    return bigrams.groupBy(*keys, "w1", "w2").agg(F.sum("occ").alias("c"))


def first_word_counts(pairs: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """``keys, w1, c1``: the left marginal."""
    return pairs.groupBy(*keys, "w1").agg(F.sum("c").alias("c1"))


def second_word_counts(pairs: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """``keys, w2, c2``: the right marginal."""
    return pairs.groupBy(*keys, "w2").agg(F.sum("c").alias("c2"))


def period_totals(pairs: DataFrame, keys: Sequence[str] = ("decade",)) -> DataFrame:
    """``keys, n``: pair occurrences per period."""
    return pairs.groupBy(*keys).agg(F.sum("c").alias("n"))


def period_bounds(totals: DataFrame, period_col: str = "decade") -> DataFrame:
    """One row: the first and last period with data (both NULL when empty)."""
    p = F.col(period_col)
    return totals.agg(F.min(p).alias(f"min_{period_col}"), F.max(p).alias(f"max_{period_col}"))


# Pair rows per task that a single word may bring into a marginal join before
# its rows are split over several tasks.
SPLIT_TARGET_ROWS = 2_000_000


def _marginal_join(
    target: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str],
    word: str,
    other: str,
    name: str,
    split_target_rows: int,
) -> DataFrame:
    """Attach the marginal ``name = sum(c)`` over ``(keys, word)`` of the
    pair table ``pairs`` to every row of ``target``.

    A word heading a large share of all pairs would put all its pair rows in
    one join task. The marginal aggregate also counts each word's pair rows;
    words above ``split_target_rows`` get ``ceil(rows / target)`` salt values.
    Their pair rows pick a salt by hashing the other word, and their single
    marginal row is replicated once per salt, so the join key
    ``(keys, word, salt)`` spreads the hot word evenly; every other word
    keeps salt 0.

    The list of split words is broadcast within the same plan: each listed
    word owns more than ``split_target_rows`` pair rows, so the list has at
    most ``pairs / split_target_rows`` rows (50,000 for 10^11 pairs), and
    Spark reuses the marginal's shuffle for both of its uses.
    """
    marginal = pairs.groupBy(*keys, word).agg(
        F.sum("c").alias(name), F.count(F.lit(1)).alias("_rows")
    )
    hot = F.broadcast(
        marginal.where(F.col("_rows") > split_target_rows).select(
            *keys, word, F.ceil(F.col("_rows") / split_target_rows).cast("int").alias("_splits")
        )
    )
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    salted_pairs = (
        target.join(hot, [*keys, word], "left")
        .withColumn("_salt", F.pmod(F.xxhash64(other), splits).cast("int"))
        .drop("_splits")
    )
    salted_marginal = (
        marginal.join(hot, [*keys, word], "left")
        .select(*keys, word, name, F.explode(F.sequence(F.lit(0), splits - 1)).alias("_salt"))
    )
    return salted_pairs.join(salted_marginal, [*keys, word, "_salt"]).drop("_salt")


def contingency(
    bigrams: DataFrame, keys: Sequence[str] = ("decade",), split_target_rows: int = SPLIT_TARGET_ROWS
) -> DataFrame:
    """``keys, w1, w2, c, c1, c2, n``: one row per distinct pair and period.

    The pair table is aggregated once and saved; see
    :func:`contingency_from_pairs`.
    """
    return contingency_from_pairs(saved(pair_counts(bigrams, keys)), keys, split_target_rows)


def contingency_from_pairs(
    pairs: DataFrame,
    keys: Sequence[str] = ("decade",),
    split_target_rows: int = SPLIT_TARGET_ROWS,
    min_count: int = 1,
) -> DataFrame:
    """Contingency rows of an aggregated pair table ``keys, w1, w2, c``, for the
    pairs with ``c >= min_count``. Rarer ones still count in ``c1, c2, n``.

    Marginals are aggregates joined back on ``(keys, w1)`` and
    ``(keys, w2)`` with hot words split over several tasks; the per-period
    totals are a size-checked broadcast.
    """
    keys = list(keys)
    n = small_side(period_totals(pairs, keys))
    frequent = pairs.where(F.col("c") >= min_count) if min_count > 1 else pairs
    with_c1 = _marginal_join(frequent, pairs, keys, "w1", "w2", "c1", split_target_rows)
    with_c2 = _marginal_join(with_c1, pairs, keys, "w2", "w1", "c2", split_target_rows)
    return with_c2.join(n, keys).select(*keys, "w1", "w2", "c", "c1", "c2", "n")


LEVELS = {3: "N", 0: "C", 1: "C1", 2: "C2"}


def count_levels(bigrams: DataFrame, period_col: str = "decade") -> DataFrame:
    """All four count granularities from one scan of the cleaned corpus:
    ``level, period, w1, w2, total``.

    ``N`` per period (w1, w2 NULL), ``C`` per pair, ``C1`` per first word
    (w2 NULL) and ``C2`` per second word (w1 NULL). Yearly rows are summed
    per pair first, so the grouping sets expand distinct pairs only.
    """
    p = F.col(period_col)
    grouped = pair_counts(bigrams, (period_col,)).groupingSets(
        [[p], [p, F.col("w1"), F.col("w2")], [p, F.col("w1")], [p, F.col("w2")]],
        p,
        F.col("w1"),
        F.col("w2"),
    ).agg(F.sum("c").alias("total"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 3, "N").when(F.col("_gid") == 0, "C").when(
        F.col("_gid") == 1, "C1"
    ).otherwise("C2")
    return grouped.select(level.alias("level"), period_col, "w1", "w2", "total")
