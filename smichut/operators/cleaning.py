"""Filters and projections applied before counting: period bucketing, the
alphabet test and the stop list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.functions.periods import period_of
from smichut.functions.words import is_word
from smichut.operators.sizing import small_side


def with_period(
    df: DataFrame, period_years: int | Column = 10, year_col: str = "year", period_col: str = "decade"
) -> DataFrame:
    """Add the period column ``(year div period_years) * period_years``."""
    return df.withColumn(period_col, period_of(year_col, period_years))


def keep_alphabet(df: DataFrame, alphabet: str) -> DataFrame:
    """Keep pairs whose two words are each wholly words of the alphabet
    (``"hebrew"``, ``"letters"`` or a Java pattern)."""
    return df.where(is_word("w1", alphabet) & is_word("w2", alphabet))


def drop_stop_words(df: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop a pair if either word exactly equals a stop word.

    The whole pair is dropped; its neighbours are not joined up. The stop list
    (column ``word``) is size-checked and broadcast, so the corpus is never
    shuffled for it.
    """
    if stop_words is None:
        return df
    stops = small_side(stop_words.select("word").where(F.col("word").isNotNull()).distinct())
    out = df.join(stops.withColumnRenamed("word", "w1"), "w1", "left_anti")
    return out.join(stops.withColumnRenamed("word", "w2"), "w2", "left_anti")


def stop_word_flag(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``stop_hit``: true when w1 or w2 is a stop word (kept rows only
    flagged, nothing dropped)."""
    stops = small_side(stop_words.select("word").where(F.col("word").isNotNull()).distinct())
    s1 = stops.select(F.col("word").alias("w1"), F.lit(True).alias("_s1"))
    s2 = stops.select(F.col("word").alias("w2"), F.lit(True).alias("_s2"))
    flagged = df.join(s1, "w1", "left").join(s2, "w2", "left")
    return flagged.withColumn(
        "stop_hit", F.coalesce(F.col("_s1"), F.lit(False)) | F.coalesce(F.col("_s2"), F.lit(False))
    ).drop("_s1", "_s2")


def clean_pairs(
    df: DataFrame,
    alphabet: str,
    stop_words: DataFrame | None,
    period_years: int = 10,
    period_col: str = "decade",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """The cleaned corpus: ``keys``, period, w1, w2, occ.

    Drops NULL fields and non-positive counts, applies the alphabet test and
    the stop list, then buckets years into periods.
    """
    valid = df.where(
        F.col("w1").isNotNull()
        & F.col("w2").isNotNull()
        & F.col("year").isNotNull()
        & F.col("occ").isNotNull()
        & (F.col("occ") > 0)
    )
    kept = drop_stop_words(keep_alphabet(valid, alphabet), stop_words)
    return with_period(kept, period_years, period_col=period_col).select(
        *keys, period_col, "w1", "w2", "occ"
    )
