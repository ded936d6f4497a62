"""Corpus-tuning and trend queries over the raw Hebrew corpus: how selected
collocations evolve, collocations of sliding multi-decade windows, and words
frequent enough to belong on the stop list.

Each query function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.operators.bursts import pair_bursts as bursts_of
from smichut.operators.counting import contingency, pair_counts
from smichut.operators.significance import significant_pairs
from smichut.operators.sizing import saved, small_side
from smichut.plans.hebrew import (
    clean_hebrew,
    hebrew_lines,
    hebrew_pairs,
    hebrew_scores,
    hebrew_stop_words,
)
from smichut.plans.job import collocations_from_scores, extract_collocations
from smichut.plans.sql_text import hebrew_clean_sql, scores_sql, selection_sql

WINDOW_YEARS = 30
WINDOW_STEP = 10


def collocation_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair selected in some decade (npmi >= 0.8 or share >= 0.5,
    ten per decade): its count and score in every decade where it is scored,
    and whether it was selected there."""
    scores = saved(hebrew_scores(spark, data_dir))
    chosen = saved(collocations_from_scores(scores, 0.8, 0.5, k=10))
    # At most ten pairs per decade, so the list is small; it is size-checked.
    selected = small_side(chosen.select("w1", "w2").distinct())
    flags = chosen.select("decade", "w1", "w2", F.lit(True).alias("_sel"))
    scored = scores.join(selected, ["w1", "w2"], "left_semi")
    return scored.join(flags, ["decade", "w1", "w2"], "left").select(
        "w1",
        "w2",
        "decade",
        "c",
        "npmi",
        F.coalesce(F.col("_sel"), F.lit(False)).alias("selected"),
    )


def window_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest pairs (npmi >= 0.8 or share >= 0.5) of every 30-year
    window starting on a decade, each window scored as its own corpus.

    Each cleaned row belongs to the three windows that cover its decade; the
    rows are repeated once per window, so sparse early decades borrow counts
    from their neighbours."""
    pairs = hebrew_pairs(spark, data_dir)
    offsets = F.sequence(F.lit(0), F.lit(WINDOW_YEARS - WINDOW_STEP), F.lit(WINDOW_STEP))
    windows = pairs.select(
        F.explode(F.transform(offsets, lambda o: F.col("decade") - o)).alias("window_start"),
        "w1",
        "w2",
        "occ",
    )
    return extract_collocations(windows, 0.8, 0.5, k=10, keys=("window_start",))


def stop_word_candidates(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, min_decades: int = 3
) -> DataFrame:
    """Words not on the stop list that take at least ``min_share`` of their
    decade's word positions in at least half of the decades where they occur
    (and occur in ``min_decades`` decades or more).

    A word's share in a decade is its count as first plus as second word over
    2n. Output: word, decades, frequent_decades, max_share."""
    pairs = clean_hebrew(hebrew_lines(spark, data_dir), hebrew_stop_words(spark, data_dir))
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("occ").alias("occ")),
        F.struct(F.col("w2").alias("word"), F.col("occ").alias("occ")),
    )
    words = saved(
        pairs.select("decade", F.inline(sides)).groupBy("decade", "word").agg(F.sum("occ").alias("occ"))
    )
    # Every occurrence of a pair counts twice, once for each of its words.
    totals = small_side(words.groupBy("decade").agg(F.sum("occ").alias("positions")))
    shares = words.join(totals, "decade").withColumn("share", F.col("occ") / F.col("positions"))
    per_word = shares.groupBy("word").agg(
        F.count(F.lit(1)).alias("decades"),
        F.count(F.when(F.col("share") >= min_share, F.lit(1))).alias("frequent_decades"),
        F.max("share").alias("max_share"),
    )
    return per_word.where(
        (F.col("decades") >= min_decades) & (F.col("frequent_decades") * 2 >= F.col("decades"))
    )


def significant_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Hebrew pair that occurs together more often than chance explains, per
    decade, with at most one false find in a hundred expected."""
    return significant_pairs(saved(contingency(hebrew_pairs(spark, data_dir))))


def pair_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When Hebrew pairs were in vogue: the runs of decades in which a pair is
    unusually frequent against its whole history."""
    return bursts_of(pair_counts(hebrew_pairs(spark, data_dir)))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

_SCORED = "WITH" + hebrew_clean_sql(10) + scores_sql()

COLLOCATION_TRAJECTORIES_SQL = _SCORED + ",\nchosen AS (" + selection_sql(0.8, 0.5, 10) + """)
SELECT s.w1, s.w2, s.period AS decade, s.c, s.npmi, (ch.rank IS NOT NULL) AS selected
FROM scores s
LEFT JOIN chosen ch ON ch.period = s.period AND ch.w1 = s.w1 AND ch.w2 = s.w2
WHERE (s.w1, s.w2) IN (SELECT (w1, w2) FROM chosen)"""

WINDOW_COLLOCATIONS_SQL = (
    "SELECT period AS window_start, rank, w1, w2, c, npmi FROM (WITH"
    + hebrew_clean_sql(10).replace("clean AS (", "decades AS (", 1)
    + """,
clean AS (SELECT period - o AS period, w1, w2, occ FROM decades, (VALUES (0), (10), (20)) v(o))"""
    + scores_sql()
    + selection_sql(0.8, 0.5, 10)
    + ")"
)

STOP_WORD_CANDIDATES_SQL = "WITH" + hebrew_clean_sql(10) + """,
words AS (
  SELECT period, word, sum(occ) AS occ FROM (
    SELECT period, w1 AS word, occ FROM clean UNION ALL SELECT period, w2, occ FROM clean
  ) GROUP BY period, word
),
totals AS (SELECT period, sum(occ) * 2 AS positions FROM clean GROUP BY period),
per_word AS (
  SELECT word, count(*) AS decades,
         count(*) FILTER (WHERE occ / positions >= 0.01) AS frequent_decades,
         max(occ / positions) AS max_share
  FROM words JOIN totals USING (period) GROUP BY word
)
SELECT * FROM per_word WHERE decades >= 3 AND frequent_decades * 2 >= decades"""
