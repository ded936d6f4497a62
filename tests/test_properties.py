"""Laws the counts and scores obey on generated corpora."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from smichut.operators.cleaning import clean_pairs
from smichut.operators.counting import contingency
from smichut.operators.scoring import score_pairs
from smichut.plans.job import extract_collocations

WORDS = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa"]


def corpus_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # Zipf-like: early words are much more frequent.
        w1 = WORDS[min(int(rnd.paretovariate(1.2)) - 1, len(WORDS) - 1)]
        w2 = rnd.choice(WORDS)
        rows.append((w1, w2, rnd.choice([1955, 1961, 1968, 1972, -45]), rnd.randint(1, 50)))
    return rows


def scores_of(spark, rows):
    df = spark.createDataFrame(rows, "w1 string, w2 string, year int, occ bigint")
    return score_pairs(contingency(clean_pairs(df, "letters", None)))


def as_map(df):
    return {(r.decade, r.w1, r.w2): r for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_marginals_sum_to_n_and_scores_bounded(spark, seed):
    s = scores_of(spark, corpus_rows(seed))
    per = s.groupBy("decade").agg(F.sum("c").alias("sc"), F.max("n").alias("n"), F.min("n").alias("n0"))
    assert all(r.sc == r.n == r.n0 for r in per.collect())
    c1 = s.select("decade", "w1", "c1").distinct().groupBy("decade").agg(F.sum("c1").alias("t"))
    c2 = s.select("decade", "w2", "c2").distinct().groupBy("decade").agg(F.sum("c2").alias("t"))
    n = {r.decade: r.n for r in per.collect()}
    assert all(r.t == n[r.decade] for r in c1.collect())
    assert all(r.t == n[r.decade] for r in c2.collect())
    assert s.where("npmi < -1 OR npmi > 1 OR isnan(npmi) OR isnan(pmi)").count() == 0


def test_scaling_splitting_and_partitioning_keep_scores(spark):
    rows = corpus_rows(3)
    base = as_map(scores_of(spark, rows))
    scaled = as_map(scores_of(spark, [(a, b, y, o * 7) for a, b, y, o in rows]))
    split = as_map(
        scores_of(spark, [r for a, b, y, o in rows for r in ((a, b, y, 1), (a, b, y, o - 1)) if r[3] > 0])
    )
    df = spark.createDataFrame(rows, "w1 string, w2 string, year int, occ bigint").repartition(5)
    repart = as_map(score_pairs(contingency(clean_pairs(df, "letters", None))))
    for other in (scaled, split, repart):
        assert other.keys() == base.keys()
        for k, r in base.items():
            assert other[k].npmi == r.npmi


def test_swapping_words_swaps_marginals(spark):
    rows = corpus_rows(4)
    base = as_map(scores_of(spark, rows))
    swapped = as_map(scores_of(spark, [(b, a, y, o) for a, b, y, o in rows]))
    for (d, w1, w2), r in base.items():
        s = swapped[(d, w2, w1)]
        assert (s.c1, s.c2, s.c, s.n) == (r.c2, r.c1, r.c, r.n)
        assert s.npmi == r.npmi


def test_stop_words_and_new_decades_change_no_existing_score(spark):
    rows = corpus_rows(5)
    base = as_map(scores_of(spark, rows))
    extra = rows + [("the", w, 1961, 99) for w in WORDS] + [("alpha", "beta", 2011, 5)]
    df = spark.createDataFrame(extra, "w1 string, w2 string, year int, occ bigint")
    stops = spark.createDataFrame([("the",)], "word string")
    more = as_map(score_pairs(contingency(clean_pairs(df, "letters", stops))))
    assert {k: v.npmi for k, v in more.items() if k[0] != 2010} == {k: v.npmi for k, v in base.items()}


def test_raising_threshold_only_removes_rows(spark):
    df = spark.createDataFrame(corpus_rows(6), "w1 string, w2 string, year int, occ bigint")
    pairs = clean_pairs(df, "letters", None)
    low = {(r.decade, r.w1, r.w2) for r in extract_collocations(pairs, 0.1, 9, k=1000).collect()}
    high = {(r.decade, r.w1, r.w2) for r in extract_collocations(pairs, 0.3, 9, k=1000).collect()}
    assert high <= low


def test_negative_year_truncates_toward_zero(spark):
    s = scores_of(spark, [("aa", "bb", -45, 1), ("aa", "cc", -45, 2)])
    assert {r.decade for r in s.collect()} == {-40}


def test_hot_word_split_gives_the_same_counts(spark):
    # A third of all rows start with the same word.
    rows = spark.range(30000).select(
        F.lit(1990).alias("decade"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("w"), (F.col("id") % 97).cast("string")))
        .alias("w1"),
        F.concat(F.lit("v"), (F.col("id") % 503).cast("string")).alias("w2"),
        F.lit(1).cast("bigint").alias("occ"),
    )
    plain = contingency(rows)
    split = contingency(rows, split_target_rows=50)
    assert sorted(plain.collect()) == sorted(split.collect())
    hot = split.where("w1 = 'hot'").select("c1").distinct().collect()
    assert [r.c1 for r in hot] == [10000]


def test_rank_all_matches_a_single_task_ranking(spark):
    from pyspark.sql import Window

    from smichut.operators.selection import rank_all

    rows = [(d, f"a{i % 37}", f"b{i % 41}", float((i * 7919) % 101) / 100) for i in range(3000) for d in (1990, 2000)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, npmi double").dropDuplicates(
        ["decade", "w1", "w2"]
    ).repartition(7)
    got = {(r.decade, r.w1, r.w2): r.rank for r in rank_all(df).collect()}
    w = Window.partitionBy("decade").orderBy(F.col("npmi").desc(), "w1", "w2")
    exact = {(r.decade, r.w1, r.w2): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == exact


def test_word_counts_and_bounds(spark):
    from smichut.operators.counting import (
        first_word_counts,
        pair_counts,
        period_bounds,
        period_totals,
        second_word_counts,
    )

    df = spark.createDataFrame(corpus_rows(8), "w1 string, w2 string, year int, occ bigint")
    pairs = pair_counts(clean_pairs(df, "letters", None))
    n = {r.decade: r.n for r in period_totals(pairs).collect()}
    for marg, col in ((first_word_counts(pairs), "c1"), (second_word_counts(pairs), "c2")):
        sums = marg.groupBy("decade").agg(F.sum(col).alias("t")).collect()
        assert {r.decade: r.t for r in sums} == n
    bounds = period_bounds(pairs).first()
    assert (bounds.min_decade, bounds.max_decade) == (min(n), max(n))
