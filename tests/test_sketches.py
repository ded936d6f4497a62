"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from smichut.operators import sketches
from smichut.operators.counting import pair_counts
from smichut.plans.hebrew import hebrew_pairs, hebrew_scores


def test_distinct_pairs_within_five_percent(spark, sf_medium):
    pairs = hebrew_pairs(spark, sf_medium)
    exact = {r.decade: r.k for r in pair_counts(pairs).groupBy("decade").agg(F.count("*").alias("k")).collect()}
    est = {r.decade: r.est_pairs for r in sketches.approx_distinct_pairs(pairs).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("share, error", [(0.01, 0.002), (0.05, 0.02)])
def test_heavy_pairs_bounds(spark, sf_medium, share, error):
    pairs = hebrew_pairs(spark, sf_medium).repartition(6)
    exact = pair_counts(pairs).collect()
    n = {}
    for r in exact:
        n[r.decade] = n.get(r.decade, 0) + r.c
    # Small capacities force the pruning path on this small corpus.
    found = {
        (r.decade, r.w1, r.w2): r.c_est
        for r in sketches.approx_heavy_pairs(pairs, share, error).collect()
    }
    for r in exact:
        key = (r.decade, r.w1, r.w2)
        if r.c >= share * n[r.decade]:
            assert key in found
        if r.c < (share - error) * n[r.decade]:
            assert key not in found
        if key in found:
            assert r.c - error * n[r.decade] <= found[key] <= r.c


def test_quantile_ranks_within_one_percent(spark, sf_medium):
    scores = hebrew_scores(spark, sf_medium).where("npmi IS NOT NULL")
    per = {}
    for r in scores.select("decade", "npmi").collect():
        per.setdefault(r.decade, []).append(r.npmi)
    for r in sketches.approx_quantiles(scores).collect():
        values = sorted(per[r.decade])
        m = len(values)
        assert r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * m)
            lo = values.index(v) + 1
            hi = m - values[::-1].index(v)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else m) <= 0.01 * m + 1
