"""Significant pairs and bursts, against plain versions in one process."""

from __future__ import annotations

import itertools
import math
import random

from smichut.operators.bursts import pair_bursts
from smichut.operators.significance import significant_pairs
from smichut.plans import trends
from smichut.plans.hebrew import hebrew_count_stage


def significant(rows: list[tuple]) -> dict[tuple, tuple[float, float]]:
    """Decade, w1 and w2 of the significant pairs, with expected count and score."""
    found = {}
    for decade in {r[0] for r in rows}:
        tested = []
        for _, w1, w2, c, c1, c2, n in (r for r in rows if r[0] == decade):
            cells = [(c, c1, c2), (c1 - c, c1, n - c2), (c2 - c, n - c1, c2), (n - c1 - c2 + c, n - c1, n - c2)]
            score = 2 * sum(o * math.log(o / (row * column / n)) for o, row, column in cells if o)
            tested.append((math.erfc(math.sqrt(max(score, 0) / 2)), w1, w2, c, c1 * c2 / n, score))
        tested.sort()
        limit = max((t[0] for k, t in enumerate(tested, 1) if t[0] <= 0.01 * k / len(tested)), default=-1)
        found |= {(decade, w1, w2): (e, s) for p, w1, w2, c, e, s in tested if p <= limit and c > e}
    return found


def same(found, expected) -> None:
    got = {(r.decade, r.w1, r.w2): (r.expected, r.log_likelihood) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (e, s) in expected.items():
        assert math.isclose(got[key][0], e) and math.isclose(got[key][1], s, rel_tol=1e-6, abs_tol=1e-6)


def test_significant_pairs(spark, sf_small):
    """Some pairs of the corpus are significant and some are not."""
    rows = [tuple(r) for r in hebrew_count_stage(spark, sf_small).collect()]
    expected = significant(rows)
    assert 0 < len(expected) < len(rows)
    same(trends.significant_collocations(spark, sf_small), expected)


def test_ties_and_decades_without_finds(spark):
    rows = [(1900, f"a{i}", f"b{i}", 10, 10, 10, 100) for i in range(10)]
    rows += [(1910, f"a{i}", f"b{j}", 5, 20, 20, 80) for i in range(4) for j in range(4)]
    rows += [(1920, "only", "pair", 7, 7, 7, 7)]
    counts = spark.createDataFrame(rows, "decade int, w1 string, w2 string, c bigint, c1 bigint, c2 bigint, n bigint")
    expected = significant(rows)
    assert len(expected) == 10
    same(significant_pairs(counts), expected)


def best_bursts(series: list[int], totals: list[int]) -> list[tuple[int, int]]:
    """The best bursts by trying all sequences of states."""
    share = sum(series) / sum(totals)
    gains = [c * math.log(2) - n * math.log1p(share) for c, n in zip(series, totals)]

    def worth(states):
        runs = sum(1 for i, s in enumerate(states) if s and not (i and states[i - 1]))
        return (-round(sum(g for g, s in zip(gains, states) if s) - runs * math.log(len(totals)), 9), sum(states))

    states = (*min(itertools.product((0, 1), repeat=len(totals)), key=worth), 0)
    starts = [i for i, s in enumerate(states) if s and not (i and states[i - 1])]
    return [(i, states.index(0, i) - 1) for i in starts]


def test_bursts_equal_trying_all_states(spark):
    """Random histories, an even one, and one with two bursts."""
    rng = random.Random(5)
    histories = {f"w{i}": [rng.choice([0, 0, 1, 3, 20, 60]) for _ in range(7)] for i in range(40)}
    histories |= {"even": [10] * 7, "two": [60, 60, 0, 0, 0, 60, 60], "filler": [800] * 7}
    totals = [sum(h[d] for h in histories.values()) for d in range(7)]
    rows = [(1900 + 20 * d, w, "x", c) for w, h in histories.items() for d, c in enumerate(h) if c]
    found = pair_bursts(spark.createDataFrame(rows, "decade int, w1 string, w2 string, c bigint")).collect()
    got = {(r.w1, r.first_decade, r.last_decade): r.c for r in found}
    expected = {
        (w, 1900 + 20 * a, 1900 + 20 * b): sum(h[a : b + 1]) for w, h in histories.items() for a, b in best_bursts(h, totals)
    }
    assert got == expected and sum(w == "two" for w, _, _ in got) == 2 and all(w != "even" for w, _, _ in got)


def test_bursts_of_the_corpus(spark, sf_small):
    found = trends.pair_bursts(spark, sf_small)
    assert found.columns == ["w1", "w2", "first_decade", "last_decade", "c", "gain"]
    assert found.where("gain <= 0 or c <= 0 or first_decade > last_decade").isEmpty() and not found.isEmpty()
