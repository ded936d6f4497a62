"""Words compared by their partners, against all pairs of words."""

from __future__ import annotations

import math
import random

from smichut.operators import partners


def cosine(a: dict, b: dict) -> float:
    squares = lambda v: sum(w * w for w in v.values())
    return round(sum(a[p] * b[p] for p in a.keys() & b.keys()) / math.sqrt(squares(a) * squares(b)), 9)


def test_similar_words_with_a_partner_common_to_all(spark, monkeypatch):
    """One partner follows every word, so all words share it; several blocks."""
    monkeypatch.setattr(partners, "BLOCK_ROWS", 150)
    rng = random.Random(1)
    words = {f"w{i:03}": {"all": 0.5} | {f"p{rng.randrange(40)}": rng.randint(1, 9) / 10 for _ in range(9)} for i in range(90)}
    words["copy"] = dict(words["w000"])
    words["few"] = {"all": 0.5, "p1": 0.1}
    rows = [(w, p, x) for w, own in words.items() for p, x in own.items()]
    table = spark.createDataFrame(rows, "word string, partner string, weight double")
    found = {(r.word, r.rank): (r.similar_word, r.shared, r.similarity) for r in partners.similar_words(table).collect()}
    usable = {w: own for w, own in words.items() if len(own) >= 5}
    expected = {}
    for word, own in usable.items():
        near = sorted((-cosine(own, v), other) for other, v in usable.items() if other != word)
        for rank, (minus, other) in enumerate(near[:10], 1):
            expected[word, rank] = (other, len(own.keys() & usable[other].keys()), -minus)
    assert found == expected


def test_changed_partners_without_shared_ones(spark):
    rows = [(1700, "old", f"a{i}", 0.5) for i in range(5)] + [(1800, "old", f"b{i}", 0.5) for i in range(6)]
    rows += [(c, "same", f"a{i}", 0.1 * (i + 1)) for c in (1700, 1800) for i in range(5)]
    rows += [(1900, "late", f"a{i}", 0.5) for i in range(9)] + [(1700, "gap", f"a{i}", 0.5) for i in range(9)]
    rows += [(1900, "gap", f"a{i}", 0.5) for i in range(9)] + [(1900, "same", "a1", 0.5)]
    table = spark.createDataFrame(rows, "century int, word string, partner string, weight double")
    found = {tuple(r) for r in partners.changed_partners(table, "century", 100).collect()}
    assert found == {(1800, "old", 6, 5, 0, 0.0), (1800, "same", 5, 5, 5, 1.0)}
