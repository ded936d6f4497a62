"""Word vectors against the best possible ones, from a full decomposition."""

from __future__ import annotations

import random

import numpy as np
import pytest

from smichut.operators.vectors import LENGTH, word_vectors

SCHEMA = "word string, partner string, weight double"


@pytest.mark.parametrize(("words", "pairs"), [(150, 1500), (6, 9)])
def test_inner_products_come_close_to_the_weights(spark, words, pairs):
    draw = random.Random(3)
    chosen = {(draw.randrange(words), draw.randrange(words)): draw.uniform(0.01, 1) for _ in range(pairs)}
    rows = [(f"a{i}", f"b{k}", weight) for (i, k), weight in chosen.items()]
    found = word_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    vectors = {(r.role, r.word): np.array(r.vector) for r in found}
    assert len(vectors) == len(found)
    assert vectors.keys() == {("first", a) for a, _, _ in rows} | {("second", b) for _, b, _ in rows}
    assert all(len(v) == LENGTH and np.isfinite(v).all() for v in vectors.values())
    weights, close = np.zeros((words, words)), np.zeros((words, words))
    for (i, k), weight in chosen.items():
        weights[i, k] = weight
    for i in range(words):
        for k in range(words):
            if ("first", f"a{i}") in vectors and ("second", f"b{k}") in vectors:
                close[i, k] = vectors["first", f"a{i}"] @ vectors["second", f"b{k}"]
    explained = (weights**2).sum() - ((weights - close) ** 2).sum()
    assert explained >= 0.98 * (np.linalg.svd(weights, compute_uv=False)[:LENGTH] ** 2).sum()


def test_no_pairs_give_no_vectors(spark):
    assert word_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
