"""Hard negatives against a search of all rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from smichut.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def searched(rows, k=5):
    usable = [
        (i, np.floor(256 * np.array(v, np.float64)).astype(int), label)
        for i, v, label, _ in rows
        if label is not None and v and None not in v and np.isfinite(v).all()
    ]
    out = []
    for at, (anchor, own, label) in enumerate(usable):
        if anchor % 10:
            continue
        alike = [(-int(own @ v), i, n, other) for n, (i, v, other) in enumerate(usable) if n != at and len(v) == len(own)]
        alike.sort()
        for minus, positive, _, _ in [a for a in alike if a[3] == label][:k]:
            near = [a for a in alike if a[3] != label and -80 * minus <= -100 * a[0] <= -100 * minus][:k]
            out += [(anchor, positive, r, a[1], -minus, -a[0]) for r, a in enumerate(near, 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_equals_a_search_of_all_rows(spark, monkeypatch):
    """Clusters that cross labels, copies, ties, negative scores, other lengths
    and unusable vectors, in several shards and blocks."""
    monkeypatch.setattr(mining, "SHARD", 70)
    monkeypatch.setattr(mining, "ANCHORS", 9)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = []
    for i in range(300):
        centre = centres[rng.randrange(7)]
        rows.append((i, [round(x + rng.gauss(0, 0.2), 1) for x in centre], rng.randrange(3), "x"))
    rows += [(1000 + i, rows[0][1], i % 2, "x") for i in range(30)]
    rows += [(2000 + i, [1.0, 2.0, float(i)], i % 2, "x") for i in range(8)]
    rows += [
        (3000, None, 1, "x"), (3010, [], 1, "x"), (3020, [1.0, None] * 3, 1, "x"), (3030, [float("nan")] * 6, 1, "x"),
        (3040, [float("inf")] * 6, 1, "x"), (3050, [1.0] * 6, None, "x"), (3060, [0.0] * 6, 1, "x"),
    ]
    found = mining.hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == searched(rows)


def test_without_rows_or_anchors(spark):
    rows = [(1, [1.0, 2.0], 0, "x"), (2, [1.0, 2.0], 1, "x")]
    for docs, anchors in ((table(spark, rows).limit(0), F.lit(True)), (table(spark, rows), F.lit(None).cast("boolean"))):
        assert mining.hard_negatives(docs, anchors).count() == 0
