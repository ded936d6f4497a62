"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

import numpy as np
import pytest

from smichut.llm import near_duplicates, near_vectors
from smichut.llm.components import components


def grouped_by_hand(nodes: list, linked) -> tuple[dict, dict]:
    """Number of links and smallest connected node, comparing all pairs."""
    links = {a: [b for b in nodes if a != b and linked(a, b)] for a in nodes}
    smallest: dict = {}
    for node in sorted(nodes):
        stack = [node]
        while stack:
            at = stack.pop()
            if at not in smallest:
                smallest[at] = node
                stack += links[at]
    return {a: len(b) for a, b in links.items()}, smallest


def made_up_texts() -> dict[int, str | None]:
    """Texts of many sizes with copies that differ in a few words."""
    draw = random.Random(4)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "Same text", 4: "same  TEXT", 5: "same text more"}
    for size in (4, 7, 9, 11, 13, 14, 15, 20, 30, 60, 200, 820):
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for copy in range(5):
            changed = list(words)
            for _ in range(copy * size // 60 + (copy > 2)):
                changed[draw.randrange(size)] = f"v{draw.randrange(10**6)}"
            texts[len(texts)] = " ".join(changed + ["more"] * (copy % 2))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 80)])
@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_groups_of_texts(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    texts = made_up_texts()
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    _, expected = grouped_by_hand(list(texts), alike)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.grouped(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), expected[i]) for i in texts}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_key_and_pass_the_sketches(percent):
    draw = np.random.default_rng(percent)
    pool = np.unique(draw.integers(0, 2**63, 3_000).astype(np.uint64))
    signatures = near_duplicates.Signatures(percent, pool[::2], draw.integers(1, 9, len(pool[::2])))
    for size in [*range(1, 40), 150, 850, 1700]:
        for other in range(-(-size * percent // 100), size + 1, size // 50 + 1):
            # As few shared elements as a link allows.
            shared = -(-percent * (size + other) // (100 + percent))
            members = draw.permutation(pool)[: size + other - shared]
            a, b = np.sort(members[:size]), np.sort(members[size - shared :])
            met = 0
            for (part, keys), (other_part, other_keys) in product(signatures.parts(a), signatures.parts(b)):
                if np.intersect1d(keys, other_keys).size:
                    both = near_duplicates.sketch(part) + near_duplicates.sketch(other_part)
                    sketches, sizes = np.frombuffer(both, np.uint64).reshape(2, -1), np.array([len(part), len(other_part)])
                    found = near_duplicates.possible_links(np.zeros(2, np.int64), sizes, sketches, percent)
                    met += sum(len(rows) for rows, _ in found)
            assert met


@pytest.mark.parametrize("families, most", [(1, 40), (200, 16)])
def test_comparing_families_takes_little_memory(monkeypatch, families, most):
    monkeypatch.setattr(near_duplicates, "STEP_SHINGLES", 20_000)
    draw = np.random.default_rng(1)
    sets, expected = [], {}
    for family in range(families):
        shared = draw.integers(0, 1 << 63, 950, dtype=np.uint64)
        for copy in range(400 // families):
            own = draw.integers(0, 1 << 63, 50, dtype=np.uint64)
            expected[len(sets)] = len(sets) - copy
            sets.append(np.unique(np.concatenate([shared, own])))
    ids = np.arange(len(sets))
    tracemalloc.start()
    links = set(near_duplicates.scan_families(ids, np.array([*expected.values()]), sets, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < most * sum(map(len, sets))
    assert grouped_by_hand([*ids], lambda a, b: (a, b) in links or (b, a) in links)[1] == expected


def test_shingles_of_every_text_are_counted(spark):
    docs = spark.range(40_000).selectExpr("concat('a b c', if(id = 0, ' d', '')) as text")
    starts, counts = near_duplicates.shingle_counts(docs, 3)
    assert len(starts) == len(counts) and sorted(counts[counts > 0]) == [1, 40_000]


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c", 1), (1, "a b c", 2), (2, "d e f", 3), (2, "d e f", 3), (None, "a b c", 4), (7, None, 5), (7, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = sorted((r.doc_id, r.n) for r in near_duplicates.deduplicated(docs).collect())
    assert kept == [(1, 2), (2, 3), (7, 5), (7, 5)]
    assert near_duplicates.deduplicated(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("cell", "block"), [(4_000, 4_000), (20, 15)])
def test_groups_of_vectors(spark, monkeypatch, cell, block):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    near = centres[draw.integers(0, 12, 150)] + draw.normal(size=(150, 8)) * draw.choice([0.02, 0.12], (150, 1))
    vectors = {i: (row.tolist(), i % 3) for i, row in enumerate(near)}
    odd = [(None, 1), ([0.0] * 8, 1), ([float("nan")] * 8, 1), ([1.0] * 7 + [None], 1), (near[0].tolist(), None), ([1.0], 1)]
    vectors |= {150 + k: row for k, row in enumerate(odd)}

    def alike(a: int, b: int) -> bool:
        if max(a, b) >= 150 or vectors[a][1] != vectors[b][1]:
            return False
        u, v = near[a], near[b]
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98

    counts, smallest = grouped_by_hand(list(vectors), alike)
    rows = [(i, vector, label) for i, (vector, label) in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.with_groups(table).collect()}
    assert found == {i: (counts[i], smallest[i], smallest[i] == i) for i in vectors}
    assert near_vectors.with_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [4_000, 3])
def test_vectors_of_each_length_are_compared(spark, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    vectors = [[]] * 9 + [[1.0, 0.0]] * 3 + [[0.0, 1.0]] * 2 + [[1.0, 0.0, 0.0]] * 2 + [[1.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.with_groups(table).collect()}
    same = {i: [k for k, v in enumerate(vectors) if v == vectors[i]] if vectors[i] else [i] for i in range(len(vectors))}
    assert found == {i: (len(ids) - 1, ids[0]) for i, ids in same.items()}


def test_components_of_long_paths(spark):
    order = random.Random(1).sample(range(60), 60)
    edges = list(zip(range(100, 180), range(101, 181))) + list(zip(order, order[1:]))
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(60)} | {n: 100 for n in range(100, 181)}
