"""The manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from smichut.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, proof string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and the siblings before and after each one's way."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = nodes[i // 16 * 16 :][:16]
            proof.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def test_equals_a_plain_tree(spark):
    """More than a block of 4,096 rows in one source, a lone row, null and
    empty fields, and a column that is named like a result."""
    rows = [(i, "a", "en", i, f"text {i}é", "x") for i in range(4100)]
    rows += [(5000 + i, None, None, None, None, None) for i in range(18)]
    rows += [(6000, "", "", 0, "", ""), (6001, "ä", "de", 1, "z", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: r for r in manifest.manifest(docs, carried=["proof"]).collect()}
    assert len(found) == len(rows)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [r for r in rows if r[1] == s] for s in sources}
    climbed = {s: climb([leaf(r) for r in trees[s]]) for s in sources}
    root, tops = climb([climbed[s][0] for s in sources])
    for source, top in zip(sources, tops):
        subroot, proofs = climbed[source]
        for row, proof in zip(trees[source], proofs):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root, got.carried.proof) == (leaf(row), subroot, root, row[5])
            assert [tuple(step) for step in got.proof] == proof + top


def test_only_unaltered_rows_verify(spark):
    rows = [(i, "a", "en", 1, f"Text {i}", None) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "received", manifest.row_digest(["doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))])
    )
    checked = manifest.verified(manifest.manifest(docs, carried=["received"]), "carried.received")
    assert [r.doc_id for r in checked.filter("not verified").collect()] == [7]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    (row,) = manifest.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.manifest(docs.limit(0)).count() == 0


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a", None, None, "x", None)] * 2 + [(3, "a", None, None, "x", None)] * 2, SCHEMA)
    checked = manifest.verified(manifest.manifest(docs), "leaf")
    assert [r.verified for r in checked.collect()] == [True] * 4
