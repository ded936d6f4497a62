"""Merkle manifest of a dataset: one root digest that stands for all rows, and
for each row a proof that it belongs to that root.

The rows of a source, in order of their ids, are the leaves of a tree in which
each node digests up to 16 consecutive nodes below it. The sources' roots are in
turn the leaves of the tree that gives the dataset's root.

A row's place in its source, written in base 16, has one digit for each level.
Grouping the last digit away nests up to 16 nodes in the struct of the node
above them; three such steps make a block of 4,096 leaves. Blocks are the leaves
of the tree above them, so no group ever holds more than 16 nodes. A block's own
proof takes part in the last of its steps as one more row. Transforms and
explodes then take the nested structs apart and write each leaf's proof.

Everything is a built-in expression. Digests are SHA-256 in lowercase hex.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.operators.selection import numbered
from smichut.operators.sizing import saved

RUN = 16

# Digits grouped away within a block.
DIGITS = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """The digest of a row: of each field's length in bytes, a colon and its
    value, or ``-`` where it is null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        told = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(told, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and ``proof`` lead to."""
    return F.aggregate(
        proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256)
    )


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in ``proof``, from the leaf to the root."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _above(nodes: DataFrame, level: int) -> DataFrame:
    """Group the last digit of ``place`` away: up to 16 nodes become one, which
    holds them in order as ``below``. ``size`` is the number of leaves of the
    tree; a node that is alone on its level stands for itself."""
    runs = nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("up")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "below"))).alias("nodes")
    )
    digests = F.col("nodes")["digest"]
    joined = F.sha2(F.array_join(digests, ""), 256)
    return runs.select(
        "tree",
        "size",
        F.col("up").alias("place"),
        F.when(F.col("size") > RUN**level, joined).otherwise(digests[0]).alias("digest"),
        F.col("nodes").alias("below"),
    )


def _opened(nodes: DataFrame, level: int) -> DataFrame:
    """Each node below ``nodes`` in a row of its own, with its proof."""
    digests = F.col("below")["digest"]

    def node(inner: Column, i: Column) -> Column:
        step = F.struct(
            F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
            F.array_join(F.slice(digests, i + 2, F.lit(RUN)), "").alias("after"),
        )
        own = F.when(F.col("size") > RUN**level, F.array(step)).otherwise(F.array().cast(_PROOF))
        return F.struct(
            inner["place"].alias("place"),
            inner["digest"].alias("digest"),
            inner["below"].alias("below"),
            F.concat(own, F.col("proof")).alias("proof"),
        )

    return nodes.select("tree", "size", "subroot", "root", F.inline(F.transform("below", node)))


def _is_root(tops: DataFrame) -> DataFrame:
    """The proofs of trees that belong to no other tree."""
    return tops.select(
        "tree",
        "place",
        F.array().cast(_PROOF).alias("proof"),
        F.col("digest").alias("subroot"),
        F.col("digest").alias("root"),
    )


def _in_one_tree(tops: DataFrame) -> DataFrame:
    """The proofs of trees whose roots, in order of ``tree``, are the leaves of
    one more tree."""
    ordered = numbered(tops.select(F.lit("").alias("all"), "tree", "digest"), ["all"], [F.col("tree")])
    leaves = ordered.select(
        F.col("all").alias("tree"),
        F.col("group_size").alias("size"),
        F.col("number").alias("place"),
        "digest",
        F.struct("tree").alias("below"),
    )
    return _with_proofs(leaves, _is_root).select(
        F.col("below.tree").alias("tree"),
        F.lit(0).cast("long").alias("place"),
        "proof",
        F.col("digest").alias("subroot"),
        "root",
    )


def _with_proofs(leaves: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to ``leaves``, which have the
    columns ``tree``, ``size`` (leaves of the tree), ``place`` (from 0),
    ``digest`` and ``below`` (a struct that is kept). ``top`` gives the proofs
    of the trees' roots."""
    nodes = leaves
    for level in range(DIGITS - 1):
        nodes = _above(nodes, level)
    nodes = saved(nodes)
    blocks = saved(
        _above(nodes.withColumn("below", F.lit(0)), DIGITS - 1).withColumn(
            "size", F.ceil(F.col("size") / RUN**DIGITS)
        ).withColumn("below", F.struct(F.lit(0)))
    )
    if blocks.filter("size > 1").isEmpty():
        proofs = top(blocks)
    else:
        proofs = _with_proofs(blocks, top)
    node = F.struct("place", "digest", "below")
    members = nodes.select("tree", F.floor(F.col("place") / RUN).alias("block"), "size", node.alias("node"))
    own = proofs.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    nested = members.unionByName(own, allowMissingColumns=True).groupBy("tree", "block").agg(
        F.max("size").alias("size"),
        F.array_sort(F.collect_list("node")).alias("below"),
        *(F.first(name, ignorenulls=True).alias(name) for name in ("proof", "subroot", "root")),
    )
    for level in reversed(range(DIGITS)):
        nested = _opened(nested, level)
    return nested


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, carried: Sequence[str] = ()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``leaf``, ``proof``,
    ``subroot`` (of its source), ``root`` and the struct ``carried`` with the
    columns of that name list.

    ``docs`` needs ``doc_id``, ``source`` and ``fields``, which make the leaf.
    Leaves are in order of ``doc_id``, null first, rows with equal ids in order
    of their digests; sources are in order of their UTF-8 bytes, null first. A
    proof lists, from the leaf to the root, the joined digests ``before`` and
    ``after`` the node in its run. The root of a single row is its leaf, and an
    empty table gives no rows.
    """
    source = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    held = F.struct("doc_id", F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    leaves = saved(docs.select(source.alias("tree"), row_digest(fields).alias("digest"), held.alias("below")))
    placed = numbered(leaves, ["tree"], [F.col("below.doc_id"), F.col("digest")])
    trees = placed.select(
        "tree", F.col("group_size").alias("size"), F.col("number").alias("place"), "digest", "below"
    )
    return _with_proofs(trees, _in_one_tree).select(
        "below.doc_id", F.col("digest").alias("leaf"), "proof", "subroot", "root",
        F.col("below.carried").alias("carried"),
    )


def verified(rows: DataFrame, leaf: Column | str) -> DataFrame:
    """Add to rows of a manifest ``folded_root``, to which the digest ``leaf``
    of a received row leads, and ``verified``, whether that is the root."""
    found = rows.withColumn("folded_root", folded(F.col(leaf) if isinstance(leaf, str) else leaf, F.col("proof")))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
