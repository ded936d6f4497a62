"""Near-duplicate embeddings: an exact range join in a metric space.

Vectors of unit length have a cosine of at least ``c`` exactly if they are at
most ``sqrt(2 - 2c)`` apart, which is a metric. Pivots, drawn from the vectors,
part the space into cells of the vectors nearest to each. By the triangle
inequality, a vector can have links into another cell only if it lies about as
near to that cell's pivot as to its own; it is copied to those cells. Every cell
then finds all links of its own vectors by itself. Crowded cells are compared
in blocks, and only counts and the links that hold groups together leave a task.
Vectors of each length have a space, pivots and cells of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm.components import components
from smichut.operators.sizing import saved

# Vectors meant to share a cell, the most pivots of a length, and the vectors of
# a block.
CELL = 4_000
MAX_PIVOTS = 512
BLOCK = 4_000

# Slack for rounding in distances; links themselves are decided by the cosine.
_SLACK = 1e-9


def normalized(vector: list | None) -> bytes | None:
    """``vector`` with unit length as packed doubles, or null if it is null,
    empty, zero or holds null or non-finite components."""
    if not vector or None in vector:
        return None
    values = np.array(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values /= largest
    return (values / np.linalg.norm(values)).tobytes()


def _matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)


def drawn_pivots(vectors: DataFrame, radius: float) -> dict[int, np.ndarray]:
    """Up to ``MAX_PIVOTS`` vectors, at least ``radius`` apart, for each size in
    bytes whose vectors need more than one cell. As only equal labels are
    compared, the most frequent label decides how many are needed."""
    labels = vectors.groupBy(F.length("v").alias("size"), "label").count()
    crowded = labels.groupBy("size").agg(F.max("count").alias("most")).filter(F.col("most") >= CELL).collect()
    pivots = {}
    for size, count in crowded:
        wanted = min(MAX_PIVOTS, count // CELL + 1)
        alike = vectors.filter(F.length("v") == size)
        kept: list[np.ndarray] = []
        for row in alike.orderBy(F.xxhash64("row"), "row").limit(wanted).select("v").collect():
            pivot = np.frombuffer(row.v, np.float64)
            if all(np.linalg.norm(pivot - other) > radius for other in kept):
                kept.append(pivot)
        pivots[size] = np.array(kept)
    return pivots


def in_cells(vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """``vectors`` (``row``, ``label``, ``v``) in each ``cell`` that they belong
    to; ``home`` marks the cell of the nearest pivot. No cell holds vectors of
    different lengths."""
    apart = {size: np.sqrt(np.maximum(0, 2 - 2 * p @ p.T)) + np.eye(len(p)) for size, p in pivots.items()}

    def assign(packed: pa.Array) -> pa.Array:
        sizes = np.array([len(vector) for vector in packed.to_pylist()], np.int64)
        places: list[list[dict]] = [[{"cell": int(size) * MAX_PIVOTS, "home": True}] for size in sizes]
        for size in set(sizes.tolist()) & pivots.keys():
            where = np.flatnonzero(sizes == size)
            cosines = _matrix(packed.take(pa.array(where))) @ pivots[size].T
            home = cosines.argmax(axis=1)
            # How far the vector is from the plane half-way between two pivots.
            beyond = (cosines.max(axis=1)[:, None] - cosines) / apart[size][home]
            for at, row, own in zip(where, beyond, home):
                cells = np.flatnonzero(row <= radius + _SLACK)
                places[at] = [{"cell": size * MAX_PIVOTS + int(cell), "home": bool(cell == own)} for cell in cells]
        return pa.array(places, pa.list_(pa.struct([("cell", pa.int64()), ("home", pa.bool_())])))

    assigned = F.arrow_udf(assign, "array<struct<cell: bigint, home: boolean>>")("v")
    return vectors.withColumn("place", F.explode(assigned)).select("row", "label", "v", "place.*")


def cell_links(placed: DataFrame, cosine: float) -> DataFrame:
    """Partial results ``row``, ``n`` and ``near``: the sum of ``n`` is the
    vector's number of links, and the links ``row - near`` (null: none) connect
    the vectors that all links connect."""
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    cut = placed.join(sizes, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["label", "cell", "row", "v"]
    asking = cut.filter("home").select(*columns, F.lit(True).alias("asks"), F.col("block").alias("i"), every.alias("j"))
    asked = cut.select(*columns, F.lit(False).alias("asks"), every.alias("i"), F.col("block").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        rows, where = np.unique(table.column("row").to_numpy(), return_inverse=True)
        vectors = _matrix(table.column("v"))
        left, right, targets = vectors[asks], vectors[~asks], where[~asks]
        group = np.arange(len(rows))
        out: list[tuple[int, int, int | None]] = []
        for start in range(0, len(left), 512):
            alike = left[start : start + 512] @ right.T >= cosine
            for this, hits in zip(where[asks][start : start + 512], alike):
                near = targets[hits]
                near = near[near != this]
                if not len(near):
                    continue
                out.append((rows[this], len(near), None))
                found, first = np.unique(group[near], return_index=True)
                new = found != group[this]
                out += [(rows[this], 0, rows[x]) for x in near[first[new]]]
                if new.any():
                    group[np.isin(group, found)] = group[this]
        columns = zip(*out) if out else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "n", "near"])

    tasks = asking.unionByName(asked).groupBy("label", "cell", "i", "j")
    return tasks.applyInArrow(compare, "row bigint, n bigint, near bigint")


def with_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row for each row of ``vectors``: ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id that chains of links reach) and ``kept``
    (whether it is the vector's own id).

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; only vectors
    with equal labels and lengths are compared. Null labels and vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing. Repeated rows link with each other.
    """
    radius = math.sqrt(2 - 2 * cosine)

    def normalize(lists: pa.Array) -> pa.Array:
        return pa.array([normalized(vector) for vector in lists.to_pylist()], pa.binary())

    packed = F.when(F.col("label").isNotNull(), F.arrow_udf(normalize, "binary")("embedding"))
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", packed.alias("v")))
    usable = rows.filter("v is not null").select("row", "label", "v")
    if usable.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(cell_links(in_cells(usable, drawn_pivots(usable, radius), radius), cosine))
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = components(found.filter("near is not null").select(F.col("row").alias("a"), F.col("near").alias("b")))
    labelled = rows.select("row", "vec_id").join(counts, "row", "left").join(
        groups.withColumnRenamed("node", "row"), "row", "left"
    )
    smallest = labelled.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    # Rows without links have keys of their own, so that they spread over all tasks.
    labelled = labelled.withColumn("component", F.coalesce("component", -1 - F.col("row")))
    return labelled.join(smallest, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return with_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
