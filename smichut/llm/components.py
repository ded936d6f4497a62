"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.sizing import saved


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` to its end for every ``node``, doubling the steps."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        jumped = saved(
            parents.join(above, "parent").select("node", F.col("root").alias("parent"), (F.col("root") != F.col("parent")).alias("moved"))
        )
        parents = jumped.select("node", "parent")
        if jumped.filter("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that a path reaches, for
    every node in ``edges`` (columns ``a`` and ``b``).

    In each round every node points to its smallest neighbour, the pointers
    are followed to their ends, and the graph shrinks to the edges between
    those ends; at most half of the nodes remain. Tables are saved on the way,
    which bounds the plan and survives lost executors, and aggregations combine
    before the shuffle, so a node may have any number of neighbours. An empty
    table gives no rows.
    """
    result = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = _roots(saved(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))))
        if result is None:
            result = roots.withColumnRenamed("parent", "component")
        else:
            step = roots.withColumnRenamed("node", "component")
            result = saved(
                result.join(step, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                )
            )
        start = roots.select(F.col("node").alias("a"), F.col("parent").alias("from"))
        end = roots.select(F.col("node").alias("b"), F.col("parent").alias("to"))
        edges = saved(
            edges.join(start, "a").join(end, "b").filter("from <> to")
            .select(F.col("from").alias("a"), F.col("to").alias("b")).distinct()
        )
        if edges.isEmpty():
            return result
