"""Threshold tests, ranking and top-k per period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank order: score descending, then the words in code-point order (Spark
# compares strings by their UTF-8 bytes, which is code-point order).
def score_order() -> tuple[Column, ...]:
    return (F.col("npmi").desc(), F.col("w1").asc(), F.col("w2").asc())


def passes_absolute(min_npmi: float) -> Column:
    """``npmi >= min_npmi``; NULL scores fail."""
    return F.coalesce(F.col("npmi") >= F.lit(min_npmi), F.lit(False))


def passes_relative(rel_min_npmi: float) -> Column:
    """``rel_npmi >= rel_min_npmi``; a NULL share fails."""
    return F.coalesce(F.col("rel_npmi") >= F.lit(rel_min_npmi), F.lit(False))


def qualifies(min_npmi: float, rel_min_npmi: float, min_count: int = 1) -> Column:
    """The selection test: ``c >= min_count`` and either threshold."""
    test = passes_absolute(min_npmi) | passes_relative(rel_min_npmi)
    if min_count > 1:
        test = test & (F.col("c") >= F.lit(min_count))
    return test


def filter_absolute(scores: DataFrame, min_npmi: float) -> DataFrame:
    return scores.where(passes_absolute(min_npmi))


def filter_relative(scores: DataFrame, rel_min_npmi: float) -> DataFrame:
    return scores.where(passes_relative(rel_min_npmi))


def rank_pairs(
    df: DataFrame, keys: Sequence[str] = ("decade",), order: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``rank``: 1, 2, ... within each group, gap-free and unique."""
    w = Window.partitionBy(*keys).orderBy(*(order or score_order()))
    return df.withColumn("rank", F.row_number().over(w))


def top_k(
    df: DataFrame, k: int, keys: Sequence[str] = ("decade",), order: Sequence[Column] | None = None
) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``.

    Filtering ``row_number() <= k`` right after the window lets Spark insert a
    group limit before the shuffle, so every task ships at most ``k`` rows per
    group and no group is ever gathered whole.
    """
    return rank_pairs(df, keys, order).where(F.col("rank") <= F.lit(k))


def select_collocations(
    scores: DataFrame,
    min_npmi: float,
    rel_min_npmi: float,
    k: int = 10,
    min_count: int = 1,
    keys: Sequence[str] = ("decade",),
) -> DataFrame:
    """Each group's first ``k`` qualifying pairs: ``keys, rank, w1, w2, c, npmi``.

    ``scores`` must carry ``rel_npmi``. The filter comes first: the limit
    counts qualifying pairs only, which matters when a negative period sum
    lets low scores qualify.
    """
    chosen = scores.where(qualifies(min_npmi, rel_min_npmi, min_count))
    return top_k(chosen, k, keys).select(*keys, "rank", "w1", "w2", "c", "npmi")


def floor_sweep(
    scores: DataFrame, min_npmi: float, rel_min_npmi: float, k: int, floors: int, period_col: str = "decade"
) -> DataFrame:
    """How the selection changes as ``min_count`` rises from 1 to ``floors``, a
    row for each floor and period: ``min_count``, period, ``qualifying`` (before
    the limit ``k``), ``selected``, ``entered`` and ``dropped`` (against the floor
    below) and ``lowest_npmi``. ``scores`` must carry ``rel_npmi``.

    Counts above the last floor are as good as it. A pair that is selected at some
    floor is among the first ``k`` of those with its own count, so one ranking by
    period and count leaves at most ``k * floors`` rows a period, and only those
    are ranked for every floor. As the floor rises, a pair's rank only improves
    until it drops out itself, so it is selected at consecutive floors.
    """
    # The first k of each count are ranked in one pass over all scores.
    level = F.least(F.col("c"), F.lit(floors)).cast("bigint")
    passing = scores.where(qualifies(min_npmi, rel_min_npmi)).withColumn("level", level)
    at_floor = lambda df: df.withColumn("min_count", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("level"))))
    first = top_k(passing.select(period_col, "level", "npmi", "w1", "w2"), k, (period_col, "level"))
    chosen = top_k(at_floor(first.drop("rank")), k, (period_col, "min_count"))
    spans = chosen.withColumns({
        "lowest": F.min("min_count").over(Window.partitionBy(period_col, "w1", "w2")),
        "highest": F.max("min_count").over(Window.partitionBy(period_col, "w1", "w2")),
    })
    selections = spans.groupBy(period_col, "min_count").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("min_count") == F.col("lowest")).alias("entered"),
        F.count_if(F.col("min_count") == F.col("highest")).alias("last"),
        F.min("npmi").alias("lowest_npmi"),
    )
    sizes = at_floor(passing.groupBy(period_col, "level").agg(F.count(F.lit(1)).alias("n")))
    qualifying = sizes.groupBy(period_col, "min_count").agg(F.sum("n").alias("qualifying"))
    every = scores.select(period_col).distinct().withColumn(
        "min_count", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(floors).cast("bigint")))
    )
    rows = every.join(qualifying, [period_col, "min_count"], "left").join(selections, [period_col, "min_count"], "left")
    none = F.lit(0).cast("bigint")
    below = F.lag("last").over(Window.partitionBy(period_col).orderBy("min_count"))
    return rows.select(
        "min_count",
        period_col,
        *(F.coalesce(name, none).alias(name) for name in ("qualifying", "selected", "entered")),
        F.coalesce(below, none).alias("dropped"),
        "lowest_npmi",
    )


def numbered(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``number``, each row's place from 0 within its group, and
    ``group_size``, with no limit and without gathering any group in one task.
    Keys must not be NULL.

    Rows are range-partitioned and sorted on ``(keys, order)`` (Spark samples
    the boundaries, so a large group is spread over many tasks) and
    checkpointed, which fixes the partition boundaries and the row order.
    In that table ``monotonically_increasing_id()`` is the partition number
    shifted left by 33 bits plus the row's position, and a group's rows are
    contiguous in each partition; so a row's position in its group's share
    of a partition is its id minus the smallest id of that share. The shares'
    sizes, one row per partition and group, give each share its offset, and
    the number is offset plus position. Everything runs in the JVM.
    """
    from smichut.operators.sizing import saved_in_order, small_side

    keys = list(keys)
    key_cols = [F.col(k) for k in keys]
    ordered = saved_in_order(
        df.repartitionByRange(*key_cols, *order).sortWithinPartitions(*key_cols, *order)
    )
    columns = list(ordered.columns)
    with_ids = ordered.withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    shares = with_ids.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first")
    )
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_side(
        shares.select(
            "_part",
            *keys,
            "_first",
            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
            F.sum("_size").over(group).alias("group_size"),
        )
    )
    number = F.col("_offset") + F.col("_id") - F.col("_first")
    return with_ids.join(offsets, ["_part", *keys]).select(
        *columns, number.alias("number"), "group_size"
    )


def rank_all(
    df: DataFrame, keys: Sequence[str] = ("decade",), order: Sequence[Column] | None = None
) -> DataFrame:
    """Add a gap-free ``rank`` within each group, with no limit; see
    :func:`numbered`."""
    ranked = numbered(df, keys, order or score_order())
    return ranked.select(*df.columns, (F.col("number") + 1).cast("int").alias("rank"))
