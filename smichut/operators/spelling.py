"""Rare words that are one letter away from a far more frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_variants(words: DataFrame, times: int = 10, group_col: str = "lang") -> DataFrame:
    """Words with a candidate: a word of the same group that occurs at least
    ``times`` as often and is made by inserting, deleting or replacing one letter:
    group, ``word``, ``occurrences``, ``correction`` (the most frequent candidate,
    on ties the first by code point), ``correction_occurrences``, ``candidates``.

    ``words`` has columns group, ``word`` and ``n``. Words meet in what remains
    when a letter is left out, so no two words are compared that cannot match. If
    the same place is left out of both, a letter was replaced; if nothing is left
    out of one, it is the shorter of the two. Each pair meets exactly once, and as
    many words can meet in one key as one letter allows.
    """
    without = lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))
    places = F.sequence(F.lit(1), F.length("word"))
    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("rest"), F.lit(0).alias("shorter")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("word").alias("rest"), F.lit(1).alias("shorter")))
    longer = F.transform(
        F.array_distinct(F.transform(places, without)),
        lambda rest: F.struct(F.lit(0).alias("place"), rest.alias("rest"), F.lit(-1).alias("shorter")),
    )
    keys = words.where(F.length("word") > 0).select(group_col, "word", "n", F.inline(F.concat(replaced, whole, longer)))
    frequent = keys.where(F.col("n") >= times).select(
        group_col, "place", "rest", (-F.col("shorter")).alias("shorter"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    pairs = keys.join(frequent, [group_col, "place", "rest", "shorter"]).where(
        (F.col("other_n") >= times * F.col("n")) & (F.col("other") != F.col("word"))
    )
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("word")))
    found = pairs.groupBy(group_col, "word", "n").agg(best.alias("best"), F.count(F.lit(1)).alias("candidates"))
    return found.select(
        group_col, "word", F.col("n").alias("occurrences"), F.col("best.word").alias("correction"),
        (-F.col("best.minus")).alias("correction_occurrences"), "candidates",
    )
