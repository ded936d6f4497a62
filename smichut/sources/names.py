"""Word pairs from two-word names, weighted by a quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_pairs(df: DataFrame, name_col: str, year_col: str, weight_col: str) -> DataFrame:
    """``year, w1, w2, occ``: the first and second word of a name split on
    single spaces, with ``occ`` the weight truncated to BIGINT.

    Rows with a NULL field, a name of fewer than two words or a weight below
    one are dropped; nothing else is cleaned.
    """
    words = F.split(F.col(name_col), " ")
    out = df.select(
        F.col(year_col).cast("int").alias("year"),
        F.get(words, 0).alias("w1"),
        F.get(words, 1).alias("w2"),
        F.col(weight_col).cast("bigint").alias("occ"),
    )
    return out.where(
        F.col("year").isNotNull()
        & F.col("w1").isNotNull()
        & F.col("w2").isNotNull()
        & F.col("occ").isNotNull()
        & (F.col("occ") > 0)
    )
