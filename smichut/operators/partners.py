"""Words compared by their partners: the words that follow them, weighted by how
strongly they are associated.

A partner table has one row for each word and partner: grouping columns,
``word``, ``partner`` and ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.functions.scores import SCORE_DIGITS
from smichut.operators.selection import top_k
from smichut.operators.sizing import saved

# Partner rows in a block of words; two blocks are compared in one task.
BLOCK_ROWS = 500_000


def partner_weights(scores: DataFrame, min_count: int = 2, keys: Sequence[str] = ()) -> DataFrame:
    """The partners of every first word: second words with ``c >= min_count``
    and a positive score, which is their weight."""
    strong = scores.where((F.col("c") >= min_count) & (F.col("npmi") > 0))
    return strong.select(*keys, F.col("w1").alias("word"), F.col("w2").alias("partner"), F.col("npmi").alias("weight"))


def _cosine(product: Column, squares: Column, other_squares: Column) -> Column:
    return F.round(product / F.sqrt(squares * other_squares), SCORE_DIGITS)


def similar_words(partners: DataFrame, k: int = 10, min_partners: int = 5) -> DataFrame:
    """Each word's ``k`` most similar words among those that share a partner with
    it: ``word``, ``rank``, ``similar_word``, ``shared`` (common partners) and
    ``similarity``, the cosine of the two words' weights. Ties go by code point.
    Words with fewer than ``min_partners`` partners take no part.

    Words are dealt into blocks by a hash, and each two blocks are compared in a
    task of their own. It adds up products along inverted lists and returns ``k``
    rows a word, so a partner that all words share costs time, spread over all
    tasks, but no pairs are ever shuffled.
    """
    words = partners.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("weight") * F.col("weight")).alias("squares")
    )
    rows = saved(partners.join(words.where(F.col("n") >= min_partners), "word").drop("n"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("word"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = rows.select("*", F.lit(True).alias("asks"), block.alias("i"), every.alias("j"))
    asked = rows.select("*", F.lit(False).alias("asks"), every.alias("i"), block.alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        return _nearest(table, k)

    near = asking.unionByName(asked).groupBy("i", "j").applyInArrow(
        compare, "word string, similar_word string, shared bigint, similarity double"
    )
    best = top_k(near, k, ["word"], [F.col("similarity").desc(), F.col("similar_word")])
    return best.select("word", "rank", "similar_word", "shared", "similarity")


def _nearest(table: pa.Table, k: int) -> pa.Table:
    """For each word that asks, its ``k`` most similar ones among the others."""
    partner = table.column("partner").combine_chunks().dictionary_encode().indices.to_numpy()
    words = table.column("word").combine_chunks().dictionary_encode()
    # Code points order like the UTF-8 bytes; numbers in that order break ties.
    names = sorted(words.dictionary.to_pylist())
    place = {name: i for i, name in enumerate(names)}
    word = np.array([place[name] for name in words.dictionary.to_pylist()], np.int64)[words.indices.to_numpy()]
    weight, asks = table.column("weight").to_numpy(), table.column("asks").to_numpy()
    squares = np.zeros(len(names))
    squares[word] = table.column("squares").to_numpy()

    # Inverted lists of the words that are asked for, by partner.
    listed = np.flatnonzero(~asks)
    listed = listed[np.argsort(partner[listed], kind="stable")]
    starts = np.searchsorted(partner[listed], np.arange(partner.max(initial=0) + 2))
    other, other_weight = word[listed], weight[listed]

    asking = np.flatnonzero(asks)
    asking = asking[np.argsort(word[asking], kind="stable")]
    bounds = np.flatnonzero(np.diff(word[asking], prepend=-1, append=-1))
    out: list[tuple[str, str, int, float]] = []
    for rows in (asking[a:b] for a, b in zip(bounds, bounds[1:])):
        own = word[rows[0]]
        products, shared = np.zeros(len(names)), np.zeros(len(names), np.int64)
        for p, w in zip(partner[rows], weight[rows]):
            # A partner lists a word once.
            hits = slice(starts[p], starts[p + 1])
            products[other[hits]] += w * other_weight[hits]
            shared[other[hits]] += 1
        shared[own] = 0
        found = np.flatnonzero(shared)
        alike = np.round(products[found] / np.sqrt(squares[own] * squares[found]), SCORE_DIGITS)
        for i in np.lexsort((found, -alike))[:k]:
            out.append((names[own], names[found[i]], int(shared[found[i]]), float(alike[i])))
    columns = list(zip(*out)) if out else [()] * 4
    types = (pa.string(), pa.string(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "similar_word", "shared", "similarity"])


def changed_partners(partners: DataFrame, period_col: str, period_years: int, min_partners: int = 5) -> DataFrame:
    """How alike each word's partners are to those it had one period before:
    period, ``word``, ``partners``, ``prev_partners``, ``shared`` and
    ``similarity``, the cosine of the weights (0 if no partner is shared).

    Words need ``min_partners`` partners in both periods. Each row is counted in
    its own period and as the past of the next one, so periods meet by grouping,
    not by a join.
    """
    now, before = F.col("weight"), F.lit(None).cast("double")
    times = F.array(
        F.struct(F.col(period_col).alias("period"), now.alias("now"), before.alias("before")),
        F.struct((F.col(period_col) + period_years).alias("period"), before.alias("now"), now.alias("before")),
    )
    both = partners.select("word", "partner", F.inline(times)).groupBy("period", "word", "partner").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    squares = lambda name: F.sum(F.col(name) * F.col(name))
    compared = both.groupBy("period", "word").agg(
        F.count("now").alias("partners"),
        F.count("before").alias("prev_partners"),
        F.count(F.col("now") + F.col("before")).alias("shared"),
        _cosine(F.coalesce(F.sum(F.col("now") * F.col("before")), F.lit(0.0)), squares("now"), squares("before")).alias("similarity"),
    )
    return compared.where((F.col("partners") >= min_partners) & (F.col("prev_partners") >= min_partners)).withColumnRenamed(
        "period", period_col
    )
