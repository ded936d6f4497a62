"""Mix sources to target weights.

Every source gets a target number of words, in proportion to its weight but at
most a few times its own size. A document is then repeated at its source's
rate: the whole part of the rate as certain copies, the fraction as the
probability of one more, drawn from a hash of the document so that reruns
agree. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smichut.llm.columns import free_name
from smichut.operators.sizing import small_side

# Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

# Words to take in all, as a multiple of all words, and the most to take of a
# source, as a multiple of its words.
SHARE = 1.5
MOST = 2.0


def word_count(text: str) -> Column:
    """Number of words, split at spaces and the control characters 0x09-0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source: ``source``, ``source_size`` and ``target``.

    Targets are ``level * weight``, cut to ``most`` times the source's size,
    where ``level`` makes them add up to ``share`` times all sizes. With the
    sources ordered by the level at which they are full, the level that remains
    after filling the first k of them rises while they are overfull and falls
    afterwards, so its maximum is the answer.
    """
    ranked = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[ranked % len(weights)]
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(most))
        .withColumn("level", left / weights_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def with_copies(
    docs: DataFrame,
    out: str = "mix",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    seed: int = 0,
) -> DataFrame:
    """Add the struct ``out``: ``size`` in words, ``source_size``, ``target``
    and ``copies``, how often the mix takes the document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Null sources are one
    source, the last. Texts without words, null ones included, have size 0; a
    source of such texts has target 0 and gives no copies. Rows alike in id
    and text get the same number of copies.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    own = free_name(docs, "own")
    side = small_side(targets.select(F.struct("source", "source_size", "target").alias(own)))
    rate = F.coalesce(F.col(f"{own}.target") / F.nullif(F.col(f"{own}.source_size"), F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    result = F.struct(
        word_count("text").alias("size"), f"{own}.source_size", f"{own}.target", copies.alias("copies")
    )
    joined = docs.join(side, docs["source"].eqNullSafe(F.col(f"{own}.source")), "left")
    return joined.withColumn(out, result).drop(own)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    mix = free_name(docs, "mix")
    counted = with_copies(docs, mix, **options)
    repeats = F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int"))
    return counted.withColumn(mix, F.explode(repeats)).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that the mix takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "mix.copies",
    )
