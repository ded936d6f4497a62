"""Book pages as a dated corpus: OCR page text joined to its volume's
publication year.

Pages delivered twice (same ``page_id``) count once. Pages whose volume is
missing, or whose volume has no publication year, cannot be dated and are
quarantined with the reason ``no_volume`` or ``no_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.functions.words import tokens
from smichut.operators.sizing import small_side
from smichut.sources.text import adjacent_pairs


def dated_pages(pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """Distinct pages with their volume's ``year`` and ``lang`` and a
    ``reason`` that is NULL for datable pages.

    Copies are removed by hashing on ``page_id``, a key with at most a few
    rows each, so even a volume holding a large share of all pages is spread
    over many tasks. The volume table is joined by Spark's choice: broadcast
    while its size allows, otherwise a sort-merge join whose skewed volume
    partitions adaptive execution splits.
    """
    distinct_pages = pages.dropDuplicates(["page_id"])
    vols = volumes.select(
        F.col("volume_id"),
        F.col("pub_year").alias("year"),
        F.col("lang"),
        F.lit(True).alias("_has_volume"),
    )
    joined = distinct_pages.join(vols, "volume_id", "left")
    reason = F.when(F.col("_has_volume").isNull(), F.lit("no_volume")).when(
        F.col("year").isNull(), F.lit("no_year")
    )
    return joined.withColumn("reason", reason).drop("_has_volume")


def page_year_rejects(pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """Pages that cannot be dated: page_id, volume_id, reason."""
    return (
        dated_pages(pages, volumes)
        .where(F.col("reason").isNotNull())
        .select("page_id", "volume_id", "reason")
    )


def page_bigrams(pages: DataFrame, volumes: DataFrame) -> DataFrame:
    """Dated adjacent word pairs of the page texts:
    page_id, pos, w1, w2, year, occ = 1, lang."""
    dated = dated_pages(pages, volumes).where(F.col("reason").isNull())
    pairs = adjacent_pairs(dated, "text", keep=("page_id", "year", "lang"))
    return pairs.select(
        "page_id",
        "pos",
        "w1",
        "w2",
        F.col("year").cast("int").alias("year"),
        F.lit(1).cast("bigint").alias("occ"),
        "lang",
    )


CONTEXT_TOKENS = 5


def concordance(
    bigrams: DataFrame, collocations: DataFrame, pages: DataFrame, context: int = CONTEXT_TOKENS
) -> DataFrame:
    """Each occurrence of the ``collocations`` (decade, rank, w1, w2) among the
    ``bigrams`` of :func:`page_bigrams`, with up to ``context`` tokens before and
    after it: page_id, pos, decade, rank, w1, w2, volume_id, page_no,
    left_context, right_context.

    Occurrences are found by joining the pairs with the few collocations. Only
    pages that hold some are cut into tokens again, once each.
    """
    decade = F.col("year") - F.col("year") % 10
    listed = small_side(collocations.select("decade", "rank", "w1", "w2"))
    hits = bigrams.select("page_id", "pos", "w1", "w2", decade.alias("decade")).join(listed, ["decade", "w1", "w2"])
    by_page = hits.groupBy("page_id").agg(F.collect_list(F.struct("pos", "decade", "rank", "w1", "w2")).alias("hits"))
    found = pages.dropDuplicates(["page_id"]).join(by_page, "page_id").select(
        "page_id", "volume_id", "page_no", "hits", tokens("text").alias("_t")
    )
    t = F.col("_t")

    def in_context(hit):
        before = F.least(hit["pos"] - 1, F.lit(context))
        return F.struct(
            *(hit[name].alias(name) for name in ("pos", "decade", "rank", "w1", "w2")),
            F.array_join(F.slice(t, hit["pos"] - before, before), " ").alias("left_context"),
            F.array_join(F.slice(t, hit["pos"] + 2, F.lit(context)), " ").alias("right_context"),
        )

    return found.select("page_id", "volume_id", "page_no", F.inline(F.transform("hits", in_context))).select(
        "page_id", "pos", "decade", "rank", "w1", "w2", "volume_id", "page_no", "left_context", "right_context"
    )
