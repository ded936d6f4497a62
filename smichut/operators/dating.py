"""Date texts by their words, compared with the words of dated texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.sizing import saved, small_side


def likely_decades(words: DataFrame) -> DataFrame:
    """The decade whose other volumes write most like each volume.

    ``words`` has a row for each ``volume_id`` and ``word``, with the volume's
    ``lang``, its ``decade`` (NULL if undated) and the word's occurrences ``n``.
    A decade's score is the log-likelihood of the volume's words under the word
    frequencies of that decade's volumes in the same language, with one added
    to every count. The volume's own words are taken out of these first, so its
    own date has no influence. Words that no other dated volume has are skipped.

    Returns ``volume_id``, ``known_decade``, ``decade`` (the earliest of equals),
    ``words`` (occurrences not skipped) and ``lead`` over the second-best decade,
    NULL if there is none. Volumes without comparable words have no row.

    A word's decades are gathered in one row, so words and volumes are joined
    once; sums of each volume and decade combine before they are shuffled.
    """
    by_decade = words.where("decade is not null").groupBy("lang", "word", "decade").agg(F.sum("n").alias("f"))
    known = saved(
        by_decade.groupBy("lang", "word").agg(
            F.collect_list(F.struct("decade", "f")).alias("uses"), F.sum("f").alias("total")
        )
    )
    sizes = known.select("lang", F.inline("uses")).groupBy("lang", "decade").agg(F.sum("f").alias("size"))
    corpora = sizes.groupBy("lang").agg(F.collect_list(F.struct("decade", "size")).alias("sizes"))
    corpora = small_side(corpora.join(known.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang"))

    own = F.when(F.col("decade").isNotNull(), F.col("n")).otherwise(0)
    shared = F.col("total") > own
    # A use without a decade stands for the volume as a whole.
    whole = F.array(F.struct(F.lit(None).cast("int").alias("decade"), F.lit(0).cast("bigint").alias("f")))
    uses = F.when(shared, F.concat(whole, F.col("uses"))).otherwise(whole)
    used = words.join(known, ["lang", "word"]).select(
        "volume_id", "lang", "decade", "n", own.alias("own"), shared.alias("shared"), F.explode(uses).alias("use")
    )
    others = F.col("use.f") - F.when(F.col("use.decade") == F.col("decade"), F.col("n")).otherwise(0)
    sums = used.groupBy("volume_id", "lang", "decade", F.col("use.decade").alias("other")).agg(
        F.sum(F.when(F.col("use.decade").isNotNull(), F.col("n") * F.log(others + 1))).alias("fit"),
        F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("words"),
        F.sum("own").alias("own_size"),
        F.count_if(~F.col("shared")).alias("own_words"),
    )
    of_volume = lambda name: F.max(F.when(F.col("other").isNull(), F.col(name))).alias(name)
    fits = F.collect_list(F.when(F.col("other").isNotNull(), F.struct("other", "fit")))
    volumes = sums.groupBy("volume_id", "lang", "decade").agg(
        F.map_from_entries(fits).alias("fits"), *map(of_volume, ("words", "own_size", "own_words"))
    )

    # Words of a dated volume alone leave the vocabulary with it.
    vocabulary = F.col("vocabulary") - F.when(F.col("decade").isNotNull(), F.col("own_words")).otherwise(0)
    without_own = lambda s: s["size"] - F.when(s["decade"] == F.col("decade"), F.col("own_size")).otherwise(0)

    def score(s):
        fit = F.coalesce(F.try_element_at("fits", s["decade"]), F.lit(0.0))
        value = F.round(fit - F.col("words") * F.log(without_own(s) + vocabulary), 6)
        return F.struct((-value).alias("loss"), s["decade"].alias("decade"))

    ranked = F.array_sort(F.transform(F.filter("sizes", lambda s: without_own(s) > 0), score))
    return (
        volumes.where("words > 0")
        .join(corpora, "lang")
        .select("volume_id", F.col("decade").alias("known_decade"), "words", ranked.alias("ranked"))
        .select(
            "volume_id",
            "known_decade",
            F.get("ranked", 0)["decade"].alias("decade"),
            "words",
            F.round(F.get("ranked", 1)["loss"] - F.get("ranked", 0)["loss"], 6).alias("lead"),
        )
    )
