"""Data-quality reports over raw 2-gram records and stop lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.functions.words import is_word
from smichut.operators.sizing import small_side

OUTCOMES = (
    "too_few_fields",
    "bad_year",
    "bad_count",
    "non_positive_count",
    "pattern",
    "stop_word",
    "kept",
)


def outcomes_by_shard(outcomes: DataFrame) -> DataFrame:
    """``shard, lines`` and one count column per outcome (0 when absent), from
    rows carrying ``shard`` and ``outcome``; a single aggregation."""
    counts = [
        F.count(F.when(F.col("outcome") == o, F.lit(1))).alias(o) for o in OUTCOMES
    ]
    return outcomes.groupBy("shard").agg(F.count(F.lit(1)).alias("lines"), *counts)


def word_hits(lines: DataFrame) -> DataFrame:
    """One row per line and distinct word of it (``word, occ``): a line whose
    two words are equal counts once for that word."""
    return lines.select(F.explode(F.array_distinct(F.array("w1", "w2"))).alias("word"), "occ")


def rejected_words(typed: DataFrame, alphabet: str) -> DataFrame:
    """Words of well-formed lines that fail the alphabet test: word, lines
    (lines holding it, once per line) and occ (those lines' counts)."""
    hits = word_hits(typed).where(~F.coalesce(is_word("word", alphabet), F.lit(False)))
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("lines"), F.sum("occ").alias("occ"))


def stop_word_hits(typed: DataFrame, stop_words: DataFrame, alphabet: str) -> DataFrame:
    """For each stop word found in a well-formed line whose two words pass the
    alphabet test: word, lines and occ removed by it."""
    letters = typed.where(is_word("w1", alphabet) & is_word("w2", alphabet))
    stops = small_side(stop_words.select("word").distinct())
    hits = word_hits(letters).join(stops, "word")
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("lines"), F.sum("occ").alias("occ"))


def effective_stop_words(stop_words: DataFrame, alphabets: dict[str, str]) -> DataFrame:
    """Distinct ``(lang, word)`` entries that pass their list's alphabet test,
    i.e. that can ever remove a pair. ``alphabets`` maps a list to its
    alphabet; lists not named there are dropped."""
    test = None
    for lang, alphabet in alphabets.items():
        cond = (F.col("lang") == lang) & is_word("word", alphabet)
        test = cond if test is None else test | cond
    return stop_words.where(test).select("lang", "word").distinct()


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts held by two or more records, compared byte for byte."""
    grouped = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("shard").alias("shards"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return grouped.where(F.col("copies") >= 2)


def shard_completeness(lines: DataFrame) -> DataFrame:
    """Per shard: records, distinct and largest record number, missing and
    repeated record numbers, completeness and arrival span."""
    grouped = lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("rec_key").alias("distinct_keys"),
        F.max("rec_key").alias("max_key"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    missing = F.col("max_key") + 1 - F.col("distinct_keys")
    repeated = F.col("records") - F.col("distinct_keys")
    return grouped.select(
        "shard",
        "records",
        "distinct_keys",
        "max_key",
        missing.alias("missing"),
        repeated.alias("repeated"),
        ((missing == 0) & (repeated == 0)).alias("complete"),
        "first_loaded_at",
        "last_loaded_at",
    )


def late_arrivals(lines: DataFrame, late_after: str = "24 hours") -> DataFrame:
    """Records that arrived more than ``late_after`` after their shard's first
    record: shard, rec_key, loaded_at, shard_start, delay_seconds."""
    starts = small_side(lines.groupBy("shard").agg(F.min("loaded_at").alias("shard_start")))
    joined = lines.select("shard", "rec_key", "loaded_at").join(starts, "shard")
    late = joined.where(F.col("loaded_at") > F.col("shard_start") + F.expr(f"INTERVAL {late_after}"))
    delay = F.expr("timestampdiff(SECOND, shard_start, loaded_at)").cast("bigint")
    return late.select("shard", "rec_key", "loaded_at", "shard_start", delay.alias("delay_seconds"))
