"""The physical plans we want at scale: no Python in the core job, size-
checked broadcasts for per-period tables and a group limit before the
shuffle of the top-k."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from smichut.functions.words import is_word, tokens
from smichut.plans.hebrew import hebrew_pairs
from smichut.plans.job import extract_collocations, score_table
from smichut.operators.sizing import saved
from smichut.sources.text import bigrams_from_text


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_job_stays_in_the_jvm(spark, sf_small):
    plan = plan_text(score_table(hebrew_pairs(spark, sf_small)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, sf_small):
    pairs = hebrew_pairs(spark, sf_small)
    plan = plan_text(pairs)
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf_small):
    chosen = extract_collocations(hebrew_pairs(spark, sf_small), 0.8, 0.5)
    plan = plan_text(chosen)
    assert plan.count("WindowGroupLimit") >= 2, plan
    assert "Partial" in plan.split("WindowGroupLimit", 1)[1] or "partial" in plan.lower()
    assert "BroadcastHashJoin" in plan


def test_no_period_only_shuffle_of_the_pair_table(spark, sf_small):
    scores = saved(score_table(hebrew_pairs(spark, sf_small)))
    plan = plan_text(extract_collocations(hebrew_pairs(spark, sf_small), 0.8, 0.5))
    # The only exchange on the period alone is after the partial group limit.
    assert scores.count() > 0
    assert "hashpartitioning(decade#" not in plan.split("WindowGroupLimit", 1)[0]


def test_tokens_are_tested_once(spark):
    docs = spark.createDataFrame([(1, "Old mill 7 old mill, the old mill"), (2, "mill"), (3, None)], "year int, text string")
    words = F.transform(tokens("text"), lambda word: F.when(is_word(word, "letters") & (word != "the"), word))
    pairs = bigrams_from_text(docs, "text", ("year",), words)
    assert plan_text(pairs).count("RLIKE") == 1
    assert [tuple(row) for row in pairs.collect()] == [(1, "old", "mill", 1)] * 2
