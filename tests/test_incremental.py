"""Counts and scores kept in versions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from smichut.operators.counting import contingency
from smichut.operators.scoring import score_pairs
from smichut.plans.incremental import CountsTable, ScoresTable
from smichut.sources import storage

ROWS = [
    ("s1", 1990, "aa", "bb", 3), ("s1", 1990, "aa", "cc", 1), ("s1", 2000, "dd", "ee", 2),
    ("s2", 1990, "aa", "bb", 2), ("s2", 2000, "ee", "dd", 1), ("s2", 2000, "dd", "ee", 4),
    ("s3", 2000, "dd", "ff", 5), ("s3", 2000, "gg", "ee", 1), (None, 2010, "hh", "ii", 2),
]
SCHEMA = "shard string, decade int, w1 string, w2 string, occ bigint"


@pytest.fixture
def data(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="smichut-inc-")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_in_any_order_equals_a_full_count(spark, data, root):
    table = CountsTable(spark, root)
    table.merge(data.where("shard = 's3' OR shard IS NULL"))
    table.merge(data.where("shard IN ('s1', 's3') OR shard IS NULL"))  # all but s1 again: skipped
    version = table.version()
    assert table.merge(data.where("shard = 's3'")) == version  # nothing new
    table.merge(data.where("shard = 's2'"))
    assert rows_of(table.read()) == rows_of(contingency(data.drop("shard")))


def test_shards_without_pairs_are_recorded(spark, data, root):
    table = CountsTable(spark, root)
    names = spark.createDataFrame([("s1",), ("empty",)], "shard string")
    version = table.merge(data.where("shard = 's1'"), names)
    assert sorted(r.shard for r in table.shards().collect()) == ["empty", "s1"]
    assert table.merge(data.where("shard = 's1'"), names) == version


def test_failed_merge_leaves_the_table_unchanged(spark, data, root):
    table = CountsTable(spark, root)
    table.merge(data.where("shard = 's1'"))
    before = rows_of(table.read())
    failure = F.raise_error(F.lit("made-up failure for the test")).cast("bigint")
    broken = data.where("shard = 's2'").withColumn("occ", F.when(F.col("w2") == "dd", failure).otherwise(F.col("occ")))
    with pytest.raises(Exception, match="made-up"):
        table.merge(broken)
    assert table.version() == 1 and rows_of(table.read()) == before


def test_only_touched_decades_are_written(spark, data, root):
    counts, scores = CountsTable(spark, f"{root}/counts"), ScoresTable(spark, f"{root}/scores")
    counts.merge(data.where("shard IN ('s1', 's2')"))
    assert scores.rescore(counts) == ["decade=1990", "decade=2000"]
    old = counts.state()["decades"], scores.state()["decades"]
    counts.merge(data.where("shard = 's3'"))
    assert scores.rescore(counts) == ["decade=2000"] and scores.rescore(counts) == []
    for before, table in zip(old, (counts, scores)):
        now = table.state()["decades"]
        assert now["decade=1990"] == before["decade=1990"]
        assert os.listdir(f"{table.root}/data/{now['decade=2000']}").count("decade=1990") == 0
    expected = score_pairs(contingency(data.where("shard IS NOT NULL").drop("shard")))
    assert rows_of(scores.read()) == rows_of(expected.select(*scores.schema.fieldNames()))


@pytest.mark.parametrize("step", ["rename", "list_names", "write_text"])
def test_a_stopped_rescore_shows_the_old_scores_and_is_made_up_for(spark, data, root, monkeypatch, step):
    counts, scores = CountsTable(spark, f"{root}/counts"), ScoresTable(spark, f"{root}/scores")
    counts.merge(data.where("shard IN ('s1', 's2')"))
    scores.rescore(counts)
    before = rows_of(scores.read())
    counts.merge(data.where("shard = 's3'"))
    real = getattr(storage, step)

    def stopped(spark, path, *more):
        if f"{root}/scores/versions" in path and step == "list_names":
            return real(spark, path, *more)
        raise OSError("made-up stop for the test")

    with monkeypatch.context() as patch:
        patch.setattr(storage, step, stopped)
        with pytest.raises(OSError, match="made-up"):
            scores.replace(score_pairs(counts.read(["decade=2000"])) if step != "list_names" else score_pairs(contingency(data)))
    assert rows_of(scores.read()) == before
    assert scores.rescore(counts) == ["decade=2000"]
    expected = score_pairs(counts.read()).select(*scores.schema.fieldNames())
    assert rows_of(scores.read()) == rows_of(expected)
