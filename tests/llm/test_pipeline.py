"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def folder(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_stages_take_effect(spark, tmp_path):
    """A short text and a copy go, a made-up key is masked, the rest stays."""
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(90))
    rows = [(i, text(), "en", f"s{i % 2}", None) for i in range(30)]
    key = "AKIA" + "Q7" * 8
    rows += [(100, rows[0][1], "en", "s0", None), (101, "too short", "en", "s0", None), (102, None, None, None, None)]
    rows.append((103, f"{text()} {key}", "en", "s1", None))
    data = folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert kept[0].keys() == set(range(30)) | {100, 103}
    assert kept[1].keys() == set(range(30)) | {103}
    assert key in kept[1][103] and key not in kept[2][103]
    tokens = corpus_pipeline.run(spark, data)
    assert tokens.where("size(ids) = 0").isEmpty() and {r.doc_id for r in tokens.collect()} <= kept[1].keys()


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0


def test_columns_of_any_name_stay(spark):
    """Names that the stages would choose for their own columns."""
    names = ["_quality", "_hash", "_key", "_own", "_mix", "_source", "_estimate"]
    rows = [(i % 40, " ".join(f"word{(i % 40 * 7 + k * k) % 997}" for k in range(70)), "en", "s") for i in range(41)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs = docs.select("*", *(F.lit(name).alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    found = docs.collect()
    assert found and all(list(row[4:]) == names for row in found)
