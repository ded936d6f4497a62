"""Raw corpora delivered as text shards or SequenceFiles give the same job
result as the Parquet records."""

from __future__ import annotations

import tempfile

import pytest

from smichut.plans.hebrew import hebrew_lines, hebrew_stop_words, run_hebrew_job
from smichut.sources import corpus


@pytest.fixture(scope="module")
def expected(spark, sf_small):
    out = tempfile.mkdtemp(prefix="smichut-src-")
    lines, stops = hebrew_lines(spark, sf_small), hebrew_stop_words(spark, sf_small)
    return sorted(run_hebrew_job(spark, lines, stops, f"{out}/job", 0.8, 0.5, on_error="quarantine").collect())


def test_text_shards(spark, sf_small, expected):
    root = tempfile.mkdtemp(prefix="smichut-src-")
    hebrew_lines(spark, sf_small).select("line").write.text(f"{root}/shards")
    lines = corpus.read_text_shards(spark, f"{root}/shards")
    assert lines.columns == ["shard", "line"]
    got = run_hebrew_job(
        spark, lines, hebrew_stop_words(spark, sf_small), f"{root}/job", 0.8, 0.5, on_error="quarantine"
    )
    assert sorted(got.collect()) == expected


def test_sequence_file(spark, sf_small, expected):
    root = tempfile.mkdtemp(prefix="smichut-src-")
    records = hebrew_lines(spark, sf_small).select("rec_key", "line").rdd.map(lambda r: (r.rec_key, r.line))
    records.saveAsSequenceFile(f"{root}/seq")
    lines = corpus.read_sequence_file_lines(spark, f"{root}/seq")
    got = run_hebrew_job(
        spark, lines, hebrew_stop_words(spark, sf_small), f"{root}/job", 0.8, 0.5, on_error="quarantine"
    )
    assert sorted(got.collect()) == expected
