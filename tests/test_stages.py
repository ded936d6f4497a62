"""Saved stages, the text report and the staged job's restart behaviour."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from smichut.plans.hebrew import hebrew_lines, hebrew_stop_words, run_hebrew_job
from smichut.plans.job import CollocationJob
from smichut.sources import stages, storage
from smichut.sources.schemas import SCORES


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="smichut-stage-")


def test_tsv_round_trip_keeps_words_and_doubles(spark):
    # Made-up words with awkward characters for the test.
    words = [" lead", "trail ", 'quo"te', "tab\there", "", "שלום", "é"]
    rows = [
        (1990 + 10 * (i % 2), w, "x", 3, 4, 5, 10, 0.1 + i / 3, 0.3, None if i == 2 else -1 / (i + 3))
        for i, w in enumerate(words)
    ]
    df = spark.createDataFrame(rows, SCORES)
    out = _fresh()
    stages.write_stage(df, f"{out}/tsv", "tsv")
    back = stages.read_stage(spark, f"{out}/tsv", "scores", "tsv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_report_number_format(spark):
    df = spark.createDataFrame(
        [(1990, 1, "a", "b", 4, 1.0), (1990, 2, "c", "d", 4, 0.756470797), (1990, 3, "e", "f", 4, 0.0005),
         (2000, 1, "g", "h", 4, -0.176091259)],
        "decade int, rank int, w1 string, w2 string, c bigint, npmi double",
    )
    out = _fresh()
    stages.write_report(df, f"{out}/report")
    files = sorted(f for f in os.listdir(f"{out}/report") if f.startswith("part-"))
    text = "".join(open(os.path.join(f"{out}/report", f), encoding="utf-8").read() for f in files)
    assert text.splitlines() == [
        "1990\t1.0 a b",
        "1990\t0.756470797 c d",
        "1990\t5.0E-4 e f",
        "2000\t-0.176091259 g h",
    ]


def test_publish_never_exposes_a_partial_stage(spark):
    out = _fresh()
    df = spark.range(5).withColumn("decade", F.lit(1990))
    stages.write_stage(df, f"{out}/s", "parquet")
    assert storage.is_committed(spark, f"{out}/s")
    assert os.listdir(out) == ["s"]
    assert spark.read.parquet(f"{out}/s").count() == 5


def test_job_reuses_complete_stages_and_redoes_partial_ones(spark, sf_small):
    out = _fresh()
    lines, stops = hebrew_lines(spark, sf_small), hebrew_stop_words(spark, sf_small)
    first = run_hebrew_job(spark, lines, stops, out, 0.8, 0.5, on_error="quarantine").collect()
    counts_files = sorted(os.listdir(f"{out}/counts"))
    job = CollocationJob(spark, out, 0.8, 0.5, source=stages.origin_of(lines, stops, "quarantine"))
    assert all(job.is_complete(s) for s in ("counts", "scores", "collocations", "report"))
    again = run_hebrew_job(spark, lines, stops, out, 0.8, 0.5, on_error="quarantine").collect()
    assert sorted(again) == sorted(first)
    assert sorted(os.listdir(f"{out}/counts")) == counts_files


def test_job_redoes_what_other_inputs_and_parameters_made(spark, sf_small):
    out = _fresh()
    lines, stops = hebrew_lines(spark, sf_small), hebrew_stop_words(spark, sf_small)
    run = lambda folder, rows, *args, **more: sorted(run_hebrew_job(spark, rows, stops, folder, *args, **more).collect())
    files = lambda stage: sorted(os.listdir(f"{out}/{stage}"))
    run(out, lines, 0.8, 0.5, on_error="quarantine")
    counts, scores = files("counts"), files("scores")
    stricter = run(out, lines, 0.95, 0.5, k=3, on_error="quarantine")
    assert stricter == run(_fresh(), lines, 0.95, 0.5, k=3, on_error="quarantine")
    assert (files("counts"), files("scores")) == (counts, scores)
    fewer = lines.where(F.col("rec_key") % 2 == 0)
    assert run(out, fewer, 0.8, 0.5, on_error="quarantine") == run(_fresh(), fewer, 0.8, 0.5, on_error="quarantine")
    with pytest.raises(Exception, match="malformed|MALFORMED|line"):
        run(out, lines, 0.8, 0.5)


def test_a_stage_has_few_files_however_many_tasks_write_it(spark):
    out = _fresh()
    df = spark.range(0, 40_000, 1, 100).select("id", (F.col("id") % 10 * 10 + 1900).cast("int").alias("decade"))
    stages.write_stage(df, f"{out}/s")
    files = [name for _, _, names in os.walk(f"{out}/s") for name in names if name.endswith(".parquet")]
    assert 10 <= len(files) <= 30  # 100 tasks with 10 decades each
    assert spark.read.parquet(f"{out}/s").count() == 40_000


def test_job_needs_its_thresholds(spark, sf_small):
    with pytest.raises(TypeError):
        run_hebrew_job(spark, hebrew_lines(spark, sf_small), hebrew_stop_words(spark, sf_small), _fresh())


def _shortest_java_layout(x: float) -> str:
    """Shortest round-trip digits (Python repr) in Java's double layout."""
    from decimal import Decimal

    if 1e-3 <= abs(x) < 1e7:
        r = repr(x) if "e" not in repr(x) else format(x, "f")
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    text = "".join(map(str, digits))
    mantissa = text.rstrip("0") or "0"
    return ("-" if sign else "") + mantissa[0] + "." + (mantissa[1:] or "0") + "E" + str(len(text) + exp - 1)


def test_scores_render_as_shortest_decimals(spark):
    import random

    rnd = random.Random(11)
    values = [round(rnd.uniform(-1, 1), 9) for _ in range(3000)]
    values += [round(rnd.uniform(-0.001, 0.001), 9) for _ in range(1000)]
    values = [v for v in values if v != 0.0] + [1.0, -1.0, 0.0005, 0.001, -0.000999999]
    df = spark.createDataFrame([(v,) for v in values], "npmi double")
    for r in df.select("npmi", F.col("npmi").cast("string").alias("s")).collect():
        assert r.s == _shortest_java_layout(r.npmi), r


def test_job_quarantine_matches_the_ingest_rejects(spark, sf_small):
    from smichut.plans.raw_lines import INGEST_REJECTS_SQL
    from tests.compare import assert_same_rows

    out = _fresh()
    run_hebrew_job(
        spark, hebrew_lines(spark, sf_small), hebrew_stop_words(spark, sf_small), out, 0.8, 0.5,
        on_error="quarantine",
    )
    rejects = spark.read.parquet(f"{out}/rejects").select("shard", "rec_key", "line", "reason")
    assert_same_rows(rejects, INGEST_REJECTS_SQL, sf_small)
