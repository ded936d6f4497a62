"""Streaming jobs write each record once, also across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from smichut.plans.hebrew import hebrew_lines
from smichut.streaming import jobs


def test_ingest_restart_neither_loses_nor_repeats(spark, sf_small):
    root = tempfile.mkdtemp(prefix="smichut-stream-")
    lines = hebrew_lines(spark, sf_small)
    shards = sorted(r.shard for r in lines.select("shard").distinct().collect())
    lines.where(F.col("shard").isin(shards[:3])).write.parquet(f"{root}/landing/a")
    for _ in range(2):  # the second run finds nothing new
        q = jobs.start_ingest(
            jobs.record_stream(spark, f"{root}/landing/*/*.parquet", 1), f"{root}/out", f"{root}/cp"
        )
        q.awaitTermination()
    lines.where(~F.col("shard").isin(shards[:3])).write.parquet(f"{root}/landing/b")
    q = jobs.start_ingest(jobs.record_stream(spark, f"{root}/landing/*/*.parquet", 1), f"{root}/out", f"{root}/cp")
    q.awaitTermination()
    typed, rejects = jobs.ingested(spark, f"{root}/out")
    keys = typed.select("shard", "rec_key").unionByName(rejects.select("shard", "rec_key"))
    assert keys.count() == lines.count()
    assert keys.distinct().count() == lines.count()


def test_decade_totals_count_every_record(spark, sf_small):
    from smichut.plans.hebrew import hebrew_pairs, hebrew_stop_words

    root = tempfile.mkdtemp(prefix="smichut-stream-")
    hebrew_lines(spark, sf_small).write.parquet(f"{root}/landing/a")
    q = jobs.start_decade_totals(
        jobs.record_stream(spark, f"{root}/landing/*/*.parquet", 1),
        hebrew_stop_words(spark, sf_small),
        f"{root}/out",
        f"{root}/cp",
    )
    q.awaitTermination()
    got = {r.decade: (r.lines, r.n) for r in jobs.decade_totals(spark, f"{root}/out").collect()}
    exact = hebrew_pairs(spark, sf_small).groupBy("decade").agg(F.count("*").alias("l"), F.sum("occ").alias("n"))
    assert got == {r.decade: (r.l, r.n) for r in exact.collect()}


def test_collocation_counts_with_snapshots(spark, sf_small):
    from smichut.operators.counting import pair_counts
    from smichut.plans.job import extract_collocations
    from smichut.plans.workspace import ensure_checkpoint_dir
    from smichut.sources import storage
    from smichut.plans.hebrew import hebrew_pairs, hebrew_stop_words

    root = tempfile.mkdtemp(prefix="smichut-stream-")
    lines = hebrew_lines(spark, sf_small)
    shards = sorted(r.shard for r in lines.select("shard").distinct().collect())
    for i, shard in enumerate(shards):
        lines.where(F.col("shard") == shard).write.parquet(f"{root}/landing/{i}")
    queries = jobs.start_collocation_counts(
        jobs.record_stream(spark, f"{root}/landing/*/*.parquet", 2),
        hebrew_stop_words(spark, sf_small),
        f"{root}/out",
        f"{root}/cp",
        refresh={"min_npmi": 0.8, "rel_min_npmi": 0.5},
        compact_every=2,
    )
    saved_tables = lambda: set(storage.list_names(spark, f"{ensure_checkpoint_dir(spark)}/runs"))
    before = saved_tables()
    for q in queries:
        q.awaitTermination()
    assert not saved_tables() - before  # each batch cleans up after itself
    top = jobs.latest_collocations(spark, f"{root}/out").select("decade", "rank", "w1", "w2", "c", "npmi")
    expected = extract_collocations(hebrew_pairs(spark, sf_small), 0.8, 0.5)
    assert sorted(tuple(r) for r in top.collect()) == sorted(tuple(r) for r in expected.select(*top.columns).collect())
    got = sorted(tuple(r) for r in jobs.current_pair_counts(spark, f"{root}/out").collect())
    exact = sorted(tuple(r) for r in pair_counts(hebrew_pairs(spark, sf_small)).collect())
    assert got == exact
    import os

    assert any(n.startswith("batch_id=") for n in os.listdir(f"{root}/out/pair_snapshots"))
