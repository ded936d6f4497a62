"""Streaming ingest, running totals, arrival monitoring and running
collocation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smichut.operators.cleaning import clean_pairs
from smichut.operators.counting import contingency_from_pairs
from smichut.operators.scoring import score_pairs
from smichut.operators.sizing import saved, small_side, temporary_tables
from smichut.plans.job import collocations_from_scores
from smichut.sources import ingest, stages, storage
from smichut.sources.schemas import GRAM_LINES

HEBREW = "hebrew"


def record_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving raw records read as a stream with their declared schema.

    ``landing`` is a folder or glob of Parquet files; files are picked up in
    arrival order, ``files_per_batch`` at a time when given.
    """
    reader = spark.readStream.schema(GRAM_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``root/batch_id=N`` unless that
    batch is already committed there (exactly-once on replay)."""
    path = _batch_path(root, batch_id)
    if not storage.is_committed(df.sparkSession, path):
        stages.write_stage(df, path, "parquet", partition_by)


def latest_batch(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of the newest committed batch under ``root``."""
    ids = _committed_ids(spark, root)
    if not ids:
        return None
    return spark.read.parquet(_batch_path(root, max(ids)))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Ingest: typed rows and quarantine


def start_ingest(
    records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving records into ``out_dir/typed`` (shard, rec_key, w1, w2,
    year, occ) and ``out_dir/rejects`` (shard, rec_key, line, reason); each
    record lands in exactly one of them, once."""
    typed_root = f"{out_dir.rstrip('/')}/typed"
    rejects_root = f"{out_dir.rstrip('/')}/rejects"

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_lines(batch).persist()
        write_batch_once(ingest.typed_lines(parsed), typed_root, batch_id)
        write_batch_once(ingest.rejected_lines(parsed), rejects_root, batch_id)
        parsed.unpersist()

    return _run(records.writeStream.foreachBatch(each), checkpoint, available_now)


def ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and the quarantine written by :func:`start_ingest`."""
    root = out_dir.rstrip("/")
    typed = spark.read.parquet(f"{root}/typed").select("shard", "rec_key", "w1", "w2", "year", "occ")
    rejects = spark.read.parquet(f"{root}/rejects").select("shard", "rec_key", "line", "reason")
    return typed, rejects


# ---------------------------------------------------------------------------
# Running decade totals


def start_decade_totals(
    records: DataFrame, stop_words: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running per-decade ``lines`` and ``n`` of the cleaned pairs.

    The aggregation state (one row per decade) lives in the checkpoint; no
    watermark is set, so late records always count. Each batch writes the
    complete, small result."""
    typed = ingest.well_formed(records.select("line"), "quarantine", keep=())
    pairs = clean_pairs(typed, HEBREW, stop_words)
    totals = pairs.groupBy("decade").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("occ").alias("n")
    )
    root = f"{out_dir.rstrip('/')}/totals"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, root, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(each)
    return _run(writer, checkpoint, available_now)


def decade_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_batch(spark, f"{out_dir.rstrip('/')}/totals")
    if latest is None:
        return spark.createDataFrame([], "decade int, lines bigint, n bigint")
    return latest.select("decade", "lines", "n")


# ---------------------------------------------------------------------------
# Arrival monitor


def start_hourly_arrivals(
    records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Records and distinct shards per tumbling hour of ``loaded_at``.

    The state holds one count per (hour, shard), which also yields the
    distinct shards of each hour; late records update their own hour."""
    per_shard = records.groupBy(F.window("loaded_at", "1 hour").alias("w"), "shard").agg(
        F.count(F.lit(1)).alias("records")
    )
    root = f"{out_dir.rstrip('/')}/arrivals"

    def each(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(F.col("w.start").alias("window_start")).agg(
            F.sum("records").alias("records"), F.count(F.lit(1)).alias("shards")
        )
        write_batch_once(hourly, root, batch_id)

    writer = per_shard.writeStream.outputMode("complete").foreachBatch(each)
    return _run(writer, checkpoint, available_now)


def hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_batch(spark, f"{out_dir.rstrip('/')}/arrivals")
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, records bigint, shards bigint")
    return latest.select("window_start", "records", "shards")


# ---------------------------------------------------------------------------
# Running collocation counts


def start_collocation_counts(
    records: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    refresh: dict | None = None,
    compact_every: int = 20,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running pair counts per (decade, w1, w2) in checkpointed state.

    Each batch appends the pairs whose count changed, with their new totals,
    to ``out_dir/pair_updates`` and quarantines its malformed records in
    ``out_dir/rejects``. Counts only grow, so a pair's current count is the
    largest it has reported.

    With ``refresh`` (the keyword arguments of :func:`current_collocations`,
    e.g. ``{"min_npmi": 0.8, "rel_min_npmi": 0.5}``) every batch also writes
    the top list into ``out_dir/collocations``. Every score of a decade moves
    with its n, so the decades that a batch touches are selected anew; the
    others are taken over. Other thresholds need another ``out_dir``.

    Every ``compact_every`` batches the current counts are written as a
    snapshot to ``out_dir/pair_snapshots``; readers start from the newest
    snapshot and read only the updates after it, so reading stays
    proportional to the number of pairs, not to the stream's age."""
    root = out_dir.rstrip("/")
    parsed = ingest.parse_lines(records)
    typed = ingest.typed_lines(parsed, keep=())
    pairs = clean_pairs(typed, HEBREW, stop_words)
    running = pairs.groupBy("decade", "w1", "w2").agg(F.sum("occ").alias("c"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{root}/pair_updates", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            write_batch_once(
                current_pair_counts(batch.sparkSession, root), f"{root}/pair_snapshots", batch_id
            )
        if refresh is not None:
            with temporary_tables(batch.sparkSession):
                top = _refreshed(batch.sparkSession, root, batch_id, refresh)
                write_batch_once(top, f"{root}/collocations", batch_id)

    counts_query = _run(
        running.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/counts", available_now
    )

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(ingest.rejected_lines(batch), f"{root}/rejects", batch_id)

    rejects_query = _run(
        parsed.writeStream.foreachBatch(quarantine), f"{checkpoint}/rejects", available_now
    )
    return counts_query, rejects_query


def _committed_ids(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        int(name.split("=", 1)[1])
        for name in storage.list_names(spark, root)
        if name.startswith("batch_id=") and storage.is_committed(spark, f"{root}/{name}")
    )


def current_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running counts as of the last committed batch: decade, w1, w2, c.

    The newest snapshot, if any, plus the updates of later batches; a pair's
    count is the largest it has reported, since counts only grow."""
    root = out_dir.rstrip("/")
    cols = ["decade", "w1", "w2", "c"]
    snapshots = _committed_ids(spark, f"{root}/pair_snapshots")
    updates = spark.read.parquet(f"{root}/pair_updates")
    if snapshots:
        last = snapshots[-1]
        base = spark.read.parquet(f"{root}/pair_snapshots/batch_id={last}").select(*cols)
        later = updates.where(F.col("batch_id") > last).select(*cols)
        updates = base.unionByName(later)
    return updates.select(*cols).groupBy("decade", "w1", "w2").agg(F.max("c").alias("c"))


def latest_collocations(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The top list written by the newest refreshed batch, if any."""
    return latest_batch(spark, f"{out_dir.rstrip('/')}/collocations")


def current_collocations(
    spark: SparkSession, out_dir: str, min_npmi: float, rel_min_npmi: float, k: int = 10, min_count: int = 1
) -> DataFrame:
    """Each decade's strongest pairs from the running counts."""
    return _strongest(current_pair_counts(spark, out_dir), min_npmi, rel_min_npmi, k=k, min_count=min_count)


def _strongest(pairs: DataFrame, min_npmi: float, rel_min_npmi: float, **limits: int) -> DataFrame:
    scores = saved(score_pairs(contingency_from_pairs(saved(pairs))))
    return collocations_from_scores(scores, min_npmi, rel_min_npmi, **limits)


def _refreshed(spark: SparkSession, root: str, batch_id: int, refresh: dict) -> DataFrame:
    """The top list after a batch whose pair updates are written."""
    updates = spark.read.parquet(_batch_path(f"{root}/pair_updates", batch_id))
    touched = small_side(updates.select("decade").distinct())
    top = _strongest(current_pair_counts(spark, root).join(touched, "decade", "left_semi"), **refresh)
    before = latest_collocations(spark, root)
    if before is None:
        return top
    return top.unionByName(before.join(touched, "decade", "left_anti").select(*top.columns))
