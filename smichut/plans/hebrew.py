"""Queries over the raw Hebrew 2-gram line corpus.

Each query function takes ``(spark, data_dir)``: ``data_dir`` holds the
``gram_lines`` and ``stop_words`` Parquet tables. Jobs that save stages write
them to a fresh run folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.operators import counting, selection, sketches
from smichut.functions.periods import period_of
from smichut.functions.words import is_word
from smichut.operators.cleaning import clean_pairs, stop_word_flag
from smichut.operators.scoring import with_relative_npmi
from smichut.operators.sizing import saved, small_side
from smichut.plans.job import (
    CollocationJob,
    extract_collocations,
    rejects_path,
    score_table,
)
from smichut.plans.sql_text import hebrew_clean_sql, rename_period, scores_sql, selection_sql
from smichut.plans.workspace import run_dir
from smichut.sources import corpus, ingest, stages
from smichut.sources.schemas import GRAM_LINES

HEBREW = "hebrew"
HEBREW_STOP_LIST = "he"


def hebrew_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records of the corpus with their declared schema."""
    return corpus.spread(corpus.read_table(spark, data_dir, "gram_lines", GRAM_LINES))


def hebrew_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_stop_words(
        spark, corpus.table_path(data_dir, "stop_words"), HEBREW_STOP_LIST
    )


def clean_hebrew(
    lines: DataFrame,
    stop_words: DataFrame,
    period_years: int = 10,
    period_col: str = "decade",
    on_error: str = "quarantine",
) -> DataFrame:
    """Cleaned pairs of raw lines: period, w1, w2, occ.

    Malformed lines are dropped (``on_error="quarantine"``) or stop the job
    (``"fail"``); pairs need two Hebrew words of two or more letters, neither
    on the stop list.
    """
    typed = ingest.well_formed(lines.select("line"), on_error, keep=())
    return clean_pairs(typed, HEBREW, stop_words, period_years, period_col)


def hebrew_pairs(
    spark: SparkSession, data_dir: str, period_years: int = 10, period_col: str = "decade"
) -> DataFrame:
    """The cleaned Hebrew corpus of a data folder, malformed lines quarantined."""
    return clean_hebrew(
        hebrew_lines(spark, data_dir), hebrew_stop_words(spark, data_dir), period_years, period_col
    )


# ---------------------------------------------------------------------------
# The staged job


def run_hebrew_job(
    spark: SparkSession,
    lines: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    min_npmi: float,
    rel_min_npmi: float,
    *,
    k: int = 10,
    min_count: int = 1,
    on_error: str = "fail",
    stage_format: str = "parquet",
) -> DataFrame:
    """The whole job on raw lines, as saved stages under ``out_dir``.

    ``on_error="fail"`` (default) stops at the first malformed line;
    ``"quarantine"`` writes malformed lines with their reason to
    ``out_dir/rejects`` and goes on. Complete stages of an earlier run with
    the same ``out_dir`` are reused if the same input and parameters made them;
    see :class:`CollocationJob`.
    """
    if on_error not in ingest.ON_ERROR:
        raise ValueError(f"on_error must be one of {ingest.ON_ERROR}, not {on_error!r}")
    job = CollocationJob(
        spark,
        out_dir,
        min_npmi,
        rel_min_npmi,
        k=k,
        min_count=min_count,
        stage_format=stage_format,
        source=stages.origin_of(lines, stop_words, on_error),
    )
    if not job.is_complete("counts"):
        if on_error == "quarantine":
            pairs, rejects = pairs_and_rejects(lines, stop_words)
            stages.write_stage(rejects, rejects_path(out_dir), "parquet", ())
            job.counts(None, pairs=pairs)
        else:
            job.counts(clean_hebrew(lines, stop_words, on_error=on_error))
    return job.run(None)


def pairs_and_rejects(
    lines: DataFrame, stop_words: DataFrame, period_years: int = 10
) -> tuple[DataFrame, DataFrame]:
    """The decade pair counts (decade, w1, w2, c) and the quarantine (shard,
    rec_key, line, reason) of a raw corpus, from one scan of it.

    Lines are parsed once. Kept pairs and malformed lines go through one
    aggregation: a kept row's key is its (decade, w1, w2), a malformed line's
    key is its own row id, so pairs are summed (partially, before the
    shuffle) while each malformed line passes through unchanged. The result
    is saved once, partitioned by kind, and both outputs read from it.
    Corpora without ``shard`` or ``rec_key`` (plain text or SequenceFiles)
    get NULL there.
    """
    for name, sql_type in (("shard", "string"), ("rec_key", "bigint")):
        if name not in lines.columns:
            lines = lines.withColumn(name, F.lit(None).cast(sql_type))
    parsed = ingest.parse_lines(lines)
    ok = F.col("reason").isNull()
    flagged = stop_word_flag(parsed, stop_words)
    letters = F.coalesce(is_word("w1", HEBREW) & is_word("w2", HEBREW), F.lit(False))
    keep = ~ok | (letters & ~F.col("stop_hit"))
    unified = flagged.where(keep).select(
        F.when(ok, F.lit("pair")).otherwise(F.lit("reject")).alias("kind"),
        F.when(ok, period_of(F.col("year"), period_years)).alias("decade"),
        F.when(ok, F.col("w1")).alias("w1"),
        F.when(ok, F.col("w2")).alias("w2"),
        F.when(~ok, F.col("shard")).alias("shard"),
        F.when(~ok, F.col("rec_key")).alias("rec_key"),
        F.when(~ok, F.col("line")).alias("line"),
        F.col("reason"),
        F.when(~ok, F.monotonically_increasing_id()).alias("_row"),
        F.when(ok, F.col("occ")).alias("occ"),
    )
    grouped = unified.groupBy(
        "kind", "decade", "w1", "w2", "shard", "rec_key", "line", "reason", "_row"
    ).agg(F.sum("occ").alias("c"))
    spark = lines.sparkSession
    path = run_dir(spark, "pairs-and-rejects")
    stages.write_stage(grouped, path, "parquet", ("kind",), regroup=False)
    table = spark.read.parquet(path)
    pairs = table.where(F.col("kind") == "pair").select("decade", "w1", "w2", "c")
    rejects = table.where(F.col("kind") == "reject").select("shard", "rec_key", "line", "reason")
    return pairs, rejects


def _job(spark: SparkSession, data_dir: str, label: str, min_npmi: float, rel_min_npmi: float):
    out = run_dir(spark, label)
    job = CollocationJob(spark, out, min_npmi, rel_min_npmi)
    return job, hebrew_pairs(spark, data_dir)


# ---------------------------------------------------------------------------
# Stage queries


def hebrew_count_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1: each cleaned pair's decade contingency counts, saved partitioned
    by decade: decade, w1, w2, c, c1, c2, n."""
    job, pairs = _job(spark, data_dir, "hebrew-counts", 0.8, 0.5)
    return job.counts(pairs)


def hebrew_score_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2: counts plus pmi, p and npmi for every pair, saved partitioned by
    decade."""
    job, pairs = _job(spark, data_dir, "hebrew-scores", 0.8, 0.5)
    return job.scores(pairs)


def hebrew_select_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 3 from the saved scores with a relative threshold alone: no score
    reaches 2.0, so pairs qualify by a share of at least 0.0004 of their
    decade's summed score; ten per decade."""
    job, pairs = _job(spark, data_dir, "hebrew-select", 2.0, 0.0004)
    job.scores(pairs)
    return job.select(None)


def hebrew_decade_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: each decade's ten strongest pairs with npmi >= 0.8 or a
    share >= 0.5 of the decade's summed score. Malformed lines are
    quarantined; counts, scores, selection and report are saved."""
    out = run_dir(spark, "hebrew-collocations")
    return run_hebrew_job(
        spark,
        hebrew_lines(spark, data_dir),
        hebrew_stop_words(spark, data_dir),
        out,
        0.8,
        0.5,
        on_error="quarantine",
    )


def hebrew_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text report of :func:`hebrew_decade_collocations` as rows: decade,
    rank and the written line ``decade<TAB>npmi w1 w2``."""
    return stages.report_lines(hebrew_decade_collocations(spark, data_dir))


def saved_stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores stage written as Parquet and as tab-separated text, both
    partitioned by decade, and read back from the text copy."""
    out = run_dir(spark, "hebrew-reload")
    scores = score_table(hebrew_pairs(spark, data_dir))
    parquet_path = stages.write_stage(scores, f"{out}/scores-parquet", "parquet")
    from_parquet = stages.read_stage(spark, parquet_path, "scores", "parquet")
    tsv_path = stages.write_stage(from_parquet, f"{out}/scores-tsv", "tsv")
    return stages.read_stage(spark, tsv_path, "scores", "tsv")


def hebrew_century_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per century: the 20 strongest pairs with c >= 10 and npmi >= 0.5 or a
    share >= 0.001: period, rank, w1, w2, c, npmi."""
    pairs = hebrew_pairs(spark, data_dir, period_years=100, period_col="period")
    return extract_collocations(pairs, 0.5, 0.001, k=20, min_count=10, keys=("period",))


def sampled_decade_collocations(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """A quick preview: the decade collocations (npmi >= 0.8 or share >= 0.5,
    ten per decade) of a Bernoulli sample of the raw lines. Scores come from
    the sample's own counts, so they approximate the full run's."""
    lines = hebrew_lines(spark, data_dir).sample(fraction=fraction, seed=seed)
    pairs = clean_hebrew(lines, hebrew_stop_words(spark, data_dir))
    return extract_collocations(pairs, 0.8, 0.5)


# ---------------------------------------------------------------------------
# Counting queries


def count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four count levels (N, C, C1, C2) of the cleaned pairs in one pass."""
    return counting.count_levels(hebrew_pairs(spark, data_dir))


def decade_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last decade holding a cleaned pair."""
    return counting.period_bounds(hebrew_pairs(spark, data_dir))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's ten most frequent cleaned pairs by summed count, with
    their share c / n of the decade."""
    pairs = saved(counting.pair_counts(hebrew_pairs(spark, data_dir)))
    totals = small_side(counting.period_totals(pairs))
    order = (F.col("c").desc(), F.col("w1").asc(), F.col("w2").asc())
    top = selection.top_k(pairs, 10, order=order).join(totals, "decade")
    return top.select(
        "decade", "rank", "w1", "w2", "c", (F.col("c") / F.col("n")).alias("share")
    )


def word_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade and word: its count as first word and as second word.

    Each pair row yields one row per position, and one aggregation sums both
    columns, so no join is needed."""
    pairs = hebrew_pairs(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("occ").alias("a"), zero.alias("b")),
        F.struct(F.col("w2").alias("word"), zero.alias("a"), F.col("occ").alias("b")),
    )
    per_side = pairs.select("decade", F.inline(sides))
    return per_side.groupBy("decade", "word").agg(
        F.sum("a").alias("as_first"), F.sum("b").alias("as_second")
    )


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned pairs per decade."""
    return sketches.approx_distinct_pairs(hebrew_pairs(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs holding at least a thousandth of their decade's occurrences,
    found in one pass with counts accurate to a ten-thousandth of n."""
    return sketches.approx_heavy_pairs(hebrew_pairs(spark, data_dir), 0.001, 0.0001)


# ---------------------------------------------------------------------------
# Score analyses


def hebrew_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score table of the cleaned corpus, saved for reuse."""
    return saved(score_table(hebrew_pairs(spark, data_dir)))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per decade: n, distinct pairs, scored pairs, summed score, best
    score and the number of pairs passing npmi >= 0.8 or share >= 0.5."""
    scored = with_relative_npmi(hebrew_scores(spark, data_dir))
    passing = selection.qualifies(0.8, 0.5)
    return scored.groupBy("decade").agg(
        F.max("n").alias("n"),
        F.count(F.lit(1)).alias("pairs"),
        F.count("npmi").alias("scored"),
        F.max("npmi_sum").alias("npmi_sum"),
        F.max("npmi").alias("top_npmi"),
        F.count(F.when(passing, F.lit(1))).alias("qualifying"),
    )


def npmi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and occurrences per decade and score tenth, from -1.0 to 0.9;
    a score of exactly 1 falls in 0.9 and NULL scores form their own bucket."""
    s = hebrew_scores(spark, data_dir)
    low = F.when(F.col("npmi") >= 1.0, F.lit(0.9)).otherwise(F.floor(F.col("npmi") * 10) / 10.0)
    return s.groupBy("decade", low.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("c").alias("occ")
    )


def npmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each decade's non-NULL scores."""
    return sketches.approx_quantiles(hebrew_scores(spark, data_dir))


def _partners(scores: DataFrame, head: str, other: str) -> DataFrame:
    usable = scores.where(F.col("npmi").isNotNull() & (F.col("c") >= 2))
    order = (F.col("npmi").desc(), F.col("c").desc(), F.col(other).asc())
    top = selection.top_k(usable, 3, keys=("decade", head), order=order)
    return top.select("decade", head, "rank", other, "c", "npmi")


def word_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every first word of every decade, its three most strongly
    associated following words (pairs with c >= 2)."""
    return _partners(hebrew_scores(spark, data_dir), "w1", "w2")


def word_left_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every second word of every decade, its three most strongly
    associated preceding words (pairs with c >= 2)."""
    return _partners(hebrew_scores(spark, data_dir), "w2", "w1")


def reversed_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs scored in both orders in the same decade, side by side."""
    s = hebrew_scores(spark, data_dir).select("decade", "w1", "w2", "c", "npmi")
    ab = s.where(F.col("w1") < F.col("w2")).select(
        "decade", "w1", "w2", F.col("c").alias("c_ab"), F.col("npmi").alias("npmi_ab")
    )
    ba = s.where(F.col("w1") > F.col("w2")).select(
        "decade",
        F.col("w2").alias("w1"),
        F.col("w1").alias("w2"),
        F.col("c").alias("c_ba"),
        F.col("npmi").alias("npmi_ba"),
    )
    return ab.join(ba, ["decade", "w1", "w2"]).select(
        "decade", "w1", "w2", "c_ab", "c_ba", "npmi_ab", "npmi_ba"
    )


def rising_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade, the ten pairs whose score grew most since the previous
    decade, among pairs scored with c >= 5 in both."""
    s = hebrew_scores(spark, data_dir).where(F.col("npmi").isNotNull() & (F.col("c") >= 5))
    now = s.select("decade", "w1", "w2", "npmi")
    before = s.select(
        (F.col("decade").cast("long") + 10).alias("decade"), "w1", "w2", F.col("npmi").alias("prev_npmi")
    )
    joined = now.join(before, ["decade", "w1", "w2"]).withColumn("decade", F.col("decade").cast("int")).withColumn(
        "gain", F.col("npmi") - F.col("prev_npmi")
    )
    order = (F.col("gain").desc(), F.col("w1").asc(), F.col("w2").asc())
    return selection.top_k(joined, 10, order=order).select(
        "decade", "rank", "w1", "w2", "npmi", "prev_npmi", "gain"
    )


# ---------------------------------------------------------------------------
# Analyses of the selected collocations


def strict_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decade selection the analyses below build on: npmi >= 0.8 or a
    share >= 0.5, ten per decade."""
    return extract_collocations(hebrew_pairs(spark, data_dir), 0.8, 0.5)


def collocation_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each selected pair stays among its decade's strongest:
    decades selected, first and last decade, best rank and best score."""
    chosen = strict_collocations(spark, data_dir)
    return chosen.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("decades"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.min("rank").alias("best_rank"),
        F.max("npmi").alias("max_npmi"),
    )


def new_collocations_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected pairs that were not selected in the previous decade."""
    chosen = saved(strict_collocations(spark, data_dir))
    previous = chosen.select((F.col("decade").cast("long") + 10).alias("decade"), "w1", "w2")
    return chosen.join(previous, ["decade", "w1", "w2"], "left_anti").select(
        "decade", "rank", "w1", "w2", "npmi"
    )


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns.

_CLEAN = "WITH" + hebrew_clean_sql(10)
_SCORED = _CLEAN + scores_sql()

HEBREW_COUNTS_SQL = rename_period(
    _SCORED + "\nSELECT period, w1, w2, c, c1, c2, n FROM counts", "decade"
)

HEBREW_SCORES_SQL = rename_period(
    _SCORED + "\nSELECT period, w1, w2, c, c1, c2, n, pmi, p, npmi FROM scores", "decade"
)

HEBREW_SELECT_SQL = rename_period(_SCORED + selection_sql(2.0, 0.0004, 10), "decade")

HEBREW_DECADE_COLLOCATIONS_SQL = rename_period(_SCORED + selection_sql(0.8, 0.5, 10), "decade")

HEBREW_CENTURY_COLLOCATIONS_SQL = (
    "WITH" + hebrew_clean_sql(100) + scores_sql() + selection_sql(0.5, 0.001, 20, 10)
)

COUNT_LEVELS_SQL = _CLEAN + """
SELECT 'N' AS level, period AS decade, NULL::VARCHAR AS w1, NULL::VARCHAR AS w2, sum(occ)::BIGINT AS total
FROM clean GROUP BY period
UNION ALL SELECT 'C', period, w1, w2, sum(occ)::BIGINT FROM clean GROUP BY period, w1, w2
UNION ALL SELECT 'C1', period, w1, NULL, sum(occ)::BIGINT FROM clean GROUP BY period, w1
UNION ALL SELECT 'C2', period, NULL, w2, sum(occ)::BIGINT FROM clean GROUP BY period, w2"""

DECADE_BOUNDS_SQL = _CLEAN + """
SELECT min(period) AS min_decade, max(period) AS max_decade FROM clean"""

FREQUENT_PAIRS_SQL = _SCORED + """
SELECT decade, rank, w1, w2, c, share FROM (
  SELECT period AS decade, w1, w2, c, c / n AS share,
         row_number() OVER (PARTITION BY period ORDER BY c DESC, w1, w2)::INTEGER AS rank
  FROM counts
) WHERE rank <= 10"""

WORD_DECADE_COUNTS_SQL = _CLEAN + """
SELECT period AS decade, word, sum(a)::BIGINT AS as_first, sum(b)::BIGINT AS as_second FROM (
  SELECT period, w1 AS word, occ AS a, 0 AS b FROM clean
  UNION ALL SELECT period, w2, 0, occ FROM clean
) GROUP BY period, word"""

DECADE_SUMMARY_SQL = _SCORED + """
SELECT period AS decade, max(n) AS n, count(*) AS pairs, count(npmi) AS scored,
       max(npmi_sum) AS npmi_sum, max(npmi) AS top_npmi,
       count(*) FILTER (WHERE npmi >= 0.8 OR rel_npmi >= 0.5) AS qualifying
FROM shares GROUP BY period"""

NPMI_HISTOGRAM_SQL = _SCORED + """
SELECT period AS decade,
       CASE WHEN npmi >= 1.0 THEN 0.9 ELSE floor(npmi * 10) / 10.0 END AS bucket_low,
       count(*) AS pairs, sum(c)::BIGINT AS occ
FROM scores GROUP BY ALL"""

WORD_PARTNERS_SQL = _SCORED + """
SELECT decade, w1, rank, w2, c, npmi FROM (
  SELECT period AS decade, w1, w2, c, npmi,
         row_number() OVER (PARTITION BY period, w1 ORDER BY npmi DESC, c DESC, w2)::INTEGER AS rank
  FROM scores WHERE npmi IS NOT NULL AND c >= 2
) WHERE rank <= 3"""

WORD_LEFT_PARTNERS_SQL = _SCORED + """
SELECT decade, w2, rank, w1, c, npmi FROM (
  SELECT period AS decade, w1, w2, c, npmi,
         row_number() OVER (PARTITION BY period, w2 ORDER BY npmi DESC, c DESC, w1)::INTEGER AS rank
  FROM scores WHERE npmi IS NOT NULL AND c >= 2
) WHERE rank <= 3"""

REVERSED_PAIR_SCORES_SQL = _SCORED + """
SELECT a.period AS decade, a.w1, a.w2, a.c AS c_ab, b.c AS c_ba, a.npmi AS npmi_ab, b.npmi AS npmi_ba
FROM scores a JOIN scores b ON a.period = b.period AND a.w1 = b.w2 AND a.w2 = b.w1
WHERE a.w1 < a.w2"""

RISING_COLLOCATIONS_SQL = _SCORED + """,
usable AS (SELECT period, w1, w2, npmi FROM scores WHERE npmi IS NOT NULL AND c >= 5),
gains AS (
  SELECT a.period AS decade, a.w1, a.w2, a.npmi, b.npmi AS prev_npmi, a.npmi - b.npmi AS gain
  FROM usable a JOIN usable b ON a.period = b.period + 10 AND a.w1 = b.w1 AND a.w2 = b.w2
)
SELECT decade, rank, w1, w2, npmi, prev_npmi, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY gain DESC, w1, w2)::INTEGER AS rank
  FROM gains
) WHERE rank <= 10"""

_STRICT = _SCORED + ",\nchosen AS (" + selection_sql(0.8, 0.5, 10) + ")"

COLLOCATION_PERSISTENCE_SQL = _STRICT + """
SELECT w1, w2, count(*) AS decades, min(period) AS first_decade, max(period) AS last_decade,
       min(rank) AS best_rank, max(npmi) AS max_npmi
FROM chosen GROUP BY w1, w2"""

NEW_COLLOCATIONS_BY_DECADE_SQL = _STRICT + """
SELECT period AS decade, rank, w1, w2, npmi FROM chosen a
WHERE NOT EXISTS (
  SELECT 1 FROM chosen b WHERE b.period = a.period - 10 AND b.w1 = a.w1 AND b.w2 = a.w2
)"""
