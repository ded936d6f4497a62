"""Queries over the typed Latin-script corpus ``bigram_years``.

Rows carry ``w1, w2, year, occ`` as recorded; words are compared exactly, so
case, surrounding spaces and Unicode form all distinguish words. Each query
function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smichut.functions.words import is_word
from smichut.operators import selection
from smichut.operators.cleaning import clean_pairs, stop_word_flag
from smichut.operators.scoring import with_relative_npmi
from smichut.operators.sizing import saved
from smichut.plans.job import CollocationJob, extract_collocations, rejects_path, score_table
from smichut.plans.sql_text import latin_clean_sql, rename_period, scores_sql, selection_sql
from smichut.plans.workspace import run_dir
from smichut.sources import corpus, stages
from smichut.sources.schemas import BIGRAM_YEARS

LETTERS = "letters"
LATIN_STOP_LIST = "lat"


def latin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed corpus, read with its declared schema."""
    return corpus.spread(corpus.read_table(spark, data_dir, "bigram_years", BIGRAM_YEARS))


def latin_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_stop_words(spark, corpus.table_path(data_dir, "stop_words"), LATIN_STOP_LIST)


def latin_pairs(
    spark: SparkSession, data_dir: str, period_years: int = 10, period_col: str = "decade"
) -> DataFrame:
    """Cleaned pairs: non-NULL fields, occ > 0, two words of 2+ letters each,
    neither on the Latin-script stop list."""
    return clean_pairs(
        latin_rows(spark, data_dir), LETTERS, latin_stop_words(spark, data_dir), period_years, period_col
    )


REJECT_REASONS = ("null_field", "non_positive_occ", "pattern", "stop_word")


def latin_reject_rows(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rows the job drops, with the first failing check: w1, w2, year, occ,
    reason. Repeated rows stay repeated."""
    flagged = stop_word_flag(rows.select("w1", "w2", "year", "occ"), stop_words)
    null_field = (
        F.col("w1").isNull() | F.col("w2").isNull() | F.col("year").isNull() | F.col("occ").isNull()
    )
    letters_ok = is_word("w1", LETTERS) & is_word("w2", LETTERS)
    reason = (
        F.when(null_field, F.lit("null_field"))
        .when(F.col("occ") <= 0, F.lit("non_positive_occ"))
        .when(~letters_ok, F.lit("pattern"))
        .when(F.col("stop_hit"), F.lit("stop_word"))
    )
    return flagged.select("w1", "w2", "year", "occ", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def run_latin_job(
    spark: SparkSession,
    rows: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    min_npmi: float,
    rel_min_npmi: float,
    *,
    k: int = 10,
    min_count: int = 1,
) -> DataFrame:
    """The staged job on typed rows: rejects, counts and scores stages
    partitioned by decade, the selection and the text report."""
    source = stages.origin_of(rows, stop_words)
    job = CollocationJob(spark, out_dir, min_npmi, rel_min_npmi, k=k, min_count=min_count, source=source)
    bigrams = None
    if not job.is_complete("counts"):
        stages.write_stage(latin_reject_rows(rows, stop_words), rejects_path(out_dir), "parquet", ())
        bigrams = clean_pairs(rows, LETTERS, stop_words)
    return job.run(bigrams)


# ---------------------------------------------------------------------------
# Stage queries


def latin_count_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 1: decade contingency counts of the cleaned rows, saved
    partitioned by decade."""
    job = CollocationJob(spark, run_dir(spark, "latin-counts"), 0.7, 0.0001)
    return job.counts(latin_pairs(spark, data_dir))


def latin_score_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job 2: pmi, p and npmi of every cleaned pair, saved partitioned by
    decade."""
    job = CollocationJob(spark, run_dir(spark, "latin-scores"), 0.7, 0.0001)
    return job.scores(latin_pairs(spark, data_dir))


def latin_decade_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: each decade's ten strongest pairs with c >= 8 and npmi
    >= 0.7 or a share >= 0.0001 of the decade's summed score."""
    return run_latin_job(
        spark,
        latin_rows(spark, data_dir),
        latin_stop_words(spark, data_dir),
        run_dir(spark, "latin-collocations"),
        0.7,
        0.0001,
        k=10,
        min_count=8,
    )


def latin_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows with their reason, written beside the counts
    stage as the job does and read back."""
    out = run_dir(spark, "latin-rejects")
    rows, stops = latin_rows(spark, data_dir), latin_stop_words(spark, data_dir)
    stages.write_stage(latin_reject_rows(rows, stops), rejects_path(out), "parquet", ())
    CollocationJob(spark, out, 0.7, 0.0001).counts(clean_pairs(rows, LETTERS, stops))
    return spark.read.parquet(rejects_path(out)).select("w1", "w2", "year", "occ", "reason")


# ---------------------------------------------------------------------------
# Threshold and ranking queries over all scored pairs


def latin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(score_table(latin_pairs(spark, data_dir)))


def absolute_threshold_pairs(spark: SparkSession, data_dir: str, min_npmi: float = 0.9) -> DataFrame:
    """Every scored pair with npmi >= 0.9, no limit."""
    return selection.filter_absolute(latin_scores(spark, data_dir), min_npmi).select(
        "decade", "w1", "w2", "c", "npmi"
    )


def relative_threshold_pairs(
    spark: SparkSession, data_dir: str, rel_min_npmi: float = 0.0002
) -> DataFrame:
    """Every scored pair whose share of its decade's summed score is at least
    0.0002, no limit."""
    shares = with_relative_npmi(latin_scores(spark, data_dir))
    return selection.filter_relative(shares, rel_min_npmi).select(
        "decade", "w1", "w2", "npmi", "rel_npmi"
    )


def qualifying_pairs(
    spark: SparkSession, data_dir: str, min_npmi: float = 0.9, rel_min_npmi: float = 0.0002
) -> DataFrame:
    """Pairs passing either test, each once, flagged with the tests passed."""
    shares = with_relative_npmi(latin_scores(spark, data_dir))
    flags = shares.select(
        "decade",
        "w1",
        "w2",
        "c",
        "npmi",
        "rel_npmi",
        selection.passes_absolute(min_npmi).alias("by_absolute"),
        selection.passes_relative(rel_min_npmi).alias("by_relative"),
    )
    return flags.where(F.col("by_absolute") | F.col("by_relative"))


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored pair ranked within its decade by npmi, then words."""
    scored = latin_scores(spark, data_dir).where(F.col("npmi").isNotNull())
    ranked = selection.rank_all(scored.select("decade", "w1", "w2", "c", "npmi"))
    return ranked.select("decade", "rank", "w1", "w2", "c", "npmi")


def period_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter century: the ten strongest pairs with c >= 20 and npmi
    >= 0.65 or a share >= 0.0003."""
    pairs = latin_pairs(spark, data_dir, period_years=25, period_col="period")
    return extract_collocations(pairs, 0.65, 0.0003, k=10, min_count=20, keys=("period",))


def whole_corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 strongest pairs over all years as one period, with c >= 10 and
    npmi >= 0.7 or a share >= 0.00001."""
    rows = latin_rows(spark, data_dir)
    pairs = clean_pairs(rows, LETTERS, latin_stop_words(spark, data_dir)).withColumn(
        "decade", F.lit(0)
    )
    chosen = extract_collocations(pairs, 0.7, 0.00001, k=25, min_count=10)
    return chosen.select("rank", "w1", "w2", "c", "npmi")


# ---------------------------------------------------------------------------
# Word forms


@F.pandas_udf(StringType())
def word_form(words: pd.Series) -> pd.Series:
    """Trimmed of white space, Unicode NFC, lower-cased."""
    return words.map(lambda w: unicodedata.normalize("NFC", w.strip()).lower())


def word_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms (trimmed, NFC, lower case) reached by two or more distinct raw
    words, with the number of variants and their summed occ.

    Raw words are first reduced to distinct words with their total occ, so
    the normalizing Python function runs once per distinct word."""
    rows = latin_rows(spark, data_dir).where(F.col("occ") > 0)
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("occ").alias("occ")),
        F.struct(F.col("w2").alias("word"), F.col("occ").alias("occ")),
    )
    words = (
        rows.select(F.inline(sides))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("occ").alias("occ"))
    )
    forms = words.withColumn("form", word_form("word"))
    grouped = forms.groupBy("form").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("occ").alias("occ")
    )
    return grouped.where(F.col("variants") >= 2).select("form", "variants", "occ")


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

_LCLEAN = "WITH" + latin_clean_sql(10)
_LSCORED = _LCLEAN + scores_sql()

LATIN_COUNTS_SQL = rename_period(_LSCORED + "\nSELECT period, w1, w2, c, c1, c2, n FROM counts", "decade")

LATIN_SCORES_SQL = rename_period(
    _LSCORED + "\nSELECT period, w1, w2, c, c1, c2, n, pmi, p, npmi FROM scores", "decade"
)

LATIN_DECADE_COLLOCATIONS_SQL = rename_period(_LSCORED + selection_sql(0.7, 0.0001, 10, 8), "decade")

ABSOLUTE_THRESHOLD_PAIRS_SQL = _LSCORED + """
SELECT period AS decade, w1, w2, c, npmi FROM scores WHERE npmi >= 0.9"""

RELATIVE_THRESHOLD_PAIRS_SQL = _LSCORED + """
SELECT period AS decade, w1, w2, npmi, rel_npmi FROM shares WHERE rel_npmi >= 0.0002"""

QUALIFYING_PAIRS_SQL = _LSCORED + """
SELECT period AS decade, w1, w2, c, npmi, rel_npmi,
       coalesce(npmi >= 0.9, false) AS by_absolute, coalesce(rel_npmi >= 0.0002, false) AS by_relative
FROM shares WHERE npmi >= 0.9 OR rel_npmi >= 0.0002"""

RANKED_PAIRS_SQL = _LSCORED + """
SELECT period AS decade,
       row_number() OVER (PARTITION BY period ORDER BY npmi DESC, w1, w2)::INTEGER AS rank,
       w1, w2, c, npmi
FROM scores WHERE npmi IS NOT NULL"""

PERIOD_COLLOCATIONS_SQL = "WITH" + latin_clean_sql(25) + scores_sql() + selection_sql(0.65, 0.0003, 10, 20)

WHOLE_CORPUS_COLLOCATIONS_SQL = (
    "SELECT rank, w1, w2, c, npmi FROM (WITH"
    + latin_clean_sql(None)
    + scores_sql()
    + selection_sql(0.7, 0.00001, 25, 10)
    + ")"
)

LATIN_REJECTS_SQL = f"""
SELECT w1, w2, year, occ,
  CASE WHEN w1 IS NULL OR w2 IS NULL OR year IS NULL OR occ IS NULL THEN 'null_field'
       WHEN occ <= 0 THEN 'non_positive_occ'
       WHEN NOT (regexp_full_match(w1, '\\p{{L}}{{2,}}') AND regexp_full_match(w2, '\\p{{L}}{{2,}}')) THEN 'pattern'
       WHEN EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'lat' AND (s.word = w1 OR s.word = w2))
         THEN 'stop_word' END AS reason
FROM bigram_years
WHERE reason IS NOT NULL"""

WORD_FORM_VARIANTS_SQL = """
WITH words AS (
  SELECT w1 AS word, occ FROM bigram_years WHERE occ > 0 AND w1 IS NOT NULL
  UNION ALL SELECT w2, occ FROM bigram_years WHERE occ > 0 AND w2 IS NOT NULL
),
forms AS (SELECT lower(nfc_normalize(trim(word))) AS form, word, occ FROM words)
SELECT form, count(DISTINCT word) AS variants, sum(occ)::BIGINT AS occ
FROM forms GROUP BY form HAVING count(DISTINCT word) >= 2"""
