"""Ingest and data-quality queries over the raw 2-gram records.

Each query function takes ``(spark, data_dir)``; ``data_dir`` holds the
``gram_lines`` and ``stop_words`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.functions.words import is_word
from smichut.operators import quality
from smichut.operators.cleaning import stop_word_flag
from smichut.plans.hebrew import HEBREW, hebrew_lines, hebrew_stop_words
from smichut.plans.sql_text import hebrew_lines_sql
from smichut.plans.workspace import run_dir
from smichut.sources import corpus, ingest, stages
from smichut.sources.schemas import STOP_WORDS

TYPED = "typed"
REJECTED = "rejected"


def ingest_to(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw records once and save the typed rows and the quarantine side
    by side in one pass.

    Both go into one table partitioned by ``status`` (``typed`` or
    ``rejected``); typed rows keep no line text and rejected rows no fields.
    Returns the readers of the two outputs.
    """
    spark = lines.sparkSession
    parsed = ingest.parse_lines(lines)
    ok = F.col("reason").isNull()
    both = parsed.select(
        "shard",
        "rec_key",
        F.when(ok, F.col("w1")).alias("w1"),
        F.when(ok, F.col("w2")).alias("w2"),
        F.when(ok, F.col("year")).alias("year"),
        F.when(ok, F.col("occ")).alias("occ"),
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit(TYPED)).otherwise(F.lit(REJECTED)).alias("status"),
    )
    path = f"{out_dir.rstrip('/')}/ingested"
    if not stages.stage_is_complete(spark, path):
        stages.write_stage(both, path, "parquet", ("status",), regroup=False)
    saved = spark.read.parquet(path)
    typed = saved.where(F.col("status") == TYPED).select(
        "shard", "rec_key", "w1", "w2", "year", "occ"
    )
    rejected = saved.where(F.col("status") == REJECTED).select("shard", "rec_key", "line", "reason")
    return typed, rejected


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed records (shard, rec_key, w1, w2, year,
    occ), written beside the quarantine."""
    typed, _ = ingest_to(hebrew_lines(spark, data_dir), run_dir(spark, "ingest"))
    return typed


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records with the first reason each fails, written beside the
    typed rows."""
    _, rejected = ingest_to(hebrew_lines(spark, data_dir), run_dir(spark, "ingest"))
    return rejected


def ingest_quality_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: lines, and how many were malformed by reason, dropped by
    the alphabet or the stop list, or kept."""
    parsed = ingest.parse_lines(hebrew_lines(spark, data_dir).select("shard", "line"))
    flagged = stop_word_flag(parsed, hebrew_stop_words(spark, data_dir))
    alphabet_ok = F.coalesce(is_word("w1", HEBREW) & is_word("w2", HEBREW), F.lit(False))
    outcome = ingest.outcome(flagged, alphabet_ok, F.col("stop_hit"))
    return quality.outcomes_by_shard(flagged.select("shard", outcome.alias("outcome")))


def _well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.well_formed(hebrew_lines(spark, data_dir).select("line"), "quarantine", keep=())


def rejected_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of well-formed lines failing the Hebrew-letter test, with the
    lines and occurrences they remove."""
    return quality.rejected_words(_well_formed(spark, data_dir), HEBREW)


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Hebrew stop word: the well-formed, letter-only lines and the
    occurrences it removes."""
    return quality.stop_word_hits(
        _well_formed(spark, data_dir), hebrew_stop_words(spark, data_dir), HEBREW
    )


def effective_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-list entries that can ever remove a pair: Hebrew entries of
    2+ Hebrew letters, Latin-script entries of 2+ letters."""
    stops = corpus.read_table(spark, data_dir, "stop_words", STOP_WORDS)
    return quality.effective_stop_words(stops, {"he": "hebrew", "lat": "letters"})


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered more than once: copies, shards and arrival span."""
    return quality.duplicate_lines(hebrew_lines(spark, data_dir))


def shard_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, whether its record numbers run from 0 without gaps or
    repeats."""
    return quality.shard_completeness(hebrew_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving more than a day after their shard began arriving."""
    return quality.late_arrivals(hebrew_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

_PARSED = "WITH" + hebrew_lines_sql()
_HE = r"[\x{05D0}-\x{05EA}]{2,}"
_HE_STOP = "(SELECT word FROM stop_words WHERE lang = 'he')"

INGEST_LINES_SQL = _PARSED + """
SELECT shard, rec_key, w1, w2, year, occ FROM parsed_reason WHERE reason IS NULL"""

INGEST_REJECTS_SQL = _PARSED + """
SELECT shard, rec_key, line, reason FROM parsed_reason WHERE reason IS NOT NULL"""

INGEST_QUALITY_BY_SHARD_SQL = _PARSED + f""",
o AS (
  SELECT shard, coalesce(reason,
    CASE WHEN NOT coalesce(regexp_full_match(w1, '{_HE}') AND regexp_full_match(w2, '{_HE}'), false)
         THEN 'pattern' END,
    CASE WHEN w1 IN {_HE_STOP} OR w2 IN {_HE_STOP} THEN 'stop_word' END,
    'kept') AS outcome
  FROM parsed_reason
)
SELECT shard, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'too_few_fields') AS too_few_fields,
  count(*) FILTER (WHERE outcome = 'bad_year') AS bad_year,
  count(*) FILTER (WHERE outcome = 'bad_count') AS bad_count,
  count(*) FILTER (WHERE outcome = 'non_positive_count') AS non_positive_count,
  count(*) FILTER (WHERE outcome = 'pattern') AS pattern,
  count(*) FILTER (WHERE outcome = 'stop_word') AS stop_word,
  count(*) FILTER (WHERE outcome = 'kept') AS kept
FROM o GROUP BY shard"""

REJECTED_WORDS_SQL = _PARSED + f""",
hits AS (
  SELECT DISTINCT rec_key, shard, unnest(list_distinct([w1, w2])) AS word, occ
  FROM parsed_reason WHERE reason IS NULL
)
SELECT word, count(*) AS lines, sum(occ)::BIGINT AS occ FROM hits
WHERE NOT regexp_full_match(word, '{_HE}') GROUP BY word"""

STOP_WORD_HITS_SQL = _PARSED + f""",
hits AS (
  SELECT DISTINCT rec_key, shard, unnest(list_distinct([w1, w2])) AS word, occ
  FROM parsed_reason
  WHERE reason IS NULL AND regexp_full_match(w1, '{_HE}') AND regexp_full_match(w2, '{_HE}')
)
SELECT word, count(*) AS lines, sum(occ)::BIGINT AS occ FROM hits
WHERE word IN {_HE_STOP} GROUP BY word"""

EFFECTIVE_STOP_WORDS_SQL = f"""
SELECT DISTINCT lang, word FROM stop_words
WHERE (lang = 'he' AND regexp_full_match(word, '{_HE}'))
   OR (lang = 'lat' AND regexp_full_match(word, '\\p{{L}}{{2,}}'))"""

DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT shard) AS shards,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM gram_lines GROUP BY line HAVING count(*) >= 2"""

SHARD_COMPLETENESS_SQL = """
SELECT shard, records, distinct_keys, max_key, max_key + 1 - distinct_keys AS missing,
       records - distinct_keys AS repeated,
       (max_key + 1 - distinct_keys = 0 AND records - distinct_keys = 0) AS complete,
       first_loaded_at, last_loaded_at
FROM (
  SELECT shard, count(*) AS records, count(DISTINCT rec_key) AS distinct_keys, max(rec_key) AS max_key,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM gram_lines GROUP BY shard
)"""

LATE_ARRIVALS_SQL = """
WITH starts AS (SELECT shard, min(loaded_at) AS shard_start FROM gram_lines GROUP BY shard)
SELECT g.shard, g.rec_key, g.loaded_at, s.shard_start,
       (epoch_us(g.loaded_at) - epoch_us(s.shard_start)) // 1000000 AS delay_seconds
FROM gram_lines g JOIN starts s USING (shard)
WHERE g.loaded_at > s.shard_start + INTERVAL 24 HOUR"""
