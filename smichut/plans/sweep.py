"""Selection runs for every stored threshold set.

Each ``score_settings`` row names an alphabet (which corpus to use), a period
length and the selection parameters. Scores depend only on the corpus and the
period length, so they are computed and saved once per distinct pair of those
and reused by every setting that shares them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.operators.cleaning import with_period
from smichut.operators.scoring import with_relative_npmi
from smichut.operators.selection import floor_sweep, top_k
from smichut.operators.sizing import saved, small_side
from smichut.plans.hebrew import hebrew_pairs, hebrew_scores
from smichut.plans.latin import latin_pairs
from smichut.plans.job import score_table
from smichut.plans.sql_text import (
    HEBREW_WORD_RE,
    LETTER_WORD_RE,
    hebrew_clean_sql,
    hebrew_lines_sql,
    scores_sql,
)
from smichut.sources import corpus
from smichut.sources.schemas import SCORE_SETTINGS

CORPORA = {"hebrew": hebrew_pairs, "letters": latin_pairs}


def run_sweep(spark: SparkSession, data_dir: str, settings: DataFrame) -> DataFrame:
    """``setting_id, period, rank, w1, w2, c, npmi`` for every setting.

    Each corpus is cleaned once and each of its period lengths scored once. The
    settings are joined to those scores, so any number of them is one plan.
    """
    kinds = settings.select("alphabet", "period_years").distinct().collect()
    unknown = {kind.alphabet for kind in kinds} - set(CORPORA)
    if unknown:
        raise ValueError(f"unknown alphabets {sorted(map(str, unknown))} in the settings")
    yearly = {name: saved(CORPORA[name](spark, data_dir, 1, "year")) for name in sorted({k.alphabet for k in kinds})}
    results = []
    for alphabet, years in sorted((kind.alphabet, int(kind.period_years)) for kind in kinds):
        pairs = with_period(yearly[alphabet], years, "year", "period")
        scores = score_table(pairs.select("period", "w1", "w2", "occ"), ["period"])
        shares = saved(with_relative_npmi(scores, ["period"]))
        own = small_side(settings.where((F.col("alphabet") == alphabet) & (F.col("period_years") == years)))
        passes = (F.col("c") >= F.col("min_count")) & (
            (F.col("npmi") >= F.col("min_npmi")) | (F.col("rel_npmi") >= F.col("rel_min_npmi"))
        )
        most = own.agg(F.max("top_k")).first()[0] or 0
        chosen = top_k(shares.join(own, passes), most, ("setting_id", "period"))
        results.append(
            chosen.where(F.col("rank") <= F.col("top_k")).select(
                "setting_id", "period", "rank", "w1", "w2", "c", "npmi"
            )
        )
    if not results:
        schema = "setting_id bigint, period int, rank int, w1 string, w2 string, c bigint, npmi double"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, results)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``score_settings`` row run on its corpus and period length."""
    settings = corpus.read_table(spark, data_dir, "score_settings", SCORE_SETTINGS)
    return run_sweep(spark, data_dir, settings)


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each decade's Hebrew selection (npmi >= 0.8 or a share >= 0.5, ten per
    decade) changes as the least pair count rises from 1 to 50."""
    scores = saved(with_relative_npmi(hebrew_scores(spark, data_dir)))
    return floor_sweep(scores, 0.8, 0.5, 10, 50)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

THRESHOLD_SWEEP_SQL = "WITH" + hebrew_lines_sql() + f""",
lengths AS (SELECT DISTINCT alphabet, period_years FROM score_settings),
raw AS (
  SELECT 'hebrew' AS alphabet, year, w1, w2, occ FROM parsed_reason
  WHERE reason IS NULL
    AND regexp_full_match(w1, '{HEBREW_WORD_RE}') AND regexp_full_match(w2, '{HEBREW_WORD_RE}')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'he' AND s.word = w1)
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'he' AND s.word = w2)
  UNION ALL
  SELECT 'letters', year, w1, w2, occ FROM bigram_years
  WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND year IS NOT NULL AND occ IS NOT NULL AND occ > 0
    AND regexp_full_match(w1, '{LETTER_WORD_RE}') AND regexp_full_match(w2, '{LETTER_WORD_RE}')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'lat' AND s.word = w1)
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'lat' AND s.word = w2)
),
clean AS (
  SELECT alphabet, period_years, (year - year % period_years)::INTEGER AS period, w1, w2, occ
  FROM raw JOIN lengths USING (alphabet)
),
pairs AS (SELECT alphabet, period_years, period, w1, w2, sum(occ)::BIGINT AS c FROM clean GROUP BY ALL),
m1 AS (SELECT alphabet, period_years, period, w1, sum(c)::BIGINT AS c1 FROM pairs GROUP BY ALL),
m2 AS (SELECT alphabet, period_years, period, w2, sum(c)::BIGINT AS c2 FROM pairs GROUP BY ALL),
tot AS (SELECT alphabet, period_years, period, sum(c)::BIGINT AS n FROM pairs GROUP BY ALL),
scores AS (
  SELECT *, CASE WHEN c < n THEN round((ln(c) + ln(n) - ln(c1) - ln(c2)) / -ln(c / n), 9) + 0.0 END AS npmi
  FROM pairs JOIN m1 USING (alphabet, period_years, period, w1)
             JOIN m2 USING (alphabet, period_years, period, w2)
             JOIN tot USING (alphabet, period_years, period)
),
sums AS (
  SELECT alphabet, period_years, period, sum(npmi::DECIMAL(38, 9))::DOUBLE AS npmi_sum
  FROM scores GROUP BY ALL
),
shares AS (
  SELECT scores.*, CASE WHEN npmi_sum <> 0 THEN npmi / npmi_sum END AS rel_npmi
  FROM scores JOIN sums USING (alphabet, period_years, period)
),
chosen AS (
  SELECT s.setting_id, period, w1, w2, c, npmi, top_k,
         row_number() OVER (PARTITION BY s.setting_id, period ORDER BY npmi DESC, w1, w2)::INTEGER AS rank
  FROM shares JOIN score_settings s USING (alphabet, period_years)
  WHERE c >= s.min_count AND (npmi >= s.min_npmi OR rel_npmi >= s.rel_min_npmi)
)
SELECT setting_id, period, rank, w1, w2, c, npmi FROM chosen WHERE rank <= top_k"""


MIN_COUNT_SWEEP_SQL = "WITH" + hebrew_clean_sql(10) + scores_sql() + """,
every AS (SELECT period, m FROM (SELECT DISTINCT period FROM scores), range(1, 51) r(m)),
passing AS (
  SELECT m, period, w1, w2, npmi, row_number() OVER (PARTITION BY m, period ORDER BY npmi DESC, w1, w2) AS rank
  FROM shares JOIN every USING (period) WHERE c >= m AND (npmi >= 0.8 OR rel_npmi >= 0.5)
),
chosen AS (SELECT * FROM passing WHERE rank <= 10),
changes AS (
  SELECT coalesce(a.m, b.m + 1) AS m, coalesce(a.period, b.period) AS period,
         count(*) FILTER (WHERE b.m IS NULL) AS entered, count(*) FILTER (WHERE a.m IS NULL) AS dropped
  FROM chosen a FULL JOIN chosen b ON a.m = b.m + 1 AND a.period = b.period AND a.w1 = b.w1 AND a.w2 = b.w2
  GROUP BY 1, 2
)
SELECT m AS min_count, period AS decade, count(p.rank) AS qualifying, count(p.rank) FILTER (WHERE p.rank <= 10) AS selected,
       coalesce(any_value(entered), 0) AS entered, coalesce(any_value(dropped), 0) AS dropped,
       min(npmi) FILTER (WHERE p.rank <= 10) AS lowest_npmi
FROM every LEFT JOIN passing p USING (m, period) LEFT JOIN changes USING (m, period)
GROUP BY m, period"""
