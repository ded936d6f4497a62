"""Queries that compare words by the words that follow them.

Each query function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.operators import partners, vectors
from smichut.plans.hebrew import hebrew_pairs
from smichut.plans.job import score_table
from smichut.plans.latin import latin_pairs
from smichut.plans.sql_text import hebrew_clean_sql, latin_clean_sql, scores_sql


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thesaurus of the Latin-script corpus: for every word with five or more
    partners (c >= 2, npmi > 0, all years together) the ten most similar words."""
    pairs = latin_pairs(spark, data_dir).withColumn("decade", F.lit(0))
    return partners.similar_words(partners.partner_weights(score_table(pairs)))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the Latin-script words, as first and as second word of a pair,
    whose inner products come close to the pairs' npmi (c >= 2, npmi > 0)."""
    pairs = latin_pairs(spark, data_dir).withColumn("decade", F.lit(0))
    return vectors.word_vectors(partners.partner_weights(score_table(pairs)))


def changed_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the partners of each Hebrew word (c >= 2, npmi > 0) changed from
    one century to the next, for words with five or more in both."""
    pairs = hebrew_pairs(spark, data_dir, period_years=100, period_col="century")
    weights = partners.partner_weights(score_table(pairs, ("century",)), keys=("century",))
    return partners.changed_partners(weights, "century", 100)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

_PARTNERS = """,
partners AS (SELECT period, w1 AS word, w2 AS partner, npmi AS weight FROM scores WHERE c >= 2 AND npmi > 0),
words AS (
  SELECT period, word, count(*) AS n, sum(weight * weight) AS squares FROM partners
  GROUP BY period, word HAVING count(*) >= 5
)"""

SIMILAR_WORDS_SQL = "WITH" + latin_clean_sql(None) + scores_sql() + _PARTNERS + """,
used AS (SELECT word, partner, weight, squares FROM partners JOIN words USING (period, word)),
alike AS (
  SELECT a.word, b.word AS similar_word, count(*) AS shared,
         round(sum(a.weight * b.weight) / sqrt(any_value(a.squares) * any_value(b.squares)), 9) AS similarity
  FROM used a JOIN used b ON a.partner = b.partner AND a.word <> b.word
  GROUP BY a.word, b.word
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, similar_word)::INTEGER AS rank,
       similar_word, shared, similarity
FROM alike QUALIFY rank <= 10"""

CHANGED_PARTNERS_SQL = "WITH" + hebrew_clean_sql(100) + scores_sql() + _PARTNERS + """,
common AS (
  SELECT a.period, a.word, count(*) AS shared, sum(a.weight * b.weight) AS product
  FROM partners a JOIN partners b ON b.period = a.period - 100 AND b.word = a.word AND b.partner = a.partner
  GROUP BY a.period, a.word
)
SELECT now.period AS century, now.word, now.n AS partners, past.n AS prev_partners,
       coalesce(shared, 0) AS shared,
       coalesce(round(product / sqrt(now.squares * past.squares), 9), 0) AS similarity
FROM words now JOIN words past ON past.period = now.period - 100 AND past.word = now.word
LEFT JOIN common ON common.period = now.period AND common.word = now.word"""
