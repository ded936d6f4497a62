"""Queries over scanned book pages: OCR text dated by its volume's
publication year.

Each query function takes ``(spark, data_dir)``; ``data_dir`` holds the
``page_texts``, ``volumes`` and ``stop_words`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.functions.words import is_word, tokens
from smichut.operators.cleaning import clean_pairs, drop_stop_words, with_period
from smichut.operators.counting import contingency_from_pairs
from smichut.operators.dating import likely_decades
from smichut.operators.scoring import score_pairs, with_relative_npmi
from smichut.operators.selection import qualifies
from smichut.operators.sizing import saved
from smichut.operators.spelling import spelling_variants
from smichut.plans.job import extract_collocations, score_table
from smichut.plans.sql_text import LETTER_WORD_RE, scores_sql, selection_sql
from smichut.plans.workspace import run_dir
from smichut.sources import corpus, pages, stages
from smichut.sources.schemas import PAGE_TEXTS, STOP_WORDS, VOLUMES
from smichut.sources.text import pairs_within

LETTERS = "letters"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        corpus.read_table(spark, data_dir, "page_texts", PAGE_TEXTS),
        corpus.read_table(spark, data_dir, "volumes", VOLUMES),
    )


def page_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated adjacent word pairs of the page texts: page_id, pos, w1, w2,
    year, occ, lang. Pages that cannot be dated are written to a quarantine
    table (``rejects`` of the run folder) and left out."""
    texts, volumes = _inputs(spark, data_dir)
    out = run_dir(spark, "page-bigrams")
    stages.write_stage(pages.page_year_rejects(texts, volumes), f"{out}/rejects", "parquet", ())
    return pages.page_bigrams(texts, volumes)


def page_year_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of pages without a volume or a publication year."""
    return pages.page_year_rejects(*_inputs(spark, data_dir))


def _all_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    # Page text mixes scripts, so every stop list applies.
    return corpus.read_table(spark, data_dir, "stop_words", STOP_WORDS).select("word").distinct()


def page_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's ten strongest page collocations with c >= 3 and npmi
    >= 0.9 or a share >= 0.0001."""
    pairs = clean_pairs(page_bigrams(spark, data_dir), LETTERS, _all_stop_words(spark, data_dir))
    return extract_collocations(pairs, 0.9, 0.0001, k=10, min_count=3)


def page_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected page collocation in use: each occurrence with its book,
    page and up to five tokens on either side."""
    texts, volumes = _inputs(spark, data_dir)
    found = pages.concordance(pages.page_bigrams(texts, volumes), page_collocations(spark, data_dir), texts)
    return found.join(volumes.select("volume_id", "title"), "volume_id").select(
        "page_id", "pos", "decade", "rank", "w1", "w2", "volume_id", "title", "page_no", "left_context", "right_context"
    )


def page_collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`page_collocations`, with every language its own corpus:
    counts, totals, sums and ranks per (lang, decade)."""
    pairs = clean_pairs(
        page_bigrams(spark, data_dir), LETTERS, _all_stop_words(spark, data_dir), keys=("lang",)
    )
    return extract_collocations(pairs, 0.9, 0.0001, k=10, min_count=3, keys=("lang", "decade"))


def language_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared loan phrases: pairs that qualify (c >= 3 and npmi >= 0.9 or a share
    >= 0.0001) in two or more languages, a row for each of them."""
    keys = ("lang", "decade")
    pairs = clean_pairs(page_bigrams(spark, data_dir), LETTERS, _all_stop_words(spark, data_dir), keys=("lang",))
    scores = with_relative_npmi(saved(score_table(pairs, keys)), keys)
    by_language = scores.where(qualifies(0.9, 0.0001, 3)).groupBy("w1", "w2", "lang").agg(
        F.count(F.lit(1)).alias("decades"), F.min("decade").alias("first_decade"), F.max("npmi").alias("max_npmi")
    )
    # A pair has one row for each of the few languages.
    row = F.struct("lang", "decades", "first_decade", "max_npmi")
    shared = by_language.groupBy("w1", "w2").agg(F.collect_list(row).alias("rows")).where(F.size("rows") > 1)
    return shared.select("w1", "w2", F.size("rows").cast("bigint").alias("languages"), F.inline("rows")).select(
        "w1", "w2", "lang", "languages", "decades", "first_decade", "max_npmi"
    )


def gapped_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations whose words stand up to five places apart on a page (c >= 3,
    npmi >= 0.5), with the mean and spread of their distance."""
    texts, volumes = _inputs(spark, data_dir)
    dated = pages.dated_pages(texts, volumes).where(F.col("reason").isNull())
    # Each token is tested once, not in all its pairs.
    words = F.transform(tokens("text"), lambda token: F.when(is_word(token, LETTERS), token))
    near = pairs_within(dated, 5, keep=("year",), token_col=words)
    cleaned = with_period(drop_stop_words(near, _all_stop_words(spark, data_dir)))
    d = F.col("distance").cast("bigint")
    pairs = saved(
        cleaned.groupBy("decade", "w1", "w2").agg(F.count(F.lit(1)).alias("c"), F.sum(d).alias("sum"), F.sum(d * d).alias("squares"))
    )
    scores = score_pairs(contingency_from_pairs(pairs.drop("sum", "squares"), min_count=3))
    chosen = scores.where(F.col("npmi") >= 0.5).select("decade", "w1", "w2", "npmi")
    c, total = F.col("c"), F.col("sum")
    return pairs.where(c >= 3).join(chosen, ["decade", "w1", "w2"]).select(
        "decade", "w1", "w2", "c", "npmi",
        F.round(total / c, 6).alias("mean_distance"),
        F.round(F.sqrt(c * F.col("squares") - total * total) / c, 6).alias("distance_sd"),
    )


def page_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misread words of the pages: words of four or more letters that are one
    letter away from a word of their language ten times as frequent."""
    texts, volumes = _inputs(spark, data_dir)
    placed = pages.dated_pages(texts, volumes).where("reason is null or reason <> 'no_volume'")
    words = placed.select("lang", F.explode(tokens("text")).alias("word")).where(is_word("word", r"\A\p{L}{4,}\z"))
    return spelling_variants(saved(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))))


def volume_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decade that each book's words point to, so that books without a
    reliable year can be dated (years outside 1450 to 2024 are unreliable)."""
    texts, volumes = _inputs(spark, data_dir)
    placed = pages.dated_pages(texts, volumes).where("reason is null or reason <> 'no_volume'")
    decade = F.when(F.col("year").between(1450, 2024), F.col("year") - F.col("year") % 10).cast("int")
    words = placed.select("volume_id", "lang", decade.alias("decade"), F.explode(tokens("text")).alias("word"))
    counted = words.where(is_word("word", LETTERS)).groupBy("volume_id", "lang", "decade", "word")
    return likely_decades(saved(counted.agg(F.count(F.lit(1)).alias("n"))))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what each query above returns

_PAGE_PAIRS = r"""
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM page_texts),
dated AS (
  SELECT p.page_id, v.pub_year AS year, v.lang, regexp_extract_all(lower(p.text), '\S+') AS t
  FROM pages p JOIN volumes v USING (volume_id)
  WHERE v.pub_year IS NOT NULL
),
page_pairs AS (
  SELECT page_id, i::INTEGER AS pos, t[i] AS w1, t[i + 1] AS w2, year, 1::BIGINT AS occ, lang
  FROM dated, range(1, len(t)) r(i)
  WHERE len(t) >= 2
)"""

PAGE_BIGRAMS_SQL = _PAGE_PAIRS + "\nSELECT * FROM page_pairs"

PAGE_YEAR_REJECTS_SQL = """
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM page_texts)
SELECT p.page_id, p.volume_id, CASE WHEN v.volume_id IS NULL THEN 'no_volume' ELSE 'no_year' END AS reason
FROM pages p LEFT JOIN volumes v USING (volume_id)
WHERE v.volume_id IS NULL OR v.pub_year IS NULL"""

_PAGE_CLEAN = _PAGE_PAIRS + f""",
clean AS (
  SELECT lang, (year - year % 10)::INTEGER AS period, w1, w2, occ FROM page_pairs
  WHERE regexp_full_match(w1, '{LETTER_WORD_RE}') AND regexp_full_match(w2, '{LETTER_WORD_RE}')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w1)
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = w2)
)"""

PAGE_COLLOCATIONS_SQL = (
    "SELECT period AS decade, rank, w1, w2, c, npmi FROM ("
    + _PAGE_CLEAN
    + scores_sql()
    + selection_sql(0.9, 0.0001, 10, 3)
    + ")"
)

PAGE_COLLOCATIONS_BY_LANGUAGE_SQL = (
    "SELECT lang, period AS decade, rank, w1, w2, c, npmi FROM ("
    + _PAGE_CLEAN
    + scores_sql("lang, period")
    + selection_sql(0.9, 0.0001, 10, 3, "lang, period")
    + ")"
)

PAGE_CONCORDANCE_SQL = (
    "WITH chosen AS (" + PAGE_COLLOCATIONS_SQL + "),\n" + _PAGE_PAIRS.replace("\nWITH ", "", 1) + """
SELECT page_id, pos, decade, rank, w1, w2, volume_id, title, page_no,
       array_to_string(t[greatest(pos - 5, 1):pos - 1], ' ') AS left_context,
       array_to_string(t[pos + 2:pos + 6], ' ') AS right_context
FROM page_pairs JOIN chosen USING (w1, w2) JOIN dated USING (page_id) JOIN pages USING (page_id)
JOIN volumes USING (volume_id)
WHERE decade = page_pairs.year - page_pairs.year % 10"""
)

LANGUAGE_PAIR_OVERLAP_SQL = _PAGE_CLEAN + scores_sql("lang, period") + """,
rows AS (
  SELECT w1, w2, lang, count(*) AS decades, min(period) AS first_decade, max(npmi) AS max_npmi
  FROM shares WHERE c >= 3 AND (npmi >= 0.9 OR rel_npmi >= 0.0001) GROUP BY w1, w2, lang
)
SELECT w1, w2, lang, count(*) OVER (PARTITION BY w1, w2) AS languages, decades, first_decade, max_npmi
FROM rows QUALIFY languages >= 2"""

GAPPED_COLLOCATIONS_SQL = _PAGE_CLEAN.replace(
    "page_pairs AS (",
    """gapped AS (
  SELECT year, lang, t[i] AS w1, t[i + d] AS w2, d AS occ
  FROM dated, range(1, len(t)) r(i), range(1, 6) s(d) WHERE i + d <= len(t)
),
page_pairs AS (""",
).replace("w1, w2, occ FROM page_pairs", "w1, w2, occ FROM gapped") + """,
pairs AS (
  SELECT period, w1, w2, count(*) AS c, avg(occ) AS mean, stddev_pop(occ) AS sd FROM clean GROUP BY period, w1, w2
),
scores AS (
  SELECT *, sum(c) OVER (PARTITION BY period, w1) AS c1, sum(c) OVER (PARTITION BY period, w2) AS c2,
         sum(c) OVER (PARTITION BY period) AS n
  FROM pairs
)
SELECT period AS decade, w1, w2, c, round((ln(c) + ln(n) - ln(c1) - ln(c2)) / -ln(c / n), 9) + 0.0 AS npmi,
       round(mean, 6) AS mean_distance, round(sd, 6) AS distance_sd
FROM scores WHERE c >= 3 AND c < n AND npmi >= 0.5"""

PAGE_SPELLING_VARIANTS_SQL = r"""
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM page_texts),
tokens AS (
  SELECT lang, unnest(regexp_extract_all(lower(text), '\S+')) AS word FROM pages JOIN volumes USING (volume_id)
),
words AS (SELECT lang, word, count(*) AS n FROM tokens WHERE regexp_full_match(word, '\p{L}{4,}') GROUP BY lang, word),
pairs AS (
  SELECT a.lang, a.word, a.n, b.word AS other, b.n AS other_n
  FROM words a JOIN words b ON a.lang = b.lang AND b.n >= 10 * a.n AND abs(length(a.word) - length(b.word)) <= 1
  WHERE CASE WHEN length(a.word) = length(b.word)
             THEN len(list_filter(range(1, length(a.word) + 1), lambda i: a.word[i] <> b.word[i])) = 1
             WHEN length(a.word) < length(b.word)
             THEN len(list_filter(range(1, length(b.word) + 1), lambda i: b.word[:i - 1] || b.word[i + 1:] = a.word)) > 0
             ELSE len(list_filter(range(1, length(a.word) + 1), lambda i: a.word[:i - 1] || a.word[i + 1:] = b.word)) > 0 END
)
SELECT lang, word, n AS occurrences, first(other ORDER BY other_n DESC, other) AS correction,
       max(other_n) AS correction_occurrences, count(*) AS candidates
FROM pairs GROUP BY lang, word, n"""

VOLUME_DATING_SQL = r"""
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM page_texts),
tokens AS (
  SELECT volume_id, lang, CASE WHEN pub_year BETWEEN 1450 AND 2024 THEN pub_year - pub_year % 10 END AS decade,
         unnest(regexp_extract_all(lower(text), '\S+')) AS word
  FROM pages JOIN volumes USING (volume_id)
),
words AS (
  SELECT volume_id, lang, decade, word, count(*) AS n FROM tokens WHERE regexp_full_match(word, '\p{L}{2,}') GROUP BY ALL
),
books AS (SELECT DISTINCT volume_id, lang, decade FROM words),
others AS (
  SELECT b.volume_id, w.decade, w.word, sum(w.n) AS f
  FROM books b JOIN words w ON w.lang = b.lang AND w.volume_id <> b.volume_id AND w.decade IS NOT NULL
  GROUP BY ALL
),
sizes AS (SELECT volume_id, decade, sum(f) AS size FROM others GROUP BY ALL),
vocabularies AS (SELECT volume_id, count(DISTINCT word) AS v FROM others GROUP BY ALL),
comparable AS (SELECT volume_id, word, n FROM words SEMI JOIN others USING (volume_id, word)),
scores AS (
  SELECT volume_id, s.decade, sum(n) AS words, round(sum(n * ln((coalesce(f, 0) + 1) / (size + v))), 6) AS score
  FROM comparable c JOIN sizes s USING (volume_id) JOIN vocabularies USING (volume_id)
  LEFT JOIN others o USING (volume_id, decade, word) GROUP BY ALL
),
ranked AS (SELECT volume_id, list(struct_pack(score, decade, words) ORDER BY score DESC, decade) AS r FROM scores GROUP BY ALL)
SELECT volume_id, b.decade::INTEGER AS known_decade, r[1].decade::INTEGER AS decade, r[1].words::BIGINT AS words,
       r[1].score - r[2].score AS lead
FROM ranked JOIN books b USING (volume_id)"""
