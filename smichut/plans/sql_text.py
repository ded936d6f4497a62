"""Building blocks of the SQL that states, independently of the
Spark plans, what each query returns.

The SQL is written for DuckDB over views named after the tables
(``gram_lines``, ``stop_words``, ``bigram_years``, ...). Tests run it beside
the Spark query and compare the rows. Differences from Spark are handled in
the text: sums are cast to BIGINT, ``+ 0.0`` turns a rounded ``-0.0`` into
``0.0``, and divisions by zero are guarded.
"""

from __future__ import annotations


def hebrew_lines_sql() -> str:
    """CTE ``parsed``: every raw line with its typed fields and reason."""
    return r"""
parsed_fields AS (
  SELECT shard, rec_key, line, loaded_at,
         CASE WHEN regexp_replace(line, '\s+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '\s+$', ''), '\s+') END AS f
  FROM gram_lines
),
parsed AS (
  SELECT shard, rec_key, line, loaded_at, f[1] AS w1, f[2] AS w2,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS occ,
         len(f) AS nf
  FROM parsed_fields
),
parsed_reason AS (
  SELECT *,
         CASE WHEN nf < 4 THEN 'too_few_fields'
              WHEN year IS NULL THEN 'bad_year'
              WHEN occ IS NULL THEN 'bad_count'
              WHEN occ <= 0 THEN 'non_positive_count' END AS reason
  FROM parsed
)"""


HEBREW_WORD_RE = r"[\x{05D0}-\x{05EA}]{2,}"
LETTER_WORD_RE = r"\p{L}{2,}"


def hebrew_clean_sql(period_years: int = 10) -> str:
    """CTEs ending in ``clean(period, w1, w2, occ)`` for the raw Hebrew lines."""
    return hebrew_lines_sql() + f""",
clean AS (
  SELECT (year - year % {period_years})::INTEGER AS period, w1, w2, occ
  FROM parsed_reason
  WHERE reason IS NULL
    AND regexp_full_match(w1, '{HEBREW_WORD_RE}') AND regexp_full_match(w2, '{HEBREW_WORD_RE}')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'he' AND s.word = w1)
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'he' AND s.word = w2)
)"""


def latin_clean_sql(period_years: int | None = 10) -> str:
    """CTE ``clean(period, w1, w2, occ)`` for the typed Latin-script rows;
    ``period_years=None`` puts every row in period 0."""
    period = "0" if period_years is None else f"(year - year % {period_years})::INTEGER"
    return f"""
clean AS (
  SELECT {period} AS period, w1, w2, occ
  FROM bigram_years
  WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND year IS NOT NULL AND occ IS NOT NULL AND occ > 0
    AND regexp_full_match(w1, '{LETTER_WORD_RE}') AND regexp_full_match(w2, '{LETTER_WORD_RE}')
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'lat' AND s.word = w1)
    AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'lat' AND s.word = w2)
)"""


def scores_sql(keys: str = "period") -> str:
    """CTEs ``counts`` and ``scores`` over ``clean`` grouped by ``keys``."""
    return f""",
pairs AS (SELECT {keys}, w1, w2, sum(occ)::BIGINT AS c FROM clean GROUP BY {keys}, w1, w2),
m1 AS (SELECT {keys}, w1, sum(c)::BIGINT AS c1 FROM pairs GROUP BY {keys}, w1),
m2 AS (SELECT {keys}, w2, sum(c)::BIGINT AS c2 FROM pairs GROUP BY {keys}, w2),
tot AS (SELECT {keys}, sum(c)::BIGINT AS n FROM pairs GROUP BY {keys}),
counts AS (
  SELECT {keys}, w1, w2, c, c1, c2, n
  FROM pairs JOIN m1 USING ({keys}, w1) JOIN m2 USING ({keys}, w2) JOIN tot USING ({keys})
),
scores AS (
  SELECT *, ln(c) + ln(n) - ln(c1) - ln(c2) AS pmi, c / n AS p,
         CASE WHEN c < n THEN round((ln(c) + ln(n) - ln(c1) - ln(c2)) / -ln(c / n), 9) + 0.0 END AS npmi
  FROM counts
),
sums AS (SELECT {keys}, sum(npmi::DECIMAL(38, 9))::DOUBLE AS npmi_sum FROM scores GROUP BY {keys}),
shares AS (
  SELECT scores.*, npmi_sum, CASE WHEN npmi_sum <> 0 THEN npmi / npmi_sum END AS rel_npmi
  FROM scores JOIN sums USING ({keys})
)"""


def selection_sql(
    min_npmi: float, rel_min_npmi: float, k: int, min_count: int = 1, keys: str = "period"
) -> str:
    """The final SELECT of a collocation query: ``keys, rank, w1, w2, c, npmi``."""
    return f"""
SELECT {keys}, rank, w1, w2, c, npmi FROM (
  SELECT {keys}, w1, w2, c, npmi,
         row_number() OVER (PARTITION BY {keys} ORDER BY npmi DESC, w1, w2)::INTEGER AS rank
  FROM shares
  WHERE c >= {min_count} AND (npmi >= {min_npmi} OR rel_npmi >= {rel_min_npmi})
) WHERE rank <= {k}"""


def rename_period(sql: str, name: str) -> str:
    """Wrap a query so its ``period`` column is called ``name``."""
    return f"SELECT * RENAME (period AS {name}) FROM ({sql})"
