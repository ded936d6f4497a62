"""Association scores of a 2x2 contingency table.

``c`` is the pair count, ``c1`` the count of the first word in first position,
``c2`` the count of the second word in second position and ``n`` the number of
pair occurrences in the period.

PMI follows Church and Hanks (1990); NPMI follows Bouma (2009) and lies in
[-1, 1]: 0 under independence, 1 when the words only occur together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DIGITS = 9


def pmi(c: Column, c1: Column, c2: Column, n: Column) -> Column:
    """``ln c + ln n - ln c1 - ln c2``; logs are added, never the counts
    multiplied, so ``c * n`` cannot overflow."""
    return F.ln(c) + F.ln(n) - F.ln(c1) - F.ln(c2)


def probability(c: Column, n: Column) -> Column:
    """The pair's relative frequency ``c / n`` in its period."""
    return c.cast("double") / n.cast("double")


def npmi(c: Column, c1: Column, c2: Column, n: Column) -> Column:
    """``pmi / -ln(c / n)`` rounded to nine places.

    NULL when ``c = n`` (the only pair of its period), where the formula is 0/0;
    NULL never passes a threshold, while NaN would compare as the largest double.
    Rounding removes floating-point noise so that equal scores tie exactly and
    period sums are independent of the order of addition.
    """
    return F.when(
        c < n,
        F.round(pmi(c, c1, c2, n) / -F.ln(probability(c, n)), SCORE_DIGITS),
    )


def relative_share(score: Column, score_sum: Column) -> Column:
    """A pair's share of its period's summed score; NULL when the sum is 0."""
    return F.try_divide(score, score_sum)


def report_line(period: Column, score: Column, w1: Column, w2: Column) -> Column:
    """``period<TAB>score w1 w2``.

    Spark renders a double as the shortest decimal that reads back as the same
    value, with one digit after the point at least and E notation below 1e-3
    (``1.0``, ``0.756470797``, ``5.0E-4``).
    """
    return F.concat(
        period.cast("string"), F.lit("\t"), score.cast("string"), F.lit(" "), w1, F.lit(" "), w2
    )
