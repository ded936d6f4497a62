"""Column expressions shared by the operators: word patterns, integer parsing,
period bucketing, scoring formulas and report formatting."""

from smichut.functions.words import (
    ALPHABETS,
    HEBREW_WORD,
    LETTER_WORD,
    alphabet_pattern,
    is_word,
    tokens,
    whitespace_fields,
)
from smichut.functions.numbers import parse_int, parse_long
from smichut.functions.periods import period_of
from smichut.functions.scores import npmi, pmi, probability, relative_share, report_line

__all__ = [
    "ALPHABETS",
    "HEBREW_WORD",
    "LETTER_WORD",
    "alphabet_pattern",
    "is_word",
    "tokens",
    "whitespace_fields",
    "parse_int",
    "parse_long",
    "period_of",
    "npmi",
    "pmi",
    "probability",
    "relative_share",
    "report_line",
]
