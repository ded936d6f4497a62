"""Word patterns and tokenizing expressions.

Patterns are Java regular expressions evaluated by Spark's ``rlike``. They are
anchored with ``\\A`` and ``\\z`` because ``rlike`` searches and ``$`` would
also accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or more Hebrew letters, alef (U+05D0) to tav (U+05EA), final forms included.
# Vowel points, cantillation, geresh and gershayim fall outside the range.
HEBREW_WORD = r"\A[\x{05D0}-\x{05EA}]{2,}\z"

# Two or more Unicode letters (general category L). Digits, punctuation, spaces
# and combining marks fail.
LETTER_WORD = r"\A\p{L}{2,}\z"

# The most frequent function words of English, French, Spanish and German.
FUNCTION_WORDS = (
    "the of and to in is that for it was de la que el en los se del las por "
    "le et les des un du une pour der die und den von zu das sich mit auf"
).split()

ALPHABETS = {"hebrew": HEBREW_WORD, "letters": LETTER_WORD}


def alphabet_pattern(alphabet: str) -> str:
    """Return the word pattern of a named alphabet, or the argument itself when
    it is already a pattern."""
    return ALPHABETS.get(alphabet, alphabet)


def is_word(col: Column | str, alphabet: str) -> Column:
    """True when the whole value is a word of the alphabet; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(alphabet_pattern(alphabet))


def whitespace_fields(col: Column | str) -> Column:
    """Split a raw line on runs of white space.

    A leading white-space run yields an empty first field; trailing white
    space yields none, and a blank line has no fields at all.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"\s+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )


def tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters of the lower-cased text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(r"\S+"), 0)
