"""Dating volumes by their words, on small made-up counts."""

from __future__ import annotations

from math import log

import pytest

from smichut.operators.dating import likely_decades

SCHEMA = "volume_id bigint, lang string, decade int, word string, n bigint"
ROWS = [
    (1, "en", 1900, "tram", 3), (1, "en", 1900, "only", 1), (2, "en", 1900, "tram", 1),
    (3, "en", 1990, "modem", 2), (3, "en", 1990, "tram", 1), (4, "en", None, "tram", 2), (4, "en", None, "new", 5),
    (5, "de", 1950, "tram", 9), (6, "en", None, "unheard", 1),
]


def test_volumes_get_the_decade_of_their_words(spark):
    found = {r.volume_id: r for r in likely_decades(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    # A language's only dated volume and unknown words cannot be compared.
    assert found.keys() == {1, 2, 3, 4}
    assert (found[4].known_decade, found[4].decade, found[4].words) == (None, 1900, 2)
    # Vocabulary: tram, only, modem.
    expected = 2 * log((4 + 1) / (5 + 3)) - 2 * log((1 + 1) / (3 + 3))
    assert found[4].lead == pytest.approx(expected, abs=2e-6)
    # Without volume 3 itself no other decade is left to compare with.
    assert (found[3].decade, found[3].words, found[3].lead) == (1900, 1, None)


def test_own_year_has_no_influence(spark):
    moved = [(v, lang, 1990 if v == 1 else d, w, n) for v, lang, d, w, n in ROWS]
    before, after = (
        {r.volume_id: (r.decade, r.words, r.lead) for r in likely_decades(spark.createDataFrame(rows, SCHEMA)).collect()}[1]
        for rows in (ROWS, moved)
    )
    assert before == after
