"""Golden inputs with hand-checked expected values."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from smichut.operators.cleaning import clean_pairs
from smichut.operators.counting import contingency
from smichut.operators.scoring import score_pairs, with_relative_npmi
from smichut.plans.job import extract_collocations
from smichut.sources import corpus, ingest

# Made-up Hebrew 2-gram records for the test: one per ingest case.
RAW = [
    ("שלום חבר\t1995\t3\t2\t1", "keep"),
    ("שלום חבר\t1999\t2", "keep"),
    ("חבר שלום\t1990\t1\t1\t1", "keep"),
    ("שלום חבר\t2000\t4\t1\t1", "keep"),
    ("מלך זקן\t1991\t3000000000\t1\t1", "keep"),
    ("של חבר\t1995\t9\t1\t1", "stop_word"),
    ("שלום ישראל\t1995\t9\t1\t1", "stop_word"),
    ("ק חבר\t1995\t9\t1\t1", "pattern"),
    ("שלום, חבר\t1995\t9\t1\t1", "pattern"),
    ("hello חבר\t1995\t9\t1\t1", "pattern"),
    ("שָלום חבר\t1995\t9\t1\t1", "pattern"),
    ("צה״ל חבר\t1995\t9\t1\t1", "pattern"),
    ("שלום\t1995\t9\t1\t1", "pattern"),
    ("שלום חבר\t1995", "too_few_fields"),
    ("שלום חבר\tabcd\t9", "bad_year"),
    ("שלום חבר\t1995\tx", "bad_count"),
    (" שלום חבר\t1995\t9", "bad_year"),
    ("", "too_few_fields"),
    ("שלום חבר\t1995\t0", "non_positive_count"),
]


@pytest.fixture(scope="module")
def raw_lines(spark):
    folder = tempfile.mkdtemp(prefix="smichut-f1-")
    with open(os.path.join(folder, "heb-2gram-00000"), "w", encoding="utf-8") as f:
        for line, _ in RAW:
            f.write(line + "\n")
    return corpus.read_text_shards(spark, folder)


def test_raw_lines_outcomes(spark, raw_lines):
    stops = spark.createDataFrame([("של",), ("ישראל",)], "word string")
    parsed = ingest.parse_lines(raw_lines)
    from smichut.functions.words import is_word
    from smichut.operators.cleaning import stop_word_flag

    flagged = stop_word_flag(parsed, stops)
    ok = F.coalesce(is_word("w1", "hebrew") & is_word("w2", "hebrew"), F.lit(False))
    out = flagged.select("line", ingest.outcome(flagged, ok, F.col("stop_hit")).alias("o"))
    got = {r.line: r.o for r in out.collect()}
    for line, expected in RAW:
        assert got[line] == ("kept" if expected == "keep" else expected), line


def test_raw_lines_counts(spark, raw_lines):
    stops = spark.createDataFrame([("של",), ("ישראל",)], "word string")
    typed = ingest.well_formed(raw_lines, "quarantine", keep=())
    counts = contingency(clean_pairs(typed, "hebrew", stops))
    rows = {(r.decade, r.w1, r.w2): r for r in counts.collect()}
    assert rows[(1990, "שלום", "חבר")].c == 5
    assert rows[(1990, "שלום", "חבר")].n == 3_000_000_006
    assert rows[(2000, "שלום", "חבר")].n == 4


def test_fail_mode_stops_at_malformed_line(spark, raw_lines):
    with pytest.raises(Exception, match="malformed 2-gram line"):
        ingest.well_formed(raw_lines, "fail").collect()


F2 = [
    ("new", "york", 1990, 30),
    ("new", "york", 1999, 10),
    ("new", "car", 1995, 10),
    ("red", "car", 1991, 20),
    ("red", "wine", 1992, 15),
    ("old", "wine", 1996, 10),
    ("york", "new", 1993, 1),
    ("hong", "kong", 1994, 4),
]

F2_EXPECTED = [
    ("hong", "kong", 4, 4, 4, 1.0, 0.258604),
    ("york", "new", 1, 1, 1, 1.0, 0.258604),
    ("new", "york", 40, 50, 40, 0.756470797, 0.195626),
    ("old", "wine", 10, 10, 25, 0.602059991, 0.155695),
    ("red", "car", 20, 35, 30, 0.400361525, 0.103535),
    ("red", "wine", 15, 35, 25, 0.284113027, 0.073473),
    ("new", "car", 10, 50, 30, -0.176091259, -0.045538),
]

# Edge cases, each in a decade of its own.
F3 = (
    [(f"p{chr(97 + i)}", f"q{chr(97 + i)}", 1960, i + 1) for i in range(12)]
    + [("aa", "xx", 1970, 1), ("aa", "yy", 1979, 1)]
    + [
        (a, b, 1985, 100 if (a, b) in {("aa", "xx"), ("bb", "yy"), ("cc", "zz")} else 1)
        for a in ("aa", "bb", "cc")
        for b in ("xx", "yy", "zz")
    ]
    + [("solo", "pair", 2000, 7)]
)


def _bigrams(spark, rows):
    df = spark.createDataFrame(rows, "w1 string, w2 string, year int, occ bigint")
    return clean_pairs(df, "letters", None)


def test_golden_scores(spark):
    scored = with_relative_npmi(score_pairs(contingency(_bigrams(spark, F2))))
    rows = {(r.w1, r.w2): r for r in scored.where("decade = 1990").collect()}
    assert len(rows) == 7
    for w1, w2, c, c1, c2, npmi, rel in F2_EXPECTED:
        r = rows[(w1, w2)]
        assert (r.c, r.c1, r.c2, r.n) == (c, c1, c2, 100)
        assert r.npmi == pytest.approx(npmi, abs=1e-12)
        assert round(r.rel_npmi, 6) == pytest.approx(rel, abs=1e-6)
        assert r.npmi_sum == pytest.approx(3.866914081, abs=1e-12)


@pytest.mark.parametrize(
    "min_npmi, rel, ranks",
    [(0.5, 9, [1, 2, 3, 4]), (2, 0.1, [1, 2, 3, 4, 5]), (0.9, 0.2, [1, 2]), (0, 9, [1, 2, 3, 4, 5, 6])],
)
def test_golden_selection(spark, min_npmi, rel, ranks):
    got = extract_collocations(_bigrams(spark, F2), min_npmi, rel).where("decade = 1990")
    pairs = [(r.w1, r.w2) for r in got.orderBy("rank").collect()]
    assert pairs == [(e[0], e[1]) for e in F2_EXPECTED[: len(ranks)]]


def test_ties_and_limit(spark):
    got = extract_collocations(_bigrams(spark, F3), 0.5, 9).where("decade = 1960").orderBy("rank")
    rows = got.collect()
    assert [r.w1 for r in rows] == [f"p{chr(97 + i)}" for i in range(10)]
    assert all(r.npmi == 1.0 for r in rows)


def test_zero_sum(spark):
    scored = with_relative_npmi(score_pairs(contingency(_bigrams(spark, F3)))).where("decade = 1970")
    rows = scored.collect()
    assert all(r.npmi == 0.0 and r.rel_npmi is None for r in rows)
    assert extract_collocations(_bigrams(spark, F3), 0, 9).where("decade = 1970").count() == 2
    assert extract_collocations(_bigrams(spark, F3), 2, 0.1).where("decade = 1970").count() == 0


def test_negative_sum(spark):
    scored = with_relative_npmi(score_pairs(contingency(_bigrams(spark, F3)))).where("decade = 1980")
    rows = scored.collect()
    assert sorted(round(r.npmi, 9) for r in rows) == [-0.616110438] * 6 + [0.964588049] * 3
    assert rows[0].npmi_sum == pytest.approx(-0.802898481, abs=1e-12)

    def chosen(m, r):
        return extract_collocations(_bigrams(spark, F3), m, r).where("decade = 1980").collect()

    assert {row.npmi for row in chosen(0.5, 9)} == {0.964588049}
    assert len(chosen(2, 0.1)) == 6 and {row.npmi for row in chosen(2, 0.1)} == {-0.616110438}
    assert len(chosen(0.9, 0.2)) == 9


def test_single_pair_decade(spark):
    scored = score_pairs(contingency(_bigrams(spark, F3))).where("decade = 2000").collect()
    assert len(scored) == 1 and scored[0].npmi is None
    assert extract_collocations(_bigrams(spark, F3), -1, -1).where("decade = 2000").count() == 0
