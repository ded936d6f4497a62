"""Column expressions on edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from smichut.functions.numbers import parse_int, parse_long
from smichut.functions.periods import period_of
from smichut.functions.words import is_word, tokens, whitespace_fields
from smichut.sources.corpus import spread


def test_whitespace_fields(spark):
    cases = {
        "a b\t1\t2": ["a", "b", "1", "2"],
        " a b\t1": ["", "a", "b", "1"],
        "a  b\t1\t2\r": ["a", "b", "1", "2"],
        "a b\t1\t2\t\t": ["a", "b", "1", "2"],
        "": [],
        "   ": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", whitespace_fields("line").alias("f")).collect()}
    assert got == cases


def test_strict_integers(spark):
    df = spark.createDataFrame(
        [("+12",), ("-0012",), ("12.0",), (" 12",), ("2147483648",), ("9223372036854775808",), ("١٢",)],
        "s string",
    )
    rows = df.select("s", parse_int(F.col("s")).alias("i"), parse_long(F.col("s")).alias("l")).collect()
    got = {r.s: (r.i, r.l) for r in rows}
    assert got == {
        "+12": (12, 12),
        "-0012": (-12, -12),
        "12.0": (None, None),
        " 12": (None, None),
        "2147483648": (None, 2147483648),
        "9223372036854775808": (None, None),
        "١٢": (None, None),
    }


def test_periods_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1999,), (2000,), (-45,), (0,), (1,)], "year int")
    got = [r.p for r in df.select(period_of("year", 10).alias("p")).collect()]
    assert got == [1990, 2000, -40, 0, 0]
    assert [r.p for r in df.select(period_of("year", 25).alias("p")).collect()] == [1975, 2000, -25, 0, 0]


def test_words_and_tokens(spark):
    # Made-up words for the test.
    df = spark.createDataFrame(
        [("שלום",), ("ש",), ("שָלום",), ("צה״ל",), ("Ünïcode",), ("e\u0301te",), ("\u00e9te",), ("ab1",), ("a b",)],
        "w string",
    )
    got = {r.w: (r.h, r.l) for r in df.select("w", is_word("w", "hebrew").alias("h"), is_word("w", "letters").alias("l")).collect()}
    assert got["שלום"] == (True, True)
    assert got["ש"] == (False, False)
    assert got["שָלום"] == (False, False)
    assert got["צה״ל"] == (False, False)
    assert got["Ünïcode"] == (False, True)
    assert got["e\u0301te"] == (False, False)  # decomposed: a combining mark fails
    assert got["\u00e9te"] == (False, True)  # precomposed letter passes
    assert got["ab1"] == (False, False)
    assert got["a b"] == (False, False)
    t = spark.createDataFrame([("The  cat-\nsat\tDown.",)], "text string").select(tokens("text").alias("t"))
    assert t.first().t == ["the", "cat-", "sat", "down."]


def test_spread_only_widens_narrow_scans(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == slots
    wide = spark.range(100).repartition(slots + 3)
    assert spread(wide).rdd.getNumPartitions() == slots + 3
