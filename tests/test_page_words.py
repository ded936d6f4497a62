"""Spelling variants, gapped pairs, the concordance and the frequency floors on
small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from smichut.operators.selection import floor_sweep, select_collocations
from smichut.operators.spelling import spelling_variants
from smichut.sources.pages import concordance, page_bigrams
from smichut.sources.text import pairs_within


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_every_pair_within_one_edit_is_found(spark):
    rng = random.Random(2)
    words = {(lang, "".join(rng.choices("abcé", k=rng.randint(4, 6)))): rng.choice([1, 2, 9, 10, 20, 200]) for lang in ("de", "fr") for _ in range(300)}
    table = spark.createDataFrame([(lang, w, n) for (lang, w), n in words.items()], "lang string, word string, n bigint")
    expected = set()
    for (lang, word), n in words.items():
        near = [(-m, w) for (other, w), m in words.items() if other == lang and m >= 10 * n and one_edit(w, word)]
        if near:
            minus, best = min(near)
            expected.add((lang, word, n, best, -minus, len(near)))
    assert expected and {tuple(r) for r in spelling_variants(table).collect()} == expected


def test_pairs_within_reach(spark):
    texts = ["a b c d", "a", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = sorted(tuple(r) for r in pairs_within(docs, 2, keep=("id",)).collect())
    assert found == [(0, "a", "b", 1), (0, "a", "c", 2), (0, "b", "c", 1), (0, "b", "d", 2), (0, "c", "d", 1)]


def test_null_tokens_take_up_a_place(spark):
    docs = spark.createDataFrame([(["a", None, "b", "c"],), (None,)], "t array<string>")
    found = sorted(tuple(r) for r in pairs_within(docs, 2, token_col=F.col("t")).collect())
    assert found == [("a", "b", 2), ("b", "c", 1)]


def test_contexts_at_the_ends_of_a_page(spark):
    """Overlapping occurrences, a repeated page and short contexts."""
    pages = spark.createDataFrame(
        [(1, 7, 3, "Ha ha HA x1 a b c d ha ha"), (1, 7, 3, "Ha ha HA x1 a b c d ha ha"), (2, 7, 4, "ha he")],
        "page_id bigint, volume_id bigint, page_no int, text string",
    )
    volumes = spark.createDataFrame([(7, 1905, "en")], "volume_id bigint, pub_year int, lang string")
    chosen = spark.createDataFrame([(1900, 1, "ha", "ha"), (1910, 1, "ha", "he")], "decade int, rank int, w1 string, w2 string")
    found = concordance(page_bigrams(pages, volumes), chosen, pages).orderBy("page_id", "pos")
    assert [(r.page_id, r.pos, r.left_context, r.right_context) for r in found.collect()] == [
        (1, 1, "", "ha x1 a b c"), (1, 2, "ha", "x1 a b c d"), (1, 9, "x1 a b c d", ""),
    ]


def test_each_floor_has_its_own_selection(spark):
    """Against one selection for each floor, with ties and a decade in which
    nothing qualifies; all scores are ranked once."""
    rng = random.Random(6)
    rows = [(1900 + 10 * (i % 2), f"w{i}", "x", rng.choice([1, 1, 2, 3, 5, 8, 90]), rng.randint(70, 90) / 100, 0.1) for i in range(300)]
    rows.append((1920, "low", "x", 5, 0.1, 0.1))
    scores = spark.createDataFrame(rows, "decade int, w1 string, w2 string, c bigint, npmi double, rel_npmi double")
    swept = floor_sweep(scores, 0.8, 0.5, 4, 10)
    found = {(r.min_count, r.decade): (r.qualifying, r.selected, r.entered, r.dropped, r.lowest_npmi) for r in swept.collect()}
    before: dict[int, set] = {1900: set(), 1910: set(), 1920: set()}
    for floor in range(1, 11):
        chosen = select_collocations(scores, 0.8, 0.5, 4, floor).collect()
        for decade in before:
            own = {r.w1: r.npmi for r in chosen if r.decade == decade}
            passing = scores.where((F.col("decade") == decade) & (F.col("c") >= floor) & (F.col("npmi") >= 0.8)).count()
            changes = (len(own.keys() - before[decade]), len(before[decade] - own.keys()))
            assert found[floor, decade] == (passing, len(own), *changes, min(own.values(), default=None))
            before[decade] = set(own)
    assert len(found) == 30
