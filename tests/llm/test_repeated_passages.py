"""Repeated passages against a count of all strings of their length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from smichut.llm.repeated_passages import keyed, repeated_spans
from tests.test_plans import plan_text

LENGTH = 150


def expected(texts: list[str | None]) -> list[tuple[str, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest(), runs))
    return out


def found(spark, texts: list[str | None]) -> list[tuple[str, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    spans = {(r.text_key, r.n_bytes): r for r in repeated_spans(keyed(docs), LENGTH).collect()}
    out = []
    for row in keyed(docs, "doc_id").orderBy("doc_id").collect():
        own = spans.get((row.text_key, row.n_bytes))
        out.append((own.kept_sha256, len(own.spans)) if own else (hashlib.sha256(row.data).hexdigest(), 0))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_count_of_all_strings(spark, seed):
    """Passages that texts share in part, after edits, at their ends and with
    themselves."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 120))) for _ in range(6)]
    texts: list[str | None] = [None, "", "short"]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            parts.append(rng.choice([passage, passage[start:], passage[:start], word() * 3, " ".join(word() for _ in range(60))]))
        texts.append("".join(parts))
    texts += [texts[5], texts[5], passages[0]]
    assert found(spark, texts) == expected(texts)


def test_texts_without_phrases(spark):
    """A single character or a short period gives no triggers, or the same ones
    over and over."""
    texts = ["a" * 1000, "a" * LENGTH, "b" * LENGTH, "b" * (LENGTH - 1), "xyz" * 200, "-" * 149 + "é", "q" + "xyz" * 60]
    assert found(spark, texts) == expected(texts)


def test_no_texts(spark):
    assert found(spark, ["", None]) == expected(["", None])
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert repeated_spans(keyed(docs)).count() == 0


def test_repeated_passages_are_cut_out_once(spark):
    spans = repeated_spans(keyed(spark.createDataFrame([(1, "a" * 1000), (2, "b")], "doc_id int, text string")))
    tree = plan_text(spans).split("\n\n", 1)[0]
    # One compares passages, the other cuts them out.
    assert tree.count("ArrowEvalPython") == 2
