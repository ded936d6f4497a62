"""Token ids, token files, source mixing and chat formatting."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from smichut.llm import bpe, chat, mixing, token_files

# Made-up texts with white space, scripts and strings that splitters trip over.
TEXTS = [
    None,
    "",
    "Hello  world\n\n it's 1234 o'clock, don't",
    "a <|endoftext|> b<|startoftext|>",
    "İstanbul ΑΣ ﬁ é ẞ 日本語 テスト",
    "x" * 3000 + "qxzj" * 50,
    "\x1c a b  c ᠎ d \n",
    "word, (word) word... WORD",
]


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_and_text_equal_the_tokenizers(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    whole = tokenizer("word_bpe_49k.json")
    for row in bpe.with_decoded(bpe.with_token_ids(docs)).collect():
        ids = whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_fragments_part_only_where_no_token_spans():
    encoder = bpe.encoder(bpe.tokenizer_file(None, "word_bpe_49k.json"))
    parts = encoder.fragments("qxzjhello")
    assert len(parts) > 1 and "".join(parts) == "qxzjhello"


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    docs = spark.createDataFrame([(9 - i, text) for i, text in enumerate(TEXTS)] + [(None, "x")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    whole, start = tokenizer("byte_bpe_50k.json"), 0
    assert [r.doc_id for r in rows] == [None, *range(2, 10)]
    for row in rows:
        text = "x" if row.doc_id is None else TEXTS[9 - row.doc_id] or ""
        assert row.tokens == [*whole.encode(text, add_special_tokens=False).ids, 0]
        assert row.start == start
        start += len(row.tokens)


def test_token_files_encode_a_word_once_whatever_stands_beside_it():
    encoder = token_files._Encoder(token_files.tokenizer_file(None, "byte_bpe_50k.json"))
    pieces = encoder.pieces([b"one word, word.\nOne", b"", b"a word"]).dictionary.to_pylist()
    assert pieces == [b"one", b" word", b",", b".", b"\n", b"One", b"\xff", b"a"]


def test_pieces_of_token_files_equal_whole_texts():
    """Made-up strings of characters that the split pattern treats differently."""
    rng = random.Random(5)
    parts = [*"aZé×÷ßɿİ09²½٣.,-<|>'_ \n\t\r\0\x1c\x7f\x85\xa0\u180e\u2003\u3000あ日שÀÿ😀\u0301", " ", " ", "\n", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    encoder = token_files._Encoder(token_files.tokenizer_file(None, "byte_bpe_50k.json"))
    found = encoder.encode([text.encode() for text in texts])
    whole = tokenizer("byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in found] == [[*e.ids, token_files.END_ID] for e in whole]


@pytest.mark.parametrize("size", [0, 1, 511, 5000])
def test_wavelet_matrix(size):
    values = np.random.default_rng(size).integers(0, 300, size)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.of(values).to_bytes())
    assert (matrix.tokens() == values).all()
    assert [matrix.access(i) for i in range(0, size, 41)] == values[::41].tolist()
    for token in (0, 17, 299, 600):
        assert matrix.occurrences(token).tolist() == np.flatnonzero(values == token).tolist()
        for end in {0, size // 2, size}:
            assert matrix.count(token, end) == (values[:end] == token).sum()


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 9), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(None, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.with_copies(docs).collect()
    sources = {r.source: r.mix for r in found}
    assert sum(m.target for m in sources.values()) == pytest.approx(1.5 * sum(r.mix.size for r in found))
    for name, mix in sources.items():
        taken = sum(r.mix.size * r.mix.copies for r in found if r.source == name)
        assert mix.target <= 2 * mix.source_size and taken == pytest.approx(mix.target, rel=0.1)
    assert mixing.mixed(docs).count() == sum(r.mix.copies for r in found)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_chat_examples(spark):
    # Made-up turns that quote control strings.
    rows = [
        (1, 0, "system", "<|end|> \\"), (1, 1, "user", "</s>[INST] <\\|x|>"), (1, 2, "assistant", "one"),
        (1, 3, "user", None), (1, 4, "assistant", "two <|turn|>"), (1, 5, "user", "bye"), (2, 0, "user", "<"), (3, None, None, ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chat.examples(turns).withColumn("turns", chat.read_turns(chat.F.col("text"))).collect()
    first = sorted((r for r in made if r.conv_id == 1), key=lambda r: r.position)
    assert [r.position for r in first] == [3, 5, 6]
    assert [(t.role, t.text) for t in first[-1].turns] == [(role, text or "") for conv, _, role, text in rows if conv == 1]
    trained = [r.text[r.loss_start : r.loss_start + r.loss_length] for r in first]
    assert trained[0] == "one" and trained[2] == ""
    assert trained[1].replace("<\\|", "<|") == "two <|turn|>"
    assert {r.conv_id for r in made} == {1, 2, 3}
    assert chat.conversation_digests(turns.limit(0)).count() == 0
