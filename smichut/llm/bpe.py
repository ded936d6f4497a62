"""Byte-pair encoding with forced boundaries, and decoding.

Where two neighbouring bytes occur side by side in no token of the vocabulary,
no merge can ever join them. Words are cut there, the fragments are encoded
independently and their tokens concatenated, which gives exactly the tokens of
the whole word.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from smichut.llm.tokens import (
    KEPT_PIECES,
    PLAIN,
    PLAIN_WORDS,
    byte_level,
    encoded,
    id_lists,
    sliced,
    tokenizer_file,
)


class BoundaryEncoder:
    """Encodes texts with the tokenizer that ``definition`` (its JSON file)
    describes: BPE with an end-of-word suffix over words without white space."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        described = json.loads(definition)
        model = described["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.suffix)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_text = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else r"(?!)"
        )
        size = self.tokenizer.get_vocab_size()
        self.text = np.array([self.tokenizer.id_to_token(i) for i in range(size)], dtype=object)
        self.kept: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}
        # The smallest integers that hold every id.
        self.kind = "H" if size <= 1 << 16 else "I"
        # Neighbours inside tokens; those that end a word are told apart.
        self.joined: set[str] = set()
        self.joined_last: set[str] = set()
        for token in model["vocab"]:
            ends = bool(self.suffix) and token.endswith(self.suffix)
            body = token[: -len(self.suffix)] if ends else token
            pairs = [body[i : i + 2] for i in range(len(body) - 1)]
            if ends and pairs:
                self.joined_last.add(pairs.pop())
            self.joined.update(pairs)

    def fragments(self, word: str) -> list[str]:
        """``word`` cut at every forced boundary."""
        cuts = [i for i in range(1, len(word) - 1) if word[i - 1 : i + 1] not in self.joined]
        if len(word) > 1 and word[-2:] not in self.joined_last:
            cuts.append(len(word) - 1)
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def fragment_ids(self, word: str) -> bytes:
        """Token ids of a byte-level word, each fragment encoded by itself."""
        *inner, last = self.fragments(word)
        ids = [token.id for fragment in inner for token in self.inner.tokenize(fragment)]
        ids += [token.id for token in self.last.tokenize(last)]
        return array(self.kind, ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        """Token ids of a byte-level word, kept for the next time."""
        found = self.words.get(word)
        if found is None:
            found = self.fragment_ids(word)
            if len(self.words) < KEPT_PIECES:
                self.words[word] = found
        return found

    def plain_ids(self, word: str) -> bytes:
        """Token ids of a word of plain text that was not kept."""
        found = self.fragment_ids(byte_level(word))
        if len(self.plain) < KEPT_PIECES:
            self.plain[word] = found
        return found

    def piece_ids(self, piece: str) -> bytes:
        """Token ids of a piece of text without white space around it."""
        if PLAIN.fullmatch(piece):
            kept = self.plain
            return b"".join([kept.get(word) or self.plain_ids(word) for word in PLAIN_WORDS.findall(piece.lower())])
        ids: list[bytes] = []
        for part in self.special_text.split(piece):
            if part in self.special:
                ids.append(array(self.kind, [self.special[part]]).tobytes())
            elif part:
                clean = self.tokenizer.normalizer.normalize_str(part)
                ids += [self.word_ids(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean)]
        return b"".join(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text, packed as integers of ``kind``."""
        pieces = lambda missing: [self.piece_ids(piece.decode()) for piece in missing]
        return list(encoded(texts, bytes.split, pieces, self.kept))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(self.text[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(definition: str) -> BoundaryEncoder:
    """The encoder of a definition, built once in each worker."""
    return BoundaryEncoder(definition)


def with_token_ids(docs: DataFrame, path: str | None = None, out: str = "ids") -> DataFrame:
    """Add ``out``, the token ids of ``text``, as an array of integers. Null
    and empty texts have none."""
    definition = tokenizer_file(path, "word_bpe_49k.json")

    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(definition)
        return id_lists([row for part in sliced(texts, b"") for row in own.encode(part)], own.kind)

    return docs.withColumn(out, F.arrow_udf(encode, "array<int>")(F.col("text").cast("binary")))


def with_decoded(tokens: DataFrame, path: str | None = None, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that the tokens in the column ``ids`` stand for.
    Null counts as no tokens."""
    definition = tokenizer_file(path, "word_bpe_49k.json")

    def decode(lists: pa.Array) -> pa.Array:
        decoder, values = encoder(definition), lists.values.to_numpy(zero_copy_only=False)
        at = lists.offsets.to_numpy()
        return pa.array([decoder.decode(values[a:b]) for a, b in zip(at, at[1:])], pa.string())

    return tokens.withColumn(out, F.arrow_udf(decode, "string")(ids))


def with_round_trip(docs: DataFrame, path: str | None = None, out: str = "tokens") -> DataFrame:
    """Add the struct ``out`` with the token ids of ``text`` and the text that
    they decode to, from one pass over the texts."""
    definition = tokenizer_file(path, "word_bpe_49k.json")

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = encoder(definition)
        ids, decoded = [id_lists([], own.kind)], [pa.array([], pa.string())]
        for part in sliced(texts, b""):
            rows = list(own.encode(part))
            ids.append(id_lists(rows, own.kind))
            decoded.append(pa.array([own.decode(np.frombuffer(row, own.kind)) for row in rows], pa.string()))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "decoded"])

    both = F.arrow_udf(encode_and_decode, "ids array<int>, decoded string")
    return docs.withColumn(out, both(F.col("text").cast("binary")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its tokens, and digest both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip(docs).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
