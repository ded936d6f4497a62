"""Secret scan: credentials by pattern and by local randomness.

Known shapes (assigned passwords and tokens, access key ids, long hexadecimal
strings) are found by pattern. Other strings are searched for random stretches:
a window slides over each candidate, keeping its character counts up to date,
and marks the places where the Shannon entropy of the window exceeds what its
character class allows for ordinary text. An allow-list exempts identifiers
that look random but are public. What stands beside a known secret or a public
identifier in the same string is searched as if it stood alone.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# Spans are listed by start, then in this order.
KINDS = ("assign", "access", "hex", "entropy")

# Strings searched for random stretches: long runs that hold a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

# Character classes, narrowest first, and the entropy in bits per character
# from which a window of the class counts as random.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F-]+"), 3.0),
    (re.compile(r"[a-z0-9_-]+|[A-Z0-9_-]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)

# Public identifiers and fillers that only look random, wherever they stand in
# a string.
ALLOWED = (
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])",
    r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2,6}Z?)?(?![A-Za-z0-9])",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"EXAMPLE|example|0123456789|abcdefghij(klmnopqrstuvwxyz)?|ABCDEFGHIJ(KLMNOPQRSTUVWXYZ)?",
    r"md5[-=]([0-9a-fA-F]{32}|[A-Za-z0-9+/_-]{22}(==)?)(?![A-Za-z0-9])",
    r"sha1[-=]([0-9a-fA-F]{40}|[A-Za-z0-9+/_-]{27}=?)(?![A-Za-z0-9])",
    r"sha256[-=]([0-9a-fA-F]{64}|[A-Za-z0-9+/_-]{43}=?)(?![A-Za-z0-9])",
    r"sha384[-=]([0-9a-fA-F]{96}|[A-Za-z0-9+/_-]{64})(?![A-Za-z0-9])",
    r"sha512[-=]([0-9a-fA-F]{128}|[A-Za-z0-9+/_-]{86}(==)?)(?![A-Za-z0-9])",
)

# Names: joined words with few digits.
NAME = re.compile(r"([A-Za-z]+[0-9]{0,4}[-_/=+]+)*[A-Za-z]*[0-9]{0,4}")
JOINERS = "+/_=-"

_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(candidate: str, threshold: float) -> list[tuple[int, int]]:
    """The merged windows of ``candidate`` whose entropy is at least
    ``threshold`` bits per character."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n log n over the window's character counts
    spans: list[tuple[int, int]] = []
    for end, char in enumerate(candidate, 1):
        n = counts.get(char, 0)
        total += _PLOGP[n + 1] - _PLOGP[n]
        counts[char] = n + 1
        if end < WINDOW:
            continue
        start = end - WINDOW
        if math.log2(WINDOW) - total / WINDOW >= threshold:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
        n = counts[candidate[start]]
        total += _PLOGP[n - 1] - _PLOGP[n]
        counts[candidate[start]] = n - 1
    return spans


def rests(text: str, start: int, end: int, cuts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the sorted ``cuts`` leave of ``text[start:end]``, without the
    character that joins it to a cut."""
    found = []
    at = start
    for a, b in [*cuts, (end, end)]:
        low, high = at, min(a, end)
        if low > start and low < high and text[low] in JOINERS:
            low += 1
        if high < end and low < high and text[high - 1] in JOINERS:
            high -= 1
        if low < high:
            found.append((low, high))
        at = max(at, b)
    return found


def scanner(allowed: tuple[str, ...] = ALLOWED):
    """A function that lists a text's secrets as ``(kind, start, end)`` in
    code points, ordered by start and kind."""
    exempt = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")

    def scan(text: str) -> list[tuple[str, int, int]]:
        found = [
            (m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED
        ]
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
        known = sorted((start, end) for start, _, end in found)
        at = 0
        for m in CANDIDATE.finditer(text):
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            cuts, k = [x.span() for x in exempt.finditer(text, *m.span()) if x[0]], at
            while k < len(known) and known[k][0] < m.end():
                cuts.append(known[k])
                k += 1
            for start, end in rests(text, *m.span(), sorted(cuts)):
                rest = text[start:end]
                if not CANDIDATE.fullmatch(rest) or NAME.fullmatch(rest):
                    continue
                threshold = next(bits for shape, bits in CLASSES if shape.fullmatch(rest))
                found += [(start + a, 3, start + b) for a, b in random_stretches(rest, threshold)]
        return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]

    return scan


_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def with_secrets(docs: DataFrame, out: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``out``, an array of structs ``kind, start, end`` (code points, end
    exclusive) with every secret in ``text``, ordered by start and kind. Null
    and empty texts have none. ``allowed`` exempts what its patterns match from
    the entropy search only."""

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        scan = scanner(allowed)
        rows = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in scan(text or "")]
            for text in texts.to_pylist()
        ]
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(item))

    return docs.withColumn(out, find("text"))


def redacted(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping
    ones share a mask. ``n_chars``, where present, follows the new text. Null
    texts stay null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        scan = scanner()

        def clean(text: str | None) -> str | None:
            spans = scan(text) if text else []
            if not spans:
                return text
            parts, done = [], 0
            for _, start, end in spans:
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            return "".join([*parts, text[done:]])

        return pa.array(map(clean, texts.to_pylist()), pa.string())

    result = docs.withColumn("text", replace("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.length("text").cast(kind))
    return result


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: their number by kind, a digest of those
    found by pattern, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs).select("doc_id", "secrets")
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", line), ",").alias("spans"),
        count("entropy").alias("n_entropy"),
    )
