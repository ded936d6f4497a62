"""Ingest of raw 2-gram lines: ``w1 w2<TAB>year<TAB>count[<TAB>...]``.

Each line is split once on white-space runs. Fields 1-4 are the two words, the
year and the match count; later fields (page and volume counts) are ignored.
A line is malformed for the first failing check, in this order:

``too_few_fields``
    fewer than four fields (a blank line has none);
``bad_year``
    the year is not an optional sign and ASCII digits within INT range;
``bad_count``
    the count is not an optional sign and ASCII digits within BIGINT range;
``non_positive_count``
    the count is zero or negative.

A leading space adds an empty first field, so such lines shift their fields
and usually fail; words are kept exactly as split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.functions.numbers import parse_int, parse_long
from smichut.functions.words import whitespace_fields

REASONS = ("too_few_fields", "bad_year", "bad_count", "non_positive_count")

ON_ERROR = ("fail", "quarantine")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``w1, w2, year, occ`` and ``reason`` (NULL when well formed) to
    every raw line, keeping the input columns.

    The split is produced by a one-element ``explode``: filters on the parsed
    fields cannot be pushed below a generator, so the optimizer never copies
    the regular-expression split into each predicate that uses a field.
    """
    fields = whitespace_fields(line_col)
    split = lines.select("*", F.explode(F.array(fields)).alias("_fields"))
    f = F.col("_fields")
    year = parse_int(F.get(f, 2))
    count = parse_long(F.get(f, 3))
    reason = (
        F.when(F.size(f) < 4, F.lit("too_few_fields"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(count.isNull(), F.lit("bad_count"))
        .when(count <= 0, F.lit("non_positive_count"))
    )
    return split.select(
        *[F.col(c) for c in lines.columns],
        F.get(f, 0).alias("w1"),
        F.get(f, 1).alias("w2"),
        year.alias("year"),
        count.alias("occ"),
        reason.alias("reason"),
    )


def fail_on_malformed(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the well-formed rows, raising an error for the first malformed one.

    The check is an expression inside the filter, so it runs in the executors
    as rows stream past; no extra pass or action is needed.
    """
    reason = F.col("reason")
    error = F.raise_error(
        F.concat(F.lit("malformed 2-gram line ("), reason, F.lit("): "), F.col(line_col))
    )
    return parsed.where(F.when(reason.isNotNull(), error).isNull() & reason.isNull())


def typed_lines(parsed: DataFrame, keep: tuple[str, ...] = ("shard", "rec_key")) -> DataFrame:
    """Typed rows of the well-formed lines: ``keep`` columns, w1, w2, year, occ."""
    cols = [c for c in keep if c in parsed.columns]
    return parsed.where(F.col("reason").isNull()).select(*cols, "w1", "w2", "year", "occ")


def rejected_lines(
    parsed: DataFrame, keep: tuple[str, ...] = ("shard", "rec_key"), line_col: str = "line"
) -> DataFrame:
    """Quarantine rows: ``keep`` columns, the unchanged line and its reason."""
    cols = [c for c in keep if c in parsed.columns]
    return parsed.where(F.col("reason").isNotNull()).select(*cols, line_col, "reason")


def well_formed(
    lines: DataFrame, on_error: str = "fail", keep: tuple[str, ...] = ("shard", "rec_key")
) -> DataFrame:
    """Typed rows of a raw line corpus.

    ``on_error="fail"`` (the default) stops the job at a malformed line;
    ``"quarantine"`` drops such lines here - use :func:`rejected_lines` on the
    parsed table to keep them with their reason.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    parsed = parse_lines(lines)
    if on_error == "fail":
        parsed = fail_on_malformed(parsed)
    return typed_lines(parsed, keep)


def outcome(parsed: DataFrame, alphabet_ok: Column, stop_hit: Column) -> Column:
    """First-match outcome of a parsed line: its malformed reason, ``pattern``,
    ``stop_word`` or ``kept``."""
    return F.coalesce(
        F.col("reason"),
        F.when(~alphabet_ok, F.lit("pattern")),
        F.when(stop_hit, F.lit("stop_word")),
        F.lit("kept"),
    )
