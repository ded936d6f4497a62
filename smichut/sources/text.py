"""Adjacent word pairs from running text.

Pairs are formed from the full token sequence before any filtering, so that
dropping a token later never joins its neighbours into a false pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smichut.functions.words import tokens


def adjacent_pairs(
    df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (), token_col: Column | None = None
) -> DataFrame:
    """One row per adjacent token pair: ``keep`` columns, ``pos`` (1-based
    position of the first token), ``w1``, ``w2``.

    Tokens are the non-white-space runs of the lower-cased text unless
    ``token_col`` gives another token array. Texts with fewer than two tokens
    give no rows. Each text is processed whole; the pairs are built by zipping
    its tokens with the following ones, so nothing large is copied per pair.
    """
    toks = token_col if token_col is not None else tokens(text_col)
    with_tokens = df.select(*keep, toks.alias("_t"))
    t = F.col("_t")
    number = F.size(t) - 1
    pairs = F.when(
        number >= 1,
        F.arrays_zip(F.sequence(F.lit(1), number), F.slice(t, F.lit(1), number), F.slice(t, F.lit(2), number)),
    )
    # No filter on the token count: it would be pushed below the projection
    # and tokenize every text twice. A NULL array simply generates no rows.
    return with_tokens.select(*keep, F.inline(pairs).alias("pos", "w1", "w2"))


def pairs_within(
    df: DataFrame, reach: int, text_col: str = "text", keep: tuple[str, ...] = (), token_col: Column | None = None
) -> DataFrame:
    """One row for each two tokens of a text that are at most ``reach`` places
    apart, whatever stands between them: ``keep`` columns, ``w1``, ``w2`` and
    ``distance``.

    ``token_col`` gives another token array. Its NULL tokens take up a place but
    are in no pair."""
    with_tokens = df.select(*keep, (tokens(text_col) if token_col is None else token_col).alias("_t"))
    t = F.col("_t")
    following = F.transform(
        t,
        lambda w, i: F.when(
            w.isNotNull(),
            F.transform(
                F.slice(t, i + 2, F.lit(reach)),
                lambda other, d: F.struct(w.alias("w1"), other.alias("w2"), (d + 1).alias("distance")),
            ),
        ).otherwise(F.array()),
    )
    return with_tokens.select(*keep, F.inline(F.flatten(following))).where("w2 is not null")


def bigrams_from_text(
    docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("year",), token_col: Column | None = None
) -> DataFrame:
    """A pair corpus from running text: ``keep`` columns, w1, w2 and occ = 1
    for every adjacent pair of lower-cased non-white-space tokens.

    ``token_col`` gives another token array. Its NULL tokens take up a place but
    are in no pair, so each token can be tested once, before it is in two pairs."""
    pairs = adjacent_pairs(docs, text_col, keep, token_col).where("w1 is not null and w2 is not null")
    return pairs.select(*keep, "w1", "w2", F.lit(1).cast("bigint").alias("occ"))
