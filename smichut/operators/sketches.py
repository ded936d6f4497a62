"""Approximate one-pass summaries for sizing runs and choosing thresholds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.sizing import saved, small_side


def approx_distinct_pairs(bigrams: DataFrame, period_col: str = "decade", rsd: float = 0.01) -> DataFrame:
    """``period, est_pairs``: HyperLogLog++ estimate of distinct (w1, w2) per
    period. With ``rsd=0.01`` the estimate is within 5% of the exact count
    far beyond five standard errors; the sketches merge map-side, so only a
    few kilobytes per task and period are shuffled."""
    pair = F.xxhash64("w1", "w2")
    return bigrams.groupBy(period_col).agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("est_pairs")
    )


def approx_quantiles(
    scores: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q25", "q50", "q75"),
    period_col: str = "decade",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of the non-NULL ``npmi`` per period.

    ``percentile_approx`` keeps a mergeable quantile summary per task and
    period; every answer is a score of the period whose rank is within
    ``m / accuracy`` of the exact rank, and the answers are monotone."""
    q = F.percentile_approx("npmi", list(probabilities), accuracy)
    agg = scores.where(F.col("npmi").isNotNull()).groupBy(period_col).agg(q.alias("_q"))
    return agg.select(period_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _prune(counters: pd.DataFrame, capacity: int, period_col: str) -> pd.DataFrame:
    """Keep at most ``capacity`` counters per period: subtract each period's
    (capacity+1)-th largest value from its counters and drop those at zero."""
    out = []
    for _, grp in counters.groupby(period_col, sort=False):
        if len(grp) > capacity:
            ordered = grp.sort_values("occ", ascending=False, kind="stable")
            cut = int(ordered["occ"].iloc[capacity])
            kept = ordered.iloc[:capacity].copy()
            kept["occ"] = kept["occ"] - cut
            grp = kept[kept["occ"] > 0]
        out.append(grp)
    return pd.concat(out, ignore_index=True) if out else counters


def _misra_gries(capacity: int, period_col: str):
    """Per-partition weighted Misra-Gries summary of pair counts.

    Arrow batches are folded into a running summary as they arrive; whenever
    a period holds more than twice ``capacity`` counters, the summary is
    pruned to ``capacity`` by subtracting the next largest count. Each prune
    removes that amount from at least ``capacity + 1`` counters, so the kept
    values under-count by at most ``n_partition / (capacity + 1)`` and the
    task's memory stays bounded however large its partition. The partition's
    exact period totals are emitted as counters with NULL words.
    """
    keys = [period_col, "w1", "w2"]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = None
        totals: dict = {}
        for batch in batches:
            if batch.empty:
                continue
            for period, occ in batch.groupby(period_col, sort=False)["occ"].sum().items():
                totals[period] = totals.get(period, 0) + int(occ)
            part = batch.groupby(keys, sort=False, as_index=False)["occ"].sum()
            if running is not None:
                part = pd.concat([running, part], ignore_index=True)
                part = part.groupby(keys, sort=False, as_index=False)["occ"].sum()
            if part.groupby(period_col, sort=False).size().max() > 2 * capacity:
                part = _prune(part, capacity, period_col)
            running = part
        if running is None:
            return
        running = _prune(running, capacity, period_col)
        marks = pd.DataFrame(
            {period_col: list(totals), "w1": None, "w2": None, "occ": list(totals.values())}
        )
        yield pd.concat([running, marks], ignore_index=True).rename(columns={"occ": "c_est"})

    return summarize


def approx_heavy_pairs(
    bigrams: DataFrame,
    share: float = 0.001,
    error: float = 0.0001,
    period_col: str = "decade",
) -> DataFrame:
    """Pairs making up at least ``share`` of their period's occurrences, found
    in one pass with mergeable Misra-Gries summaries (Agarwal et al., 2012).

    Output ``period, w1, w2, c_est`` with ``c - error * n <= c_est <= c``:
    every pair with ``c >= share * n`` appears, and none with
    ``c < (share - error) * n``. Only the per-task summaries are shuffled,
    at most ``1 / error`` counters per task and period, however large or
    skewed the corpus.
    """
    capacity = int(round(1.0 / error)) - 1
    schema = f"{period_col} int, w1 string, w2 string, c_est bigint"
    summaries = bigrams.select(period_col, "w1", "w2", "occ").mapInPandas(
        _misra_gries(capacity, period_col), schema
    )
    # Saved, as both the totals and the counters are read from it.
    merged = saved(summaries.groupBy(period_col, "w1", "w2").agg(F.sum("c_est").alias("c_est")))
    totals = merged.where(F.col("w1").isNull()).select(period_col, F.col("c_est").alias("_n"))
    counters = merged.where(F.col("w1").isNotNull())
    joined = counters.join(small_side(totals), period_col)
    return joined.where(F.col("c_est") >= F.lit(share - error) * F.col("_n")).select(
        period_col, "w1", "w2", "c_est"
    )
