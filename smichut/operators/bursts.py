"""Runs of periods in which a pair is unusually frequent: a two-state model of
bursts (after Kleinberg 2002), solved for each pair.

In each period of the corpus a pair is normal, at its share of the whole corpus,
or bursting, at twice its odds. Starting a burst has a cost, so a burst must gain
more likelihood than that.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smichut.operators.counting import period_totals
from smichut.operators.sizing import saved

_BURSTS = "array<struct<first: int, last: int, c: bigint, gain: double>>"


def bursting(gains: np.ndarray, cost: float) -> np.ndarray:
    """For each row of ``gains``, a column for each period, the bursting periods
    with the greatest sum of gains less ``cost`` for each run; of equal sums, the
    fewest periods. All rows are solved together, period by period."""
    rows, periods = gains.shape
    # Best sum and number of bursting periods if the last one is normal or bursts.
    normal, burst = np.zeros(rows), np.full(rows, -np.inf)
    normal_size, burst_size = np.zeros(rows, int), np.zeros(rows, int)
    stays = np.empty((periods, rows), bool)
    ended = np.empty((periods + 1, rows), bool)
    better = lambda a, a_size, b, b_size: (a > b) | ((a == b) & (a_size < b_size))
    for t in range(periods):
        ended[t] = better(burst, burst_size, normal, normal_size)
        stays[t] = better(burst, burst_size, normal - cost, normal_size)
        new = np.where(stays[t], burst, normal - cost) + gains[:, t]
        new_size = np.where(stays[t], burst_size, normal_size) + 1
        normal, normal_size = np.where(ended[t], burst, normal), np.where(ended[t], burst_size, normal_size)
        burst, burst_size = new, new_size
    ended[periods] = better(burst, burst_size, normal, normal_size)
    found = np.zeros((rows, periods), bool)
    now = ended[periods]
    for t in reversed(range(periods)):
        found[:, t] = now
        now = np.where(now, stays[t], ended[t])
    return found


def pair_bursts(counts: DataFrame, period_col: str = "decade") -> DataFrame:
    """One row for each burst of each pair: ``w1``, ``w2``, its first and last
    period, ``c`` (occurrences in it) and ``gain``, the log-likelihood it gains.

    ``counts`` has a row for each pair and period: period, ``w1``, ``w2``, ``c``.
    The corpus' periods are those with any row. Only their totals, one row a
    period, go to the tasks; a pair's history has at most as many rows.
    """
    counts = saved(counts.select(F.col(period_col).cast("int").alias("period"), "w1", "w2", "c"))
    totals = sorted((r.period, int(r.n)) for r in period_totals(counts, ["period"]).collect())
    periods = np.array([period for period, _ in totals], np.int64)
    sizes = np.array([n for _, n in totals], np.float64)

    def solve(histories: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(histories), 4096):
            part = histories.slice(start, 4096)
            row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
            period, c = (part.flatten().field(i).to_numpy() for i in (0, 1))
            series = np.zeros((len(part), len(periods)), np.int64)
            series[row, np.searchsorted(periods, period)] = c
            share = series.sum(axis=1) / sizes.sum()
            gains = series * math.log(2) - sizes * np.log1p(share)[:, None]
            edges = np.diff(bursting(gains, math.log(len(periods))).astype(np.int8), axis=1, prepend=0, append=0)
            bursts: list[list[dict]] = [[] for _ in range(len(part))]
            for (i, a), (_, b) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1)):
                own = {"first": int(periods[a]), "last": int(periods[b - 1])}
                bursts[i].append(own | {"c": int(series[i, a:b].sum()), "gain": float(gains[i, a:b].sum())})
            out += bursts
        kinds = [("first", pa.int32()), ("last", pa.int32()), ("c", pa.int64()), ("gain", pa.float64())]
        return pa.array(out, pa.list_(pa.struct(kinds)))

    histories = counts.groupBy("w1", "w2").agg(F.collect_list(F.struct("period", "c")).alias("history"))
    found = histories.select("w1", "w2", F.inline(F.arrow_udf(solve, _BURSTS)("history")))
    return found.select(
        "w1", "w2", F.col("first").alias(f"first_{period_col}"), F.col("last").alias(f"last_{period_col}"), "c", "gain"
    )
