"""Hard negatives for contrastive training, by an inverted multi-index.

For an anchor and each of its positives, the nearest rows of the same label, a
hard negative is a row of another label that scores nearly as high as the
positive. Scores are inner products of vectors rounded to integers, so ties and
limits are exact.

Vectors are cut in two halves, each with a codebook of its own; the two nearest
codewords name a vector's cell. No vector of a cell scores higher than the sum,
over both halves, of the codeword's score and the anchor's length times the
codeword's radius. A heap visits the cells in order of these sums, and a search
stops once no cell left can hold a row that belongs in any of its windows, so it
finds just what comparing all rows would.

Rows are dealt into shards by a hash, whatever their label or cell, and the
anchors are searched for in every shard, in blocks. Each shard returns as many
rows as a window may hold; the best of them are the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smichut.operators.sizing import saved

# Rows of a shard, and anchors that a task searches it for.
SHARD = 8_192
ANCHORS = 8_192

# Vectors that the codebooks are fitted on, and codewords of each half.
SAMPLE = 8_192
CODEWORDS = 12
_FITTING_STEPS = 8

# Rows taken from the heap's cells before their scores are computed.
WAVE = 512

_FOUND = "anchor bigint, slot int, row bigint, id bigint, score bigint"


def whole_numbers(vector: Column | str, scale: float) -> Column:
    """``floor(scale * x)`` for each component, or null if the vector is null,
    empty or holds null or non-finite components."""
    x = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = (F.size(x) > 0) & F.forall(x, finite)
    return F.when(usable, F.transform(x, lambda c: F.floor(c.cast("double") * scale)))


def codebook(points: np.ndarray) -> np.ndarray:
    """Up to ``CODEWORDS`` centres of ``points`` (k-means from evenly spaced
    distinct points)."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(CODEWORDS, len(distinct))).astype(int)]
    for _ in range(_FITTING_STEPS):
        own = nearest(points, centres)
        centres = np.array([points[own == k].mean(axis=0) if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of the centre nearest to each point."""
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of one shard by cell. ``vectors`` hold whole numbers."""

    def __init__(self, vectors: np.ndarray, codebooks: Sequence[np.ndarray]):
        half = vectors.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        self.codebooks = codebooks
        codes, self.radii = [], []
        for part, words in zip(self.halves, codebooks):
            own = nearest(vectors[:, part], words)
            off = np.linalg.norm(vectors[:, part] - words[own], axis=1)
            radius = np.full(len(words), -np.inf)
            np.maximum.at(radius, own, off)
            codes.append(own)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        cells = len(codebooks[0]) * len(codebooks[1])
        self.starts = np.searchsorted(cell[self.order], np.arange(cells + 1))
        # Products of doubles are exact below 2**53.
        largest = float(np.abs(vectors).max(initial=0))
        self.exact = largest * largest * vectors.shape[1] < 2**53
        self.vectors = vectors[self.order] if self.exact else vectors[self.order].astype(np.int64)

    def waves(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Rows and their scores, in waves, each with a bound that no later
        row's score exceeds."""
        bounds = []
        for part, words, radius in zip(self.halves, self.codebooks, self.radii):
            # Codewords without rows have a radius of minus infinity.
            length = max(float(np.linalg.norm(anchor[part])), 1e-300)
            bounds.append(words @ anchor[part] + length * radius)
        first, second = (np.argsort(-b) for b in bounds)
        a, b = bounds[0][first], bounds[1][second]
        own = anchor if self.exact else anchor.astype(np.int64)
        heap, spans, waiting = [(-(a[0] + b[0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            cell = first[i] * len(b) + second[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                spans.append((start, end))
                waiting += end - start
            rest = -heap[0][0] if heap else -np.inf
            if spans and (waiting >= WAVE or rest == -np.inf):
                scores = np.concatenate([self.vectors[s:e] @ own for s, e in spans]).astype(np.int64)
                rows = np.concatenate([self.order[s:e] for s, e in spans])
                # Rounding of the bounds is far below half a point per 2**40.
                yield rest + 0.5 + abs(rest) * 1e-12, rows, scores
                spans, waiting = [], 0
            if rest == -np.inf:
                return


def best(
    index: MultiIndex, anchor: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
    windows: Sequence[tuple[int, int]], k: int,
) -> list[list[tuple[int, int]]]:
    """For each window of scores (lowest, highest), its first ``k`` allowed
    rows as (score, row), higher scores first, ties by smaller id."""
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    lowest = min(low for low, _ in windows)
    for rest, rows, scores in index.waves(anchor):
        fits = allowed[rows] & (scores >= lowest)
        rows, scores = rows[fits], scores[fits]
        open_windows = False
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                more = zip(scores[inside].tolist(), rows[inside].tolist())
                if np.count_nonzero(inside) > 4 * k:
                    edge = np.partition(scores[inside], -k)[-k]
                    more = [(s, r) for s, r in more if s >= edge]
                found[w] = sorted([*found[w], *more], key=lambda x: (-x[0], ids[x[1]], x[1]))[:k]
            least = found[w][-1][0] if len(found[w]) == k else low
            open_windows |= rest >= least
        if not open_windows:
            break
    return found


def _search(rows: DataFrame, asked: DataFrame, codebooks: dict[int, list[np.ndarray]], same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each window of each anchor in ``asked``, which
    has ``windows`` beside the columns of ``rows``, from every shard."""
    sizes = rows.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).collect()
    asking = {s.length: s.n for s in asked.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).collect()}
    shards = {s.length: -(-s.n // SHARD) for s in sizes}
    blocks = {length: -(-n // ANCHORS) for length, n in asking.items()}

    def many(counts: dict[int, int]) -> Column:
        found = [F.when(F.size("v") == length, F.lit(n)) for length, n in counts.items()]
        return F.coalesce(*found, F.lit(0))

    def dealt(table: DataFrame, own: str, own_counts: dict[int, int], other: str, other_counts: dict[int, int]) -> DataFrame:
        every = F.when(many(other_counts) > 0, F.sequence(F.lit(0), many(other_counts) - 1))
        place = F.pmod(F.xxhash64("row"), many(own_counts)).cast("int")
        return table.select("*", F.size("v").alias("length"), place.alias(own), F.explode(every).alias(other))

    def compare(table: pa.Table) -> pa.Table:
        length = table.column("length")[0].as_py()
        flat = table.column("v").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, length)
        labels, ids = table.column("label").to_numpy(), table.column("id").to_numpy()
        numbers = table.column("row").to_numpy()
        windows = table.column("windows").to_pylist()
        asks = np.array([w is not None for w in windows])
        mine = np.flatnonzero(~asks)
        out: list[tuple[int, int, int, int, int]] = []
        if len(mine):
            index = MultiIndex(flat[mine], codebooks[length])
            for at in np.flatnonzero(asks):
                allowed = (labels[mine] == labels[at]) == same_label
                allowed &= numbers[mine] != numbers[at]
                limits = [(w["low"], w["high"]) for w in windows[at]]
                for slot, hits in enumerate(best(index, flat[at], allowed, ids[mine], limits, k)):
                    out += [(numbers[at], slot, numbers[mine[r]], ids[mine[r]], s) for s, r in hits]
        columns = list(zip(*out)) if out else [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ["anchor", "slot", "row", "id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    searched = dealt(rows, "shard", shards, "block", blocks)
    anchors = dealt(asked, "block", blocks, "shard", shards)
    tasks = searched.unionByName(anchors, allowMissingColumns=True).groupBy("length", "shard", "block")
    found = tasks.applyInArrow(compare, _FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def fitted_codebooks(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """Two codebooks for each length of vectors, from up to ``SAMPLE`` of them."""
    lengths = [r.length for r in rows.select(F.size("v").alias("length")).distinct().collect()]
    found = {}
    for length in lengths:
        alike = rows.filter(F.size("v") == length).orderBy(F.xxhash64("row"), "row").limit(SAMPLE)
        points = np.array([r.v for r in alike.select("v").collect()], np.float64)
        half = length // 2
        found[length] = [codebook(points[:, :half]), codebook(points[:, half:])]
    return found


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
    least_percent: int = 80, scale: float = 256.0,
) -> DataFrame:
    """For every anchor and each of its first ``positives`` positives, the first
    ``negatives`` rows of another label that score at most as high as the
    positive and at least ``least_percent`` of it: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on them. Higher scores come first, ties by smaller ``vec_id``.
    Rows with a null id or label take no part, nor do vectors that are null,
    empty or hold null or non-finite components; vectors of different lengths
    are not compared. Rows that repeat an id count as rows of their own.
    Labels are integers, and scores must stay within 64 bits. An empty table
    gives no rows.
    """
    rows = saved(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long").alias("label"),
            whole_numbers("embedding", scale).alias("v"),
            F.coalesce(anchors, F.lit(False)).alias("asks"),
        ).filter("id is not null and label is not null and v is not null")
    )
    codebooks = fitted_codebooks(rows)
    searched, asked = rows.drop("asks"), rows.filter("asks").drop("asks")
    anything = F.array(F.struct(F.lit(-(2**63) + 1).alias("low"), F.lit(2**63 - 1).alias("high")))
    positive = saved(
        _search(searched, asked.withColumn("windows", anything), codebooks, True, positives).select(
            F.col("anchor").alias("row"), (F.col("rank") - 1).alias("slot"),
            F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        )
    )
    # Rounded up; the window of a negative score is empty.
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = positive.groupBy("row").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("slot", low.alias("low"), F.col("positive_score").alias("high")))),
            lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high")),
        ).alias("windows")
    )
    negative = _search(searched, asked.join(windows, "row"), codebooks, False, negatives).select(
        F.col("anchor").alias("row"), "slot", "rank",
        F.col("id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    found = negative.join(positive, ["row", "slot"]).join(asked.select("row", F.col("id").alias("anchor_id")), "row")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
