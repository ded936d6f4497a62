"""Quality rules: text statistics, fixed rules and robust outliers.

Fixed rules reject texts that are too short or mostly repeat themselves. The
others are judged by how unusual their statistics are for their language and
source: the centre and scatter of each group come from its most central three
quarters (minimum covariance determinant, found by concentration steps), and a
document is rejected when its Mahalanobis distance from them is extreme. Groups
too small for estimates of their own are judged by those of their language, or
of all documents where that is small too.

Each concentration step is a pair of grouped aggregations over the saved
statistics, so no group is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.llm import words
from smichut.llm.tokens import sliced
from smichut.operators.sizing import saved, small_side

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Share of a group's vectors that its estimates rest on, and the factor that
# makes their covariance consistent for normal data in four dimensions.
CORE = 0.75
CORE_SCALE = 1.487
STEPS = 4

# Smallest standard deviation assumed for each statistic: mean word length,
# and the square roots of the shares of symbols, repeated lines and repeated
# words. Groups of alike texts would otherwise reject ordinary ones.
LEAST_SPREAD = (0.5, 0.06, 0.12, 0.12)

# Squared distance beyond which a vector is an outlier; normal data exceed it
# once in ten million.
MAX_DISTANCE = 38.2

# Groups with fewer distinct vectors are judged by the next wider group. The
# widest, of all documents, may have any size.
MIN_GROUP = 40
_EVERYTHING = "all"

_SYMBOL = np.array([b in b"#*$%&|<>" for b in range(256)])
_STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, "
    "n_dup_lines long, n_repeat_words long"
)
_DIM = len(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(_DIM) for j in range(i, _DIM)]


def text_statistics(data: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, lines with a word, those equal to
    an earlier line, and words inside three-word windows that occur twice or
    more."""
    starts, ends = words.bounds(data)
    n = len(starts)
    if not n:
        raw = np.frombuffer(data, np.uint8)
        return 0, 0, int(_SYMBOL[raw].sum()), 0, 0, 0
    raw = np.frombuffer(data, np.uint8)
    characters = np.count_nonzero((raw & 0xC0) != 0x80)
    blanks = len(data) - int((ends - starts).sum())
    lines = [line for line in data.split(b"\n") if line.strip(words.WHITE_SPACE)]
    repeated = 0
    if n > 3:
        runs = words.windows(words.hashes(data, starts, ends), 3)
        _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
        if len(counts) < len(runs):
            again = counts[which] > 1
            covered = np.zeros(n, bool)
            for k in range(3):
                covered[k : k + len(again)] |= again
            repeated = int(covered.sum())
    symbols = int(_SYMBOL[raw].sum())
    return n, characters - blanks, symbols, len(lines), len(lines) - len(set(lines)), repeated


def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(data) for part in sliced(texts, b"") for data in part]
    names = [part.split()[0] for part in _STATISTICS.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _vector(s: str) -> list[Column]:
    """The statistics that are compared, with stable variances."""
    n = F.greatest(F.col(f"{s}.n_words"), F.lit(1))
    chars = F.greatest(F.col(f"{s}.word_chars"), F.lit(1))
    lines = F.greatest(F.col(f"{s}.n_lines"), F.lit(1))
    return [
        F.least(F.col(f"{s}.word_chars") / n, F.lit(1000.0)),
        F.sqrt(F.least(F.col(f"{s}.n_symbols") / chars, F.lit(1.0))),
        F.sqrt(F.col(f"{s}.n_dup_lines") / lines),
        F.sqrt(F.col(f"{s}.n_repeat_words") / n),
    ]


def _precision(moments: pa.Array) -> pa.Array:
    """Inverse covariance, row by row, from a group's count, sums and sums of
    products."""
    out = []
    for values in moments.to_pylist():
        n, mean = values[0], np.array(values[1 : _DIM + 1]) / values[0]
        covariance = np.zeros((_DIM, _DIM))
        for (i, j), total in zip(_PAIRS, values[_DIM + 1 :]):
            covariance[i, j] = covariance[j, i] = total / n - mean[i] * mean[j]
        covariance = covariance * CORE_SCALE + np.diag(np.square(LEAST_SPREAD))
        out.append(np.linalg.inv(covariance).ravel().tolist())
    return pa.array(out, pa.list_(pa.float64()))


def _distance(vector: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of ``vector`` from ``centre``."""
    off = [vector[i] - centre[i] for i in range(_DIM)]
    terms = [off[i] * off[j] * precision[i * _DIM + j] for i in range(_DIM) for j in range(_DIM)]
    return sum(terms[1:], terms[0])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Per ``grp``, the centre and precision matrix of its most central
    vectors. ``vectors`` has columns ``grp`` and ``v``, an array of doubles.

    Starts from the coordinate-wise medians and repeats: measure all distances,
    keep the nearest ``CORE`` of each group, estimate anew.
    """
    medians = [F.percentile_approx(F.col("v")[i], 0.5, 1000).alias(f"m{i}") for i in range(_DIM)]
    start = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    estimates = vectors.groupBy("grp").agg(*medians).select(
        "grp", F.array(*(f"m{i}" for i in range(_DIM))).alias("centre"),
        F.lit(start).alias("precision"),
    )
    sums = [F.count("*").cast("double"), *(F.sum(F.col("v")[i]) for i in range(_DIM))]
    sums += [F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in _PAIRS]
    precision = F.arrow_udf(_precision, "array<double>")
    for _ in range(STEPS):
        measured = vectors.join(small_side(estimates), "grp").withColumn(
            "d", _distance(F.col("v"), F.col("centre"), F.col("precision"))
        )
        reach = measured.groupBy("grp").agg(F.percentile_approx("d", CORE, 1000).alias("reach"))
        core = measured.join(small_side(reach), "grp").filter("d <= reach")
        estimates = (
            core.groupBy("grp")
            .agg(F.array(*sums).alias("moments"))
            .select(
                "grp",
                F.transform(F.slice("moments", 2, _DIM), lambda x: x / F.col("moments")[0]).alias("centre"),
                precision("moments").alias("precision"),
            )
        )
    return estimates


def _groups() -> Column:
    """The groups of a document, from narrow to wide."""
    language = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    return F.array(F.to_json(F.struct("lang", "source")), language, F.lit(_EVERYTHING))


def group_estimates(vectors: DataFrame) -> DataFrame:
    """Per ``own``, the narrowest group, the robust estimates of the first of
    its ``groups`` that is large enough. ``vectors`` has columns ``groups`` and
    ``v``."""
    members = saved(vectors.select(F.explode("groups").alias("grp"), "v").distinct())
    large = members.groupBy("grp").count().filter((F.col("count") >= MIN_GROUP) | (F.col("grp") == _EVERYTHING))
    wider = vectors.select("groups").distinct().select(
        F.col("groups")[0].alias("own"), F.posexplode("groups").alias("width", "grp")
    )
    judges = saved(wider.join(small_side(large), "grp").groupBy("own").agg(F.min_by("grp", "width").alias("grp")))
    used = small_side(judges.select("grp").distinct())
    estimates = robust_estimates(members.join(used, "grp", "left_semi"))
    return judges.join(small_side(estimates), "grp").select("own", "centre", "precision")


def measured(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the struct ``row``, with their ``statistics`` and
    their ``groups``. Columns of any name fit into the struct."""
    statistics = F.arrow_udf(_statistics, _STATISTICS)(F.col("text").cast("binary"))
    return docs.select(F.struct("*").alias("row"), statistics.alias("statistics"), _groups().alias("groups"))


def judged(rows: DataFrame, out: str = "quality") -> DataFrame:
    """The documents of a saved table of :func:`measured` rows, with ``out`` as
    :func:`with_quality` adds it."""
    n, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    vector = F.array(*_vector("statistics"))
    vectors = saved(rows.filter(~failed).select("groups", vector.alias("v")).distinct())
    side = small_side(group_estimates(vectors).select(F.struct("own", "centre", "precision").alias("estimate")))
    found = rows.join(side, F.col("groups")[0] == F.col("estimate.own"), "left")
    distance = F.when(~failed, _distance(vector, F.col("estimate.centre"), F.col("estimate.precision")))
    verdict = ~failed & ~F.coalesce(distance > MAX_DISTANCE, F.lit(False))
    result = F.struct(
        F.col("statistics.*"), failed.alias("base_failed"), distance.alias("distance"), verdict.alias("kept")
    )
    return found.select("row.*", result.alias(out))


def with_quality(docs: DataFrame, out: str = "quality") -> DataFrame:
    """Add the struct ``out``: the text statistics, ``base_failed`` (a fixed
    rule rejects the document), ``distance`` (null where none was measured) and
    ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; null languages and
    sources count as values of their own. Copies of a text weigh once in the
    estimates and get the same verdict. Null and empty texts have no words and
    fail the fixed rules. A mean word length above 1,000 characters counts as
    1,000. Each text is measured once and saved with its statistics.
    """
    return judged(saved(measured(docs)), out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    rows = measured(docs).withColumn("row", F.col("row").dropFields("text"))
    return judged(saved(rows)).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.distance",
    )
