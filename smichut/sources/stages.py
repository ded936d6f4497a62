"""Saved job stages and the text report.

A stage (``counts``, ``scores`` or ``collocations``) is written partitioned by
its period column, either as Parquet (``fmt="parquet"``, the default) or as
tab-separated text (``fmt="tsv"``). Writes go to a fresh attempt folder that is
renamed into place once Spark has committed it, so a reader never sees a
half-written stage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smichut.functions.scores import report_line
from smichut.sources import schemas, storage

FORMATS = ("parquet", "tsv")

# Tab-separated text that reads back byte for byte: no trimming of words,
# RFC-style quote doubling, and NULL written as \N (so an empty word stays
# distinct from NULL).
_TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty word is written as a quoted empty field, which reads back as "".
_TSV_WRITE = {**_TSV_OPTIONS, "emptyValue": '""'}
_TSV_READ = {**_TSV_OPTIONS, "mode": "FAILFAST"}


def _writer(df: DataFrame, fmt: str, partition_by: tuple[str, ...]):
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        return w.format("parquet")
    if fmt == "tsv":
        return w.format("csv").options(**_TSV_WRITE)
    raise ValueError(f"fmt must be one of {FORMATS}, not {fmt!r}")


def write_stage(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = ("decade",),
    origin: str | None = None,
    regroup: bool = True,
) -> str:
    """Write a stage atomically and return its path. ``origin`` stands for what
    made the stage (see :func:`origin_of`) and is kept with it.

    Rows are brought together by period before the write, so the number of
    files does not grow with tasks times periods. Adaptive execution puts small
    periods in one task and splits large ones over several. Where the columns of
    ``partition_by`` have a few values only, ``regroup=False`` saves the shuffle.
    """
    spark = df.sparkSession
    if partition_by and regroup:
        df = df.hint("rebalance", *partition_by)
    attempt = storage.attempt_path(path)
    _writer(df, fmt, partition_by).save(attempt)
    _publish(spark, attempt, path, origin)
    return path


def _publish(spark: SparkSession, attempt: str, path: str, origin: str | None) -> None:
    if origin:
        storage.touch(spark, f"{attempt}/_made_by-{origin}")
    storage.publish(spark, attempt, path)


def origin_of(*parts: object) -> str:
    """A digest of what makes a stage: parameters, and the tables it is
    computed from, with their files' names, sizes and times of change."""
    told = []
    for part in parts:
        if isinstance(part, DataFrame):
            files = storage.described_files(part.sparkSession, part.inputFiles())
            plan = part._jdf.queryExecution().analyzed().canonicalized().toString()
            told.append((files or part.semanticHash(), plan))
        else:
            told.append(part)
    return hashlib.sha256(repr(told).encode()).hexdigest()[:32]


def read_stage(
    spark: SparkSession,
    path: str,
    stage: str | T.StructType,
    fmt: str = "parquet",
    period_col: str = "decade",
) -> DataFrame:
    """Reload a saved stage with its declared schema, columns in schema order."""
    schema = schemas.STAGES[stage] if isinstance(stage, str) else stage
    if period_col != "decade":
        schema = T.StructType(
            [T.StructField(period_col if f.name == "decade" else f.name, f.dataType) for f in schema]
        )
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "tsv":
        df = spark.read.schema(schema).options(**_TSV_READ).csv(path)
    else:
        raise ValueError(f"fmt must be one of {FORMATS}, not {fmt!r}")
    return df.select(*[f.name for f in schema])


def stage_is_complete(spark: SparkSession, path: str, origin: str | None = None) -> bool:
    """True when the stage folder holds a committed write, made from ``origin``
    if that is given."""
    if origin and not storage.exists(spark, f"{path.rstrip('/')}/_made_by-{origin}"):
        return False
    return storage.is_committed(spark, path)


def report_lines(collocations: DataFrame, period_col: str = "decade") -> DataFrame:
    """The report rows: period, rank and ``value = period<TAB>npmi w1 w2``."""
    p = F.col(period_col)
    return collocations.select(
        p,
        F.col("rank"),
        report_line(p, F.col("npmi"), F.col("w1"), F.col("w2")).alias("value"),
    )


def write_report(
    collocations: DataFrame, path: str, period_col: str = "decade", origin: str | None = None
) -> str:
    """Write the text report: one UTF-8 line per selected pair, ordered by
    period and rank.

    The input holds at most k rows per period, so it is written as one sorted
    file.
    """
    spark = collocations.sparkSession
    lines = (
        report_lines(collocations, period_col)
        .repartition(1)
        .sortWithinPartitions(period_col, "rank")
        .select("value")
    )
    attempt = storage.attempt_path(path)
    lines.write.mode("errorifexists").text(attempt)
    _publish(spark, attempt, path, origin)
    return path
