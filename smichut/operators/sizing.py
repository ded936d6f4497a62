"""Size-checked side tables.

Per-period tables (corpus totals, summed scores) and stop lists are tiny, but
their size is a property of the data, not of the code. ``small_side``
materializes such a table once in the session's reliable checkpoint folder,
counts it, and hints a broadcast join only when the count is within bounds;
above the bound the caller gets a plain table and Spark plans a shuffle join.
Checkpointing also cuts the lineage, so a lost executor never recomputes the
corpus scan behind the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smichut.sources import storage

# Rows below which a side table is broadcast. A per-period table has one row
# per period, a stop list one row per word; both stay far below this.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Save ``df`` and return it broadcast-hinted if it has at most
    ``max_rows`` rows, else unhinted."""
    table = saved(df)
    if table.count() <= max_rows:
        return F.broadcast(table)
    return table


# Folders of the tables saved in the current block of `temporary_tables`.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`saved` writes inside the block when it
    ends. Write results out before that: lazy ones still read those tables."""
    made: list[str] = []
    outer = _TEMPORARY.set(made)
    try:
        yield
    finally:
        _TEMPORARY.reset(outer)
        for path in made:
            storage.remove(spark, path)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the session's
    checkpoint folder and return the table read back.

    Used where one intermediate feeds several later passes, so that the scan
    and shuffles behind it run once and survive executor loss. Parquet keeps
    the rows columnar and compressed and gives the optimizer the table's real
    size.
    """
    from smichut.plans.workspace import run_dir

    spark = df.sparkSession
    path = run_dir(spark, "saved")
    made = _TEMPORARY.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_in_order(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint, keeping its partitions
    and the row order within each one (a table read back from files would
    regroup them)."""
    from smichut.plans.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
