"""Bucketing years into periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_of(year: Column | str, years: int | Column = 10) -> Column:
    """``(year div years) * years`` as INT, truncating toward zero like integer
    division: year -45 falls in decade -40, year 1999 in 1990.

    Computed as ``year - year % years``; Spark's ``%`` keeps the sign of the
    dividend, which gives exactly the truncating bucket. ``years`` may be a
    literal or a column, so one plan can bucket rows by several period lengths.
    """
    y = (F.col(year) if isinstance(year, str) else year).cast("bigint")
    n = (F.lit(years) if isinstance(years, int) else years).cast("bigint")
    return (y - y % n).cast("int")
