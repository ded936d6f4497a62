"""Strict integer parsing of text fields: an optional sign and ASCII digits.

Spark's casts alone also accept surrounding spaces and, in some modes, decimal
points; the pattern check keeps the accepted syntax exact and ``try_cast``
turns out-of-range values into NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"


def _parse(col: Column, sql_type: str) -> Column:
    return F.when(col.rlike(_INTEGER), col.try_cast(sql_type))


def parse_int(col: Column) -> Column:
    """INT value of a strictly integral field, NULL when malformed or out of range."""
    return _parse(col, "int")


def parse_long(col: Column) -> Column:
    """BIGINT value of a strictly integral field, NULL when malformed or out of range."""
    return _parse(col, "bigint")
