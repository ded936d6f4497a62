"""Row-set comparison of a Spark result with a SQL statement of it run in DuckDB."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

from tests.conftest import duck

TOLERANCE = 1e-9


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def assert_same_rows(spark_df, sql: str, sf_dir: str) -> int:
    """Compare a Spark DataFrame with the rows of ``sql``; return the row count."""
    con = duck(sf_dir)
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_same(x, y) for x, y in zip(a, e)), (a, e)
    return len(actual)
