"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, stem: str) -> str:
    """``stem`` after as many underscores, one or more, as it takes to differ from
    all columns of ``df``. Upper and lower case count as equal."""
    taken = {column.lower() for column in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name
