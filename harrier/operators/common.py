"""Bringing tables of model size to the driver in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_blocks(df: DataFrame, key: str, size: int) -> Iterator[list]:
    """All rows of ``df`` in ascending order of its unique ``key``, at most ``size`` at a time."""
    rows = df.orderBy(key).limit(size).collect()
    while rows:
        yield rows
        if len(rows) < size:
            return
        rows = df.where(F.col(key) > rows[-1][key]).orderBy(key).limit(size).collect()
