"""Dense-vector arithmetic on array<double> columns, folded left to right.

The left fold fixes the order of the floating-point additions, so results are
the same on every engine and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of a[i] * b[i]; NULL when either vector is missing or their lengths differ."""
    a, b = _c(a), _c(b)
    products = F.zip_with(a, b, lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Sum of (a[i] - b[i])^2; NULL when either vector is missing or their lengths differ."""
    a, b = _c(a), _c(b)
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def ordered_sum(values: str | Column) -> Column:
    """Sum of an array of doubles in ascending order: the same bits whatever the input order."""
    return F.aggregate(F.array_sort(_c(values)), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def to_double_array(features: str | Column) -> Column:
    return _c(features).cast("array<double>")
