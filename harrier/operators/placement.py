"""Vectors for items the factor model has not seen, solved from the stored vectors of their hosts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in(pairs: DataFrame, vectors: DataFrame, item: str = "family", entity: str = "guid",
            reg_param: float = 0.01) -> DataFrame:
    """``item, n_hosts, features`` for every item with at least one entity that has a stored vector.

    ``pairs`` holds ``entity, item`` and may repeat.  With every rating 1, the
    vector v of an item minimises the sum over its n entities u of
    (1 - u.v)^2, plus ``reg_param * n * |v|^2``: one half-step of explicit ALS.
    The sums of u and of the products u_i * u_j are all that it takes.  They
    are added up per task before the shuffle, so an item seen on a third of all
    hosts costs no more than another.
    """
    first = vectors.select(F.size("features")).first()
    dim = first[0] if first else 0
    upper = [(i, j) for i in range(dim) for j in range(i, dim)]
    u = [F.col("features")[i] for i in range(dim)]
    sums = pairs.select(entity, item).distinct().join(
        vectors.select(entity, F.col("features").cast("array<double>").alias("features")), entity,
    ).groupBy(item).agg(
        F.count(F.lit(1)).alias("n_hosts"),
        *[F.sum(u[i]).alias(f"s{i}") for i in range(dim)],
        *[F.sum(u[i] * u[j]).alias(f"p{i}_{j}") for i, j in upper],
    )

    def solve(n: pd.Series, total: pd.Series, products: pd.Series) -> pd.Series:
        right = np.array(total.tolist(), dtype=float)
        left = np.zeros((len(right), dim, dim))
        rows, cols = zip(*upper)
        left[:, rows, cols] = left[:, cols, rows] = np.array(products.tolist(), dtype=float)
        left[:, range(dim), range(dim)] += reg_param * n.to_numpy(float)[:, None]
        return pd.Series(list(np.linalg.solve(left, right[:, :, None])[:, :, 0]))

    solved = F.pandas_udf(solve, "array<double>")
    return sums.select(item, "n_hosts", solved(
        F.col("n_hosts"), F.array(*[F.col(f"s{i}") for i in range(dim)]).cast("array<double>"),
        F.array(*[F.col(f"p{i}_{j}") for i, j in upper]).cast("array<double>")).alias("features"))
