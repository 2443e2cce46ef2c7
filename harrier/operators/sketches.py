"""Bounded-memory estimates: distinct hosts, heavy families, quantiles of pair counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_support(fams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per family, with exact row counts."""
    return fams.groupBy("family").agg(
        F.approx_count_distinct("guid", rsd).alias("approx_support"), F.count(F.lit(1)).alias("n_detections")
    )


def heavy_values(df: DataFrame, col: str, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """``col, est``: values with at least ``min_share`` of the rows, estimated within ``slack / 2`` of all rows.

    Spark's frequent-items sketch errs by at most 3.5 rows in as many as it
    tracks, so tracking 8 / slack values is enough.  Reporting estimates from
    ``min_share - slack / 2`` keeps every value at ``min_share`` and none below
    ``min_share - slack``.
    """
    least = min_share - slack / 2
    counted = df.where(F.col(col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(col), F.lit(math.ceil(1 / (min_share - slack))), F.lit(math.ceil(8 / slack))).alias("top"),
        F.count(F.lit(1)).alias("total"))
    return counted.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= least * F.col("total")).select(
        F.col("t.item").alias(col), F.col("t.count").alias("est"))


def pair_count_quantiles(counts: DataFrame, quantiles: tuple[float, ...], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error 1/accuracy) of ``n_detections``."""
    row = counts.agg(F.percentile_approx("n_detections", list(quantiles), accuracy).alias("q")).first()
    spark = counts.sparkSession
    values = row["q"] or [None] * len(quantiles)
    return spark.createDataFrame(
        [(float(q), None if v is None else int(v)) for q, v in zip(quantiles, values)], "quantile double, value bigint"
    )
