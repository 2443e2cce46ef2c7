"""Assigning vectors to centres and turning clusters into the ranked report."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrier.functions.vectors import ordered_sum
from harrier.operators.common import ordered_blocks

ASSIGNMENT_SCHEMA = "cluster_id int, sq_distance double"


def assign_to_centers(vectors: DataFrame, centers: DataFrame, key: str, features: str = "features",
                      centers_per_pass: int = 100_000, chunk_cells: int = 4_000_000) -> DataFrame:
    """``key, cluster_id, sq_distance`` to the nearest centre for every vector.

    Centres are shipped to every task and vectors stream through
    ``mapInPandas`` in Arrow batches, with no cross join and no shuffle.  More
    than ``centers_per_pass`` centres are shipped in blocks: each pass hands
    every vector on with its nearest centre so far.  On an exact tie the
    smaller ``cluster_id`` wins.
    """
    src = vectors.select(key, F.col(features).cast("array<double>").alias("_v"))
    key_type = src.schema[key].dataType.simpleString()
    best = src.withColumns({"cluster_id": F.lit(0), "sq_distance": F.lit(float("inf"))})
    found = False
    for rows in ordered_blocks(centers.select("cluster_id", F.col("center").cast("array<double>")), "cluster_id",
                               centers_per_pass):
        found = True
        best = best.mapInPandas(nearest_center(key, rows, chunk_cells),
                                f"{key} {key_type}, _v array<double>, {ASSIGNMENT_SCHEMA}")
    if not found:
        raise ValueError("no cluster centres")
    return best.drop("_v")


def nearest_center(key: str, rows: list, chunk_cells: int):
    """A function for ``mapInPandas`` that replaces the nearest centre so far where one of ``rows`` is nearer."""
    ids = np.array([r["cluster_id"] for r in rows], dtype=np.int32)
    cmat = np.array([r["center"] for r in rows], dtype=float)
    dim = cmat.shape[1]
    step = max(1, chunk_cells // len(ids))

    # The closure references only numpy and pandas, so executors need no copy of this package.
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def nearest(block, centers):
            # Sum squared differences position by position, left to right, so the
            # distances carry the same bits as a sequential fold.
            dist = np.zeros((block.shape[0], centers.shape[0]))
            for j in range(centers.shape[1]):
                diff = block[:, j : j + 1] - centers[None, :, j]
                dist += diff * diff
            idx = np.argmin(dist, axis=1)  # first minimum: the smaller cluster id on a tie
            return idx, dist[np.arange(block.shape[0]), idx]

        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.array([np.asarray(v, dtype=float) for v in pdf["_v"]])
            if mat.ndim != 2 or mat.shape[1] != dim:
                raise ValueError(f"vectors must have {dim} values to match the centres")
            cid, sq = pdf["cluster_id"].to_numpy(np.int32).copy(), pdf["sq_distance"].to_numpy(float).copy()
            for s in range(0, len(pdf), step):
                idx, d = nearest(mat[s : s + step], cmat)
                nearer = np.flatnonzero(d < sq[s : s + step])
                cid[s + nearer], sq[s + nearer] = ids[idx[nearer]], d[nearer]
            yield pd.DataFrame({key: pdf[key].values, "_v": pdf["_v"].values, "cluster_id": cid, "sq_distance": sq})

    return assign


def clean_members(members: DataFrame, min_size: int = 1, cluster: str = "cluster_id") -> DataFrame:
    """Members of the clusters that have none ineligible and at least ``min_size`` in all.

    Sizes are counted first, so only the members of clusters that can be
    reported are ever brought together.
    """
    kept = members.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ineligible")).alias("bad")
    ).where((F.col("bad") == 0) & (F.col("n") >= min_size))
    return members.join(kept.select(cluster), cluster, "left_semi")


def summarize_clusters(members: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """One row per cluster: ``size, sse, members, n_ineligible``.

    ``members`` holds ``cluster_id, family, support, sq_distance, ineligible``.
    Each cluster's members are collected once (the member list is part of the
    report, so this is bounded by the output itself); the list is sorted by
    family and ``sse`` adds the distances in ascending order, so the result
    does not depend on partitioning.
    """
    collected = members.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.struct(
            F.col("family"), F.col("support").cast("long").alias("support"), F.col("sq_distance").alias("d")
        ))).alias("_m"),
        F.count_if(F.col("ineligible")).cast("long").alias("n_ineligible"),
    )
    return collected.select(
        cluster,
        "size",
        ordered_sum(F.transform("_m", lambda m: m["d"])).alias("sse"),
        F.transform("_m", lambda m: F.struct(m["family"].alias("family"), m["support"].alias("support"))).alias("members"),
        "n_ineligible",
    )


def drop_tainted(summary: DataFrame) -> DataFrame:
    """Clusters with no ineligible member, whole."""
    return summary.where(F.col("n_ineligible") == 0)


def drop_singletons(summary: DataFrame, min_size: int = 2) -> DataFrame:
    return summary.where(F.col("size") >= min_size)


def rank_clusters(summary: DataFrame, min_size: int = 2) -> DataFrame:
    """Clean clusters of ``min_size`` or more, ranked by ascending ``sse`` (ties by id).

    At most k rows, so the ranking window runs on one small partition.
    """
    kept = drop_singletons(drop_tainted(summary), min_size)
    w = Window.orderBy(F.col("sse").asc(), F.col("cluster_id").asc())
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))
