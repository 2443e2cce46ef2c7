"""The items a factor model rates highest for each entity, among those it does not have yet."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrier.operators.common import ordered_blocks


def top_unseen(entities: DataFrame, items: DataFrame, seen: DataFrame, n: int = 10, entity: str = "guid",
               item_id: str = "family_id", item: str = "family", items_per_pass: int = 50_000,
               chunk_cells: int = 4_000_000) -> DataFrame:
    """``entity, rank, item_id, item, score``: the ``n`` best items of every entity that it has not been seen with.

    ``entities`` is ``entity, features``, ``items`` is ``item_id, item,
    features`` with unique ids, ``seen`` is ``entity, item_id`` without repeats.
    Scores are dot products; equal ones go by ascending id.  Entities stream
    past a block of items, and only their best ones leave the task, so the
    scores of all pairs are never stored.
    """
    known = seen.groupBy(entity).agg(F.collect_list(F.col(item_id).cast("long")).alias("_seen"))
    rows = entities.select(entity, F.col("features").cast("array<double>").alias("_v")).join(known, entity, "left")
    stored = items.select(F.col(item_id).cast("long"), item, F.col("features").cast("array<double>"))
    best = [rows.mapInPandas(_best_of_block(block, n, entity, item_id, item, chunk_cells),
                             f"{entity} string, rank int, {item_id} long, {item} string, score double")
            for block in ordered_blocks(stored, item_id, items_per_pass)]
    if not best:
        return entities.sparkSession.createDataFrame(
            [], f"{entity} string, rank int, {item_id} long, {item} string, score double")
    if len(best) == 1:
        return best[0]
    order = Window.partitionBy(entity).orderBy(F.desc("score"), item_id)
    return reduce(DataFrame.union, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _best_of_block(block: list, n: int, entity: str, item_id: str, item: str, chunk_cells: int):
    ids = np.array([r[item_id] for r in block], dtype=np.int64)
    names = np.array([r[item] for r in block], dtype=object)
    matrix = np.array([r["features"] for r in block], dtype=float).T.copy()
    step = max(1, chunk_cells // len(ids))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch[start : start + step]
                vectors = np.array(part["_v"].tolist(), dtype=float)
                # Added position by position, left to right, so scores carry the same bits as a sequential fold.
                scores = np.zeros((len(part), len(ids)))
                for j, values in enumerate(matrix):
                    scores += vectors[:, j : j + 1] * values
                for row, seen in enumerate(part["_seen"]):
                    if seen is not None:
                        at = np.searchsorted(ids, seen)
                        at[at == len(ids)] = 0
                        scores[row, at[ids[at] == seen]] = -np.inf
                line = np.arange(len(part))
                for rank in range(1, min(n, len(ids)) + 1):
                    top = np.argmax(scores, axis=1)  # the first maximum: the smallest id among equals
                    score = scores[line, top]
                    left = np.flatnonzero(score > -np.inf)
                    yield pd.DataFrame({entity: part[entity].to_numpy()[left], "rank": rank, item_id: ids[top[left]],
                                        item: names[top[left]], "score": score[left]})
                    scores[line, top] = -np.inf

    return best
