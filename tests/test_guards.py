"""Guards: unforced broadcasts and driver collections, and inputs a form cannot hold."""

from __future__ import annotations

import pytest

from harrier.operators.clustering import assign_to_centers
from harrier.operators.common import ordered_blocks
from harrier.plans.campaigns import match_cluster_detections
from harrier.sources import stores


def test_matching_leaves_the_broadcast_to_the_planner(spark, sf_small):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = match_cluster_detections(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_blocks_hold_all_rows_in_order(spark):
    blocks = list(ordered_blocks(spark.range(9).repartition(3), "id", 4))
    assert [[r["id"] for r in b] for b in blocks] == [[0, 1, 2, 3], [4, 5, 6, 7], [8]]
    assert [len(b) for b in ordered_blocks(spark.range(4), "id", 4)] == [4]
    assert not list(ordered_blocks(spark.range(0), "id", 4))


def test_any_number_of_centers_is_searched(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    cents = rng.integers(0, 9, (700, 3)).astype(float)  # many equal centres, so ties matter
    vecs = rng.random((200, 3)) * 9
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "k long, features array<double>")
    centers = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(cents)], "cluster_id int, center array<double>")
    got = {r["k"]: r["cluster_id"] for r in assign_to_centers(vectors, centers, "k", centers_per_pass=150).collect()}
    want = ((vecs[:, None] - cents) ** 2).sum(2).argmin(1)
    assert [got[i] for i in range(200)] == want.tolist()


def test_assignment_rejects_vectors_of_another_length(spark):
    vecs = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "family_id long, features array<double>")
    cents = spark.createDataFrame([(0, [0.0, 0.0])], "cluster_id int, center array<double>")
    with pytest.raises(Exception, match="must have 2 values"):
        assign_to_centers(vecs, cents, "family_id").collect()


def test_text_forms_refuse_what_they_cannot_hold(spark, scratch):
    # Made-up rows: a host id with a comma and a family name with a line break.
    counts = spark.createDataFrame([("G,1", "A", 1)], "guid string, family string, n_detections long")
    with pytest.raises(ValueError):
        stores.write_counts_text(counts, f"{scratch}/c")
    idx = spark.createDataFrame([("A\nB", 0)], "family string, family_id long")
    with pytest.raises(ValueError):
        stores.write_index_text(idx, f"{scratch}/i")
