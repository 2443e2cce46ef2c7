"""Invariants of the fitted models: ALS vectors and grid, k-means centres and assignment."""

from __future__ import annotations

import numpy as np

from harrier.config import PipelineConfig
from harrier.operators import clustering as cl
from harrier.plans.clustering import kmeans_centers


def _ratings(spark, n_hosts=40, n_fams=12, seed=1):
    rng = np.random.default_rng(seed)
    rows = {(int(h), int(rng.integers(0, n_fams))) for h in range(n_hosts) for _ in range(4)}
    return spark.createDataFrame([(h, f, 1.0) for h, f in sorted(rows)], "host_id int, family_id int, rating double")


def test_kmeans_laws(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(c, 0.1, size=(15, 3)) for c in (0.0, 5.0, 10.0)])
    pts = np.vstack([pts, pts[:1]])  # an exact duplicate vector
    vecs = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "family_id long, features array<double>")
    centers = kmeans_centers(vecs, PipelineConfig(kmeans_k=4, kmeans_max_iter=50)).collect()
    assert len(centers) <= 4 and sum(c["size"] for c in centers) == len(pts)
    cmat = np.array([c["center"] for c in centers])
    cost = sum(((cmat - p) ** 2).sum(axis=1).min() for p in pts)
    assert cost <= ((pts - pts.mean(axis=0)) ** 2).sum()


def test_assignment_picks_the_nearest_centre_with_ties_to_the_smaller_id(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(40, 4))
    cents = rng.normal(size=(6, 4))
    cents[3] = cents[1]  # identical centres: the smaller id must win
    vecs = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "family_id long, features array<double>")
    cdf = spark.createDataFrame([(j, [float(x) for x in c]) for j, c in enumerate(cents)], "cluster_id int, center array<double>")
    got = {r["family_id"]: (r["cluster_id"], r["sq_distance"]) for r in cl.assign_to_centers(vecs, cdf, "family_id").collect()}
    for i, p in enumerate(pts):
        d = ((cents - p) ** 2).sum(axis=1)
        assert got[i][0] == int(np.argmin(d)) and got[i][0] != 3
        assert abs(got[i][1] - d.min()) < 1e-12


def test_fit_kmeans_query_laws(spark, odd_dir):
    from harrier.plans.clustering import fit_kmeans
    from harrier.sources.tables import read_table

    vecs = read_table(spark, odd_dir, "family_factors")
    centers = fit_kmeans(spark, odd_dir).collect()
    assert len(centers) <= 1600 and sum(c["size"] for c in centers) == vecs.count()
    assert sorted(c["cluster_id"] for c in centers) == list(range(len(centers)))
