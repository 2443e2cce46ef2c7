"""Properties checked against brute force: ids, splits, late lines, co-occurrence, sketches."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from harrier.operators import activity, interactions as ix, sketches
from harrier.plans.logs import late_lines
from harrier.sources.tables import read_detections


def test_split_is_stable_and_near_eighty_percent(spark, sf_medium):
    d = read_detections(spark, sf_medium)
    pairs = ix.infection_counts(d)
    a = {(r["guid"], r["family"]): r["split"] for r in ix.assign_split(pairs, 42, 0.8).collect()}
    b = {(r["guid"], r["family"]): r["split"] for r in ix.assign_split(ix.infection_counts(d.repartition(7)), 42, 0.8).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert len(a) >= 1000 and 0.78 <= share <= 0.82
    total = pairs.agg(F.sum("n_detections")).first()[0]
    assert total == d.count()


def test_late_lines_match_a_sequential_scan(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a.log", "b.log"):
        for n in range(1, 60):
            rows.append((f, n, rng.choice([rng.randint(0, 50), 100 + n, 0])))
    df = spark.createDataFrame(rows, "log_file string, line_no long, ts long")
    expected = set()
    for f in ("a.log", "b.log"):
        top = None
        for _, n, ts in sorted(r for r in rows if r[0] == f):
            if top is not None and ts < top:
                expected.add((f, n, ts, top, top - ts))
            top = ts if top is None else max(top, ts)
    for chunk in (4, 1000):
        got = {tuple(r) for r in late_lines(df, chunk_lines=chunk).collect()}
        assert got == expected


def test_cooccurrence_matches_brute_force_with_a_split_hot_host(spark):
    rng = random.Random(3)
    fams = [f"F{i}" for i in range(12)]
    rows = [("hot", f, "x", 1) for f in fams]  # one gateway host that sees every family
    for h in range(30):
        for f in rng.sample(fams, rng.randint(1, 4)):
            rows += [(f"h{h}", f, "x", 1)] * rng.randint(1, 3)
    df = spark.createDataFrame(rows, "guid string, family string, family_raw string, ts long")
    hosts: dict[str, set] = {}
    for g, f, _, _ in rows:
        hosts.setdefault(g, set()).add(f)
    brute = Counter()
    for fs in hosts.values():
        for a, b in itertools.combinations(sorted(fs), 2):
            brute[(a, b)] += 1
    expected = {(a, b, n) for (a, b), n in brute.items() if n >= 2}
    for hot_degree in (3, 1000):
        got = {tuple(r) for r in activity.cooccurrence(df, 2, hot_degree).collect()}
        assert got == expected


def test_heavy_hitters_bounds(spark, odd_dir):
    fams = ix.with_family(read_detections(spark, odd_dir)).repartition(5)
    n = fams.count()
    exact = {r["family"]: r["count"] for r in fams.groupBy("family").count().collect()}
    got = {r["family"]: r["est"] for r in sketches.heavy_values(fams, "family", 0.01, 0.001).collect()}
    for f, c in exact.items():
        if c >= 0.01 * n:
            assert f in got
    for f, e in got.items():
        assert exact[f] >= 0.009 * n and abs(e - exact[f]) <= 0.001 * n
    # Tracking fewer values than there are widens the error, but within its bound.
    assert len(exact) > 20
    for r in sketches.heavy_values(fams, "family", 0.5, 0.4 + 0.01).collect():
        assert abs(r["est"] - exact[r["family"]]) <= 0.21 * n


def test_approx_support_and_quantiles(spark, odd_dir):
    fams = ix.with_family(read_detections(spark, odd_dir))
    exact = {r["family"]: r["s"] for r in fams.groupBy("family").agg(F.count_distinct("guid").alias("s")).collect()}
    for r in sketches.approx_support(fams).collect():
        assert abs(r["approx_support"] - exact[r["family"]]) <= max(2, 0.05 * exact[r["family"]])
    counts = ix.infection_counts(fams)
    values = sorted(r[0] for r in counts.select("n_detections").collect())
    m = len(values)
    qs = sketches.pair_count_quantiles(counts, (0.5, 0.9, 0.99, 0.999)).collect()
    assert [r["value"] for r in qs] == sorted(r["value"] for r in qs)
    for r in qs:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert min(abs(k - r["quantile"] * m) for k in ranks) <= 0.01 * m


def test_stored_dictionary_versions(spark, scratch):
    from harrier.plans.interactions import extend_stored_dictionary
    from harrier.sources import versioned

    root = f"{scratch}/dict"
    base = spark.createDataFrame([("TROJ_A", 0), ("BKDR_B", 1)], "family string, family_id long")
    versioned.commit_version(base, root, 1)
    det = spark.createDataFrame([("g", 1, "TW", "TROJ_A.X", "-"), ("g", 2, "TW", "WORM_C.Y", "-")],
                                "guid string, ts long, country string, family_raw string, industry string")
    got = {r["family"]: (r["family_id"], r["is_new"]) for r in extend_stored_dictionary(spark, root, det).collect()}
    assert got == {"TROJ_A": (0, False), "BKDR_B": (1, False), "WORM_C": (2, True)}
    assert versioned.latest_version(spark, root)[0] == 2
    # A write that never completes (no _SUCCESS) does not replace the current version.
    import os
    os.makedirs(f"{root}/v000000000003-deadbeef", exist_ok=True)
    assert versioned.latest_version(spark, root)[0] == 2
    again = {r["family"]: r["family_id"] for r in extend_stored_dictionary(spark, root, det).collect()}
    assert again == {k: v[0] for k, v in got.items()}
