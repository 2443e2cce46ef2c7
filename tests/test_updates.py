"""Jobs between full runs: placing families, refreshing and tracking clusters, looking ahead, chance and spread."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from harrier.config import PipelineConfig
from harrier.operators.placement import fold_in
from harrier.operators.recommend import top_unseen
from harrier.plans import campaigns, clustering, tuning, updates
from harrier.sources.tables import read_log_lines, read_table
from tests.oracle import duck


def test_folded_in_vectors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(4)
    hosts = rng.normal(0.3, 0.2, (60, 5))
    seen = {f"F{n}": rng.choice(60, n, replace=False) for n in (1, 2, 7, 60)}
    pairs = [(f"g{h}", f) for f, at in seen.items() for h in at] * 2 + [("unknown", "F1"), ("unknown", "LOST")]
    got = fold_in(spark.createDataFrame(pairs, "guid string, family string").repartition(7),
                  spark.createDataFrame([(f"g{i}", u.tolist()) for i, u in enumerate(hosts)], "guid string, features array<double>"))
    rows = {r["family"]: r for r in got.collect()}
    assert set(rows) == set(seen)
    for family, at in seen.items():
        # Least squares over the hosts, with the penalty as further rows.
        left = np.vstack([hosts[at], math.sqrt(0.01 * len(at)) * np.eye(5)])
        want = np.linalg.lstsq(left, np.concatenate([np.ones(len(at)), np.zeros(5)]), rcond=None)[0]
        assert rows[family]["n_hosts"] == len(at)
        np.testing.assert_allclose(rows[family]["features"], want, atol=1e-9)


def test_placed_families_are_the_established_ones_without_a_vector(spark, sf_medium):
    placed = updates.place_new_families(spark, sf_medium).collect()
    con = duck(sf_medium)
    want = con.execute(f"""
        SELECT e.family, count(DISTINCT h.guid) FROM ({clustering.FLAG_RARE_FAMILIES_SQL}) e
        JOIN (SELECT DISTINCT guid, {updates.family_sql()} AS family FROM detections) d ON d.family = e.family
        JOIN host_factors h ON h.guid = d.guid
        WHERE NOT e.ineligible AND e.family NOT IN (SELECT family FROM family_index JOIN family_factors USING (family_id))
        GROUP BY e.family""").fetchall()
    assert placed and sorted((r["family"], r["n_hosts"]) for r in placed) == sorted(want)
    centers = {i: np.array(c) for i, c in con.execute("SELECT cluster_id, center FROM kmeans_centers").fetchall()}
    for r in placed:
        distances = {i: ((np.array(r["features"]) - c) ** 2).sum() for i, c in centers.items()}
        assert r["sq_distance"] == pytest.approx(min(distances.values()), abs=1e-12)
        assert distances[r["cluster_id"]] == pytest.approx(r["sq_distance"], abs=1e-12)


@pytest.mark.parametrize("items_per_pass", [100, 4])
def test_best_unseen_items_equal_brute_force_with_ties(spark, items_per_pass):
    rng = np.random.default_rng(2)
    hosts, items = rng.integers(0, 3, (40, 2)), rng.integers(0, 3, (11, 2))  # few distinct scores
    seen = sorted({(int(h), int(i)) for h, i in rng.integers(0, (40, 11), (150, 2))} | {(0, i) for i in range(9)})
    got = top_unseen(
        spark.createDataFrame([(f"g{i}", v.tolist()) for i, v in enumerate(hosts.astype(float))], "guid string, features array<double>"),
        spark.createDataFrame([(3 * i, f"F{i}", v.tolist()) for i, v in enumerate(items.astype(float))],
                              "family_id long, family string, features array<double>"),
        spark.createDataFrame([(f"g{h}", 3 * i) for h, i in seen], "guid string, family_id long"), 5,
        items_per_pass=items_per_pass)
    want = []
    for h, u in enumerate(hosts):
        free = sorted((-int(u @ items[i]), i) for i in range(11) if (h, i) not in seen)[:5]
        want += [(f"g{h}", rank, 3 * i, f"F{i}", float(-s)) for rank, (s, i) in enumerate(free, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def report(spark, clusters: dict):
    rows = [(i, [(name, 3) for name in names]) for i, names in clusters.items()]
    return spark.createDataFrame(rows, "cluster_id int, members array<struct<family:string,support:long>>")


def test_clusters_are_followed_through_splits_merges_and_losses(spark):
    old = report(spark, {1: ["A", "B", "C", "D"], 2: ["E", "F"], 3: ["G", "G", ""], 4: ["X", "Y"], 5: [""]})
    new = report(spark, {10: ["A", "B"], 11: ["C", "D"], 12: ["E", "F", "G"], 13: ["N", "O"]})
    got = {(r["old_cluster_id"], r["new_cluster_id"]): tuple(r)[2:] for r in updates.match_reports(old, new).collect()}
    assert got == {
        (1, 10): (2, 2, 0, 0.5, True), (1, 11): (2, 2, 0, 0.5, False),  # a split; the tie goes to the smaller id
        (2, 12): (2, 0, 1, 2 / 3, True), (3, 12): (1, 0, 2, 1 / 3, True),  # a merge
        (4, None): (0, 2, 0, 0.0, False), (5, None): (0, 0, 0, 0.0, False), (None, 13): (0, 0, 2, 0.0, False),
    }


def test_chance_of_confinement_is_exact_and_finite(spark):
    people = [("country", c, f"g{c}{i}") for c, n in (("TW", 5), ("US", 3), ("JP", 2)) for i in range(n)]
    population = spark.createDataFrame(people + people[:4], "kind string, value string, guid string")
    hosts = spark.createDataFrame([("country", m, m) for m in (1, 2, 9, 40_000_000)], "kind string, cluster_id int, m long")
    got = {r["cluster_id"]: r["log10_chance"] for r in campaigns.chance_of_one_value(hosts, population).collect()}
    for m in (1, 2, 9):
        exact = sum(Fraction(n, 10) ** m for n in (5, 3, 2))
        assert got[m] == pytest.approx(math.log10(exact), abs=1e-12)
    assert got[40_000_000] == pytest.approx(40_000_000 * math.log10(0.5))


def test_family_spread_credits_every_member_that_ties(spark):
    # Made-up evidence: on g1 both members come first together, on g2 only B does.
    day = 86400
    rows = [(1, "g1", 5, "A.X"), (1, "g1", 5, "B.X"), (1, "g2", day + 9, "A.X"), (1, "g2", day + 1, "B.X"),
            (1, "g3", 7, "AB.Y"), (1, "g3", 7, "AB.Y"), (2, "g1", 1, "A.X")]
    evidence = spark.createDataFrame(rows, "cluster_id int, guid string, ts long, family_raw string")
    members = spark.createDataFrame([(1, "A"), (1, "B"), (1, ""), (2, "A")], "cluster_id int, member string")
    got = sorted(map(tuple, campaigns.family_spread(evidence, members).collect()))
    assert got == [(1, "A", 0, 3, 2, 2, 2, 2), (1, "A", 1, 1, 1, 1, 3, 0), (1, "B", 0, 3, 2, 2, 2, 2),
                   (1, "B", 1, 1, 1, 1, 3, 1), (2, "A", 0, 1, 1, 1, 1, 1)]


def test_refresh_is_the_same_strict_lenient_and_restarted(spark, sf_medium, scratch, monkeypatch):
    found = updates.refresh_campaigns(spark, sf_medium, f"{scratch}/lenient").orderBy("cluster_id").collect()
    assert any(r["n_new"] for r in found) and any(r["is_flagged"] for r in found)
    assert all(r["members"] == sorted(r["members"]) and len(r["members"]) >= 2 for r in found)

    with pytest.raises(Exception, match="malformed"):
        updates.refresh_campaigns(spark, sf_medium, f"{scratch}/strict", PipelineConfig(on_malformed="fail"))
    clean = f"{scratch}/clean_lines"
    lines = read_log_lines(spark, sf_medium)
    from harrier.sources.logs import with_parse

    with_parse(lines).where("reason IS NULL").select("log_file", "line_no", "line").write.parquet(clean)
    strict = updates.run_refresh(spark, sf_medium, spark.read.parquet(clean), f"{scratch}/clean", PipelineConfig(on_malformed="fail"))
    profile = spark.read.parquet(strict["refresh_report"]["profile"]).orderBy("cluster_id").collect()
    assert [tuple(r) for r in profile] == [(r["cluster_id"], *tuple(r)[4:]) for r in found]
    with pytest.raises(ValueError, match="another input"):
        updates.run_refresh(spark, sf_medium, spark.read.parquet(clean), f"{scratch}/lenient")

    # Stopped in the last stage, then run again: the first two stages are read back, not repeated.
    with monkeypatch.context() as m:
        m.setattr(updates, "match_clusters", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            updates.refresh_campaigns(spark, sf_medium, f"{scratch}/stopped")
        m.undo()
        m.setattr(updates, "place_families", lambda *a: 1 / 0)
        again = updates.refresh_campaigns(spark, sf_medium, f"{scratch}/stopped").orderBy("cluster_id").collect()
    assert [tuple(r)[:3] for r in again] == [tuple(r)[:3] for r in found]
    hosts = spark.read.parquet(updates.run_refresh(spark, sf_medium, lines, f"{scratch}/lenient")["refresh_report"]["hosts"])
    counted = {r["cluster_id"]: r["count"] for r in hosts.groupBy("cluster_id").count().collect()}
    assert counted == {r["cluster_id"]: r["n_hosts"] for r in found if r["is_flagged"]}


def test_more_clusters_fit_better_and_flag_no_more_than_they_report(spark, sf_medium):
    rows = {r["families_per_cluster"]: r for r in tuning.cluster_count_search(spark, sf_medium).collect()}
    vectors = read_table(spark, sf_medium, "family_factors")
    n = vectors.count()
    x = np.array([r["features"] for r in vectors.collect()])
    assert {f: r["k"] for f, r in rows.items()} == {f: math.ceil(n / f) for f in (2, 4, 8, 16, 32)}
    for r in rows.values():
        c = np.array(r["centers"])
        assert 1 <= len(c) <= r["k"] and r["n_flagged"] <= r["n_reported"]
        assert r["cost"] == pytest.approx(((x[:, None] - c) ** 2).sum(2).min(1).sum())
        assert r["cost"] <= ((x - x.mean(0)) ** 2).sum() + 1e-9
    assert rows[2]["cost"] <= rows[32]["cost"] and any(r["n_reported"] for r in rows.values())
