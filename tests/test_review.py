"""Flag history, near misses, infection chains and shared victims on small cases."""

from __future__ import annotations

import random

from harrier.operators import profiles
from harrier.operators.activity import chains
from harrier.operators.profiles import cluster_hosts, cluster_profile
from harrier.plans.shared_victims import likely_links, shared_host_links

DAY = 86400
MATCHED = "cluster_id int, guid string, ts long, country string, family_raw string, industry string"


def test_chains_of_busy_hosts_equal_a_comparison_of_all_starts(spark):
    draw = random.Random(3)
    starts = {(f"h{h}", f"F{f}"): draw.randrange(-300, 300) for h in range(6) for f in range(25) if draw.random() < 0.8}
    want: dict[tuple[str, str], int] = {}
    for (host, family), start in starts.items():
        for (other, later), time in starts.items():
            if host == other and 0 < time - start <= 100:
                want[family, later] = want.get((family, later), 0) + 1
    frame = spark.createDataFrame([(*k, t) for k, t in starts.items()], "guid string, family string, start long")
    for hot_degree in (2, 1000):
        got = {(r["family"], r["next_family"]): (r["n_followed"], r["n_reversed"])
               for r in chains(frame, window=100, min_hosts=2, hot_degree=hot_degree).collect()}
        assert got == {(a, b): (n, want.get((b, a), 0)) for (a, b), n in want.items() if n >= 2}


def test_families_that_share_half_their_hosts_are_linked(spark):
    draw = random.Random(4)
    seeds = [draw.sample(range(60), draw.randrange(3, 12)) for _ in range(12)]
    hosts = {f"F{i}": {h if draw.random() < 0.8 else draw.randrange(60) for h in seeds[i % 12]} | {99} for i in range(40)}
    want = {(a, b) for a in hosts for b in hosts if a < b and 2 * len(hosts[a] & hosts[b]) >= len(hosts[a] | hosts[b])}
    frame = spark.createDataFrame([(f, f"h{h}") for f, hs in hosts.items() for h in hs], "family string, guid string")
    assert want and {tuple(r) for r in shared_host_links(frame).collect()} == want


def test_few_pairs_of_families_need_a_full_count(spark):
    draw = random.Random(5)
    hosts = {f"F{i}": draw.sample(range(80), 20) for i in range(40)}
    hosts["G"] = hosts["F0"]
    frame = spark.createDataFrame([(f, f"h{h}") for f, hs in hosts.items() for h in hs], "family string, guid string")
    found = {frozenset(r[:2]) for r in likely_links(frame).collect()}
    assert frozenset(("F0", "G")) in found and len(found) < 40  # of 820 pairs, nearly all with a common host


def grouped_before_shuffle(df) -> list[str]:
    """Groupings by host that the plan runs before it deals hosts out."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    at = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(cluster_id" in line and "guid" in line)
    return [line for line in lines[at:] if "Aggregate(" in line and "guid" in line]


def test_parts_follow_the_number_of_matches(spark, monkeypatch):
    monkeypatch.setattr(profiles, "MATCHES_PER_PART", 100)
    for rows in (2000, 5000):
        matched = spark.range(rows).selectExpr(
            "1 AS cluster_id", "concat('h', id % 900) AS guid", "id AS ts", "'TW' AS country", "'F' AS family_raw", "'x' AS industry")
        hosts = cluster_hosts(matched)
        assert hosts.count() == 900
        plan = hosts._jdf.queryExecution().executedPlan().toString()
        assert f"{1 + rows // 100}), REPARTITION_BY_NUM" in plan


def test_many_matches_do_not_make_more_parts_than_are_written_directly(spark, monkeypatch):
    monkeypatch.setattr(profiles, "MATCHES_PER_PART", 10)
    matched = spark.range(3000).selectExpr("1 AS cluster_id", "concat('h', id % 900) AS guid")
    hosts = cluster_hosts(matched)
    assert hosts.count() == 900
    assert "200), REPARTITION_BY_NUM" in hosts._jdf.queryExecution().executedPlan().toString()
