"""Plan shape: pruned scans, no Python in JVM-only queries, no nested-loop or cartesian joins."""

from __future__ import annotations

from harrier.plans import activity, campaigns, interactions, logs
from harrier.sources.tables import read_detections


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = _plan(interactions.family_support(spark, odd_dir))
    assert "ReadSchema: struct<guid:string,family_raw:string>" in plan
    pushed = _plan(logs.filter_detections(read_detections(spark, odd_dir).where("industry = 'Banking'"), "^BKDR_"))
    scan = [line for line in pushed.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "EqualTo(industry,Banking)" in scan


def test_matching_has_no_cross_join_or_python(spark, odd_dir):
    for df in (campaigns.match_cluster_detections(spark, odd_dir), campaigns.cluster_profile(spark, odd_dir),
               activity.family_cooccurrence(spark, odd_dir)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_profile_is_one_aggregation_per_cluster_not_a_job_per_cluster(spark, odd_dir):
    df = campaigns.cluster_profile(spark, odd_dir)
    plan = _plan(df)
    assert "Expand" in plan or "HashAggregate" in plan
