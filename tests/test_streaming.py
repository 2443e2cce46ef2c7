"""Streaming jobs: files landing over time, a restart in between, and replayed batches."""

from __future__ import annotations

import glob
import os
import shutil

from harrier.operators import interactions as ix, matching
from harrier.operators.activity import daily_counts
from harrier.plans.campaigns import _report_match
from harrier.sources import logs
from harrier.sources.tables import DETECTIONS_SCHEMA, LOG_LINES_SCHEMA, read_detections, read_log_lines, read_table
from harrier.streaming import alerts, counts, ingest, state
from harrier.streaming.sources import drain, parquet_stream


def _land(df, parts: int, staging: str, landing: str, start: int, stop: int) -> None:
    """Write ``df`` as ``parts`` files and move files [start, stop) into the landing folder."""
    if not os.path.isdir(staging):
        df.repartition(parts).write.parquet(staging)
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    os.makedirs(landing, exist_ok=True)
    for i in range(start, min(stop, len(files))):
        shutil.copy(files[i], f"{landing}/batch-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_survive_a_restart(spark, odd_dir, scratch):
    det = read_detections(spark, odd_dir)
    land, stage = f"{scratch}/landing", f"{scratch}/staging"
    root, cp = f"{scratch}/counts", f"{scratch}/cp"
    sroot, scp = f"{scratch}/support", f"{scratch}/scp"
    droot, dcp = f"{scratch}/daily", f"{scratch}/dcp"
    _land(det, 4, stage, land, 0, 2)
    jobs = ((counts.start_infection_counts, root, cp), (counts.start_family_support, sroot, scp),
            (counts.start_daily_family_counts, droot, dcp))
    for start, table, check in jobs:
        for q in start(parquet_stream(spark, land, DETECTIONS_SCHEMA), table, check):
            drain(q)
    _land(det, 4, stage, land, 2, 4)
    for start, table, check in jobs:
        for q in start(parquet_stream(spark, land, DETECTIONS_SCHEMA), table, check):
            drain(q)
    got = counts.read_infection_counts(spark, root)
    assert _rows(got) == _rows(ix.infection_counts(det).select("guid", "family", "n_detections"))
    sup = ix.family_support(det)
    assert _rows(counts.read_family_support(spark, sroot)) == _rows(sup.select("family", "support", "n_detections"))
    daily = daily_counts(ix.with_family(det)).select("day", "family", "n_detections", "n_hosts")
    assert _rows(counts.read_daily_family_counts(spark, droot)) == _rows(daily)


def test_repeated_batches_change_nothing(spark, scratch):
    table, schema = f"{scratch}/t", "guid string, family string"
    assert counts.read_infection_counts(spark, table).count() == 0
    for batch_id, rows in ((0, [("g", "F", 2), ("h", "F", 1)]), (0, [("g", "F", 2)]), (1, [("g", "F", 5)]), (1, [("g", "F", 5)])):
        state.append_totals(spark.createDataFrame(rows, f"{schema}, n_detections long"), batch_id, table)
    assert _rows(counts.read_infection_counts(spark, table)) == [("g", "F", 5), ("h", "F", 1)]


def test_parse_stream_equals_batch_parse(spark, odd_dir, scratch):
    lines = read_log_lines(spark, odd_dir)
    land, stage, out, cp = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/out", f"{scratch}/cp"
    _land(lines, 3, stage, land, 0, 1)
    drain(ingest.start_parse_stream(parquet_stream(spark, land, LOG_LINES_SCHEMA), out, cp))
    _land(lines, 3, stage, land, 1, 3)
    drain(ingest.start_parse_stream(parquet_stream(spark, land, LOG_LINES_SCHEMA), out, cp))
    det, bad = ingest.read_parsed(spark, out)
    valid, quarantine = logs.parse_detection_lines(lines, "quarantine")
    assert _rows(det) == _rows(valid)
    assert _rows(bad) == _rows(quarantine)
    assert det.count() + bad.count() == lines.count()


def test_alert_stream_equals_batch_matching(spark, odd_dir, scratch):
    det = read_detections(spark, odd_dir)
    members = matching.extracted_members(read_table(spark, odd_dir, "cluster_report_lines"))
    land, stage, root, cp = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/alerts", f"{scratch}/cp"
    _land(det, 3, stage, land, 0, 2)
    drain(alerts.start_cluster_alerts(parquet_stream(spark, land, DETECTIONS_SCHEMA), members, root, cp))
    _land(det, 3, stage, land, 2, 3)
    drain(alerts.start_cluster_alerts(parquet_stream(spark, land, DETECTIONS_SCHEMA), members, root, cp))
    expected = _report_match(spark, odd_dir)[0].matched
    assert _rows(alerts.read_alerts(spark, root)) == _rows(expected)


def test_continuous_trigger_keeps_running_until_stopped(spark, odd_dir, scratch):
    det = read_detections(spark, odd_dir)
    land, stage, root, cp = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/counts", f"{scratch}/cp"
    _land(det, 2, stage, land, 0, 2)
    queries = counts.start_infection_counts(parquet_stream(spark, land, DETECTIONS_SCHEMA), root, cp,
                                            every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
            assert q.isActive
    finally:
        for q in queries:
            q.stop()
    assert _rows(counts.read_infection_counts(spark, root)) == _rows(
        ix.infection_counts(det).select("guid", "family", "n_detections"))
