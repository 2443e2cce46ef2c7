"""Edge cases of the log pipeline with answers worked out by hand."""

from __future__ import annotations

from harrier.config import PipelineConfig
from harrier.functions.families import day_of
from harrier.plans import logs as log_queries
from harrier.plans import pipeline
from harrier.sources.tables import LOG_LINES_SCHEMA


def test_day_numbers_are_exact_for_every_bigint(spark):
    times = [0, -1, 86399, 86400, -86400, -86401, 2692556553584676192, 2**63 - 1, -(2**63), None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "ts long").select(day_of("ts")).collect()]
    assert got == [None if t is None else t // 86400 for t in times]


def test_no_log_lines_give_no_rows(spark, scratch):
    spark.createDataFrame([], LOG_LINES_SCHEMA).write.parquet(f"{scratch}/log_lines.parquet")
    assert log_queries.parse_detection_log(spark, scratch).count() == 0
    assert log_queries.quarantine_malformed_lines(spark, scratch).count() == 0


def test_strict_mode_finishes_all_stages_on_clean_lines(spark, scratch):
    # Invented detections: eight hosts of two industries, each hit by the families of one campaign.
    rows = [("c/1.log", i + 1, f"H{i % 8}\t{1000 + i}\tFR\tTROJ_{'AB'[i % 2]}{i % 3}.X\tind{i % 2}") for i in range(96)]
    lines = spark.createDataFrame(rows, LOG_LINES_SCHEMA)
    stored = {}
    for mode in ("fail", "quarantine"):
        cfg = PipelineConfig(on_malformed=mode, als_ranks=(2,), als_reg_params=(0.1,), als_max_iter=2, kmeans_k=2)
        stages = pipeline.run_pipeline(spark, lines, f"{scratch}/{mode}", cfg)
        assert "analyze_clusters" in stages
        stored[mode] = sorted(map(tuple, pipeline.stage_detections(spark, stages["build_interactions"]).collect()))
    assert stored["fail"] == stored["quarantine"] and len(stored["fail"]) == 96
