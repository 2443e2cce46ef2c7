"""The stages end to end: a hand-computed case, stored outputs, and resuming after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harrier.config import GENERIC_FAMILIES
from harrier.plans import campaigns, clustering, pipeline
from harrier.sources import fs
from harrier.sources.tables import read_log_lines

# A small made-up case with hand-computed answers.  Hosts as (country, industry).
HOSTS = {
    "g1": ("TW", "Banking"), "g2": ("TW", "Retail"), "g3": ("", "Health"), "g4": ("US", "Banking"),
    "g5": ("JP", "Banking"), "g6": ("DE", "Banking"), "g7": ("", "-"), "g8": ("", "-"), "g9": ("", "-"),
}
RAW = [
    ("BKDR_A.X", ["g1", "g1", "g2", "g3"]), ("BKDR_B_V2.Y", ["g1", "g2", "g3"]),
    ("TSPY_C.A", ["g4", "g5", "g6"]), ("TSPY_D", ["g4", "g5", "g6"]), ("XTSPY_C.Z", ["g2"]),
    ("WORM_E.A", ["g1", "g4", "g7"]), ("TROJ_GEN.R01", ["g1", "g4", "g7"]), ("WORM_F.A", ["g2", "g5", "g8"]),
    ("WORM_G.A", ["g2", "g5"]), ("PE_H.A", ["g3", "g6", "g9"]), ("ADW_I.A", ["g7", "g8", "g9"]),
    ("ADW_J_", ["g7", "g8", "g9"]),
]
# family -> (vector, cluster); centre i is (10 i, 0).  XTSPY_C has no vector.
VECTORS = {
    "BKDR_A": ((0, 1), 0), "BKDR_B": ((0, -1), 0), "TSPY_C": ((10, 0.5), 1), "TSPY_D": ((10, -0.5), 1),
    "WORM_E": ((20, 1), 2), "TROJ_GEN": ((20, -1), 2), "WORM_F": ((30, 1), 3), "WORM_G": ((30, -1), 3),
    "PE_H": ((40, 0), 4), "ADW_I": ((50, 2), 5), "ADW_J": ((50, -2), 5),
}


@pytest.fixture(scope="module")
def case_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("case"))
    det = [(g, 1, HOSTS[g][0], raw, HOSTS[g][1]) for raw, hosts in RAW for g in hosts]
    spark.createDataFrame(det, "guid string, ts long, country string, family_raw string, industry string") \
        .write.parquet(f"{root}/detections.parquet")
    fams = sorted(VECTORS) + ["XTSPY_C"]
    spark.createDataFrame([(f, i) for i, f in enumerate(fams)], "family string, family_id long") \
        .write.parquet(f"{root}/family_index.parquet")
    spark.createDataFrame([(fams.index(f), [float(x) for x in v]) for f, (v, _) in VECTORS.items()],
                          "family_id long, features array<double>").write.parquet(f"{root}/family_factors.parquet")
    spark.createDataFrame([(i, [10.0 * i, 0.0]) for i in range(6)], "cluster_id int, center array<double>") \
        .write.parquet(f"{root}/kmeans_centers.parquet")
    report = ["(0.5,2,(TSPY_C,3)\t(TSPY_D,3))", "(2.0,2,(BKDR_A,3)\t(BKDR_B,3))", "(8.0,2,(ADW_I,3)\t(ADW_J,3))"]
    spark.createDataFrame(list(enumerate(report, 1)), "line_no int, line string") \
        .write.parquet(f"{root}/cluster_report_lines.parquet")
    return root


def test_hand_computed_report(spark, case_dir):
    ranked = clustering.rank_clusters(spark, case_dir).orderBy("rank").collect()
    assert [(r["cluster_id"], r["sse"]) for r in ranked] == [(1, 0.5), (0, 2.0), (5, 8.0)]
    assert [m["family"] for m in ranked[1]["members"]] == ["BKDR_A", "BKDR_B"]
    summary = {r["cluster_id"]: r for r in clustering.summarize_clusters(spark, case_dir).collect()}
    assert summary[2]["n_ineligible"] == 1 and summary[3]["n_ineligible"] == 1 and summary[4]["size"] == 1


def test_hand_computed_profiles(spark, case_dir):
    prof = {r["cluster_id"]: tuple(r)[1:] for r in campaigns.cluster_profile(spark, case_dir).collect()}
    assert prof[1] == (7, 4, 2, 4, False)  # XTSPY_C.Z matches TSPY_C by substring
    assert prof[2] == (7, 3, 3, 1, True)  # one known country
    assert prof[3] == (6, 3, 1, 0, True)  # unknown industry counts as one value
    exact = {r["cluster_id"]: tuple(r)[2:] for r in campaigns.analyze_clusters_exact(spark, case_dir).collect()}
    assert exact[1] == (6, 3, 1, 3)
    flagged = {r["cluster_id"]: r["label"] for r in campaigns.analyze_clusters(spark, case_dir).collect()}
    assert flagged == {2: "BKDR_A\tBKDR_B", 3: "ADW_I\tADW_J"}
    evidence = campaigns.export_cluster_detections(spark, case_dir)
    assert {r["cluster_id"]: r["count"] for r in evidence.groupBy("cluster_id").count().collect()} == {2: 7, 3: 6}
    assert evidence.where("country = 'XXX'").count() == 8


def test_stages_store_outputs_and_resume(spark, sf_small, scratch):
    lines = read_log_lines(spark, sf_small)
    ws = f"{scratch}/ws"
    first = pipeline.run_pipeline(spark, lines, ws, until="train_factor_model")
    assert set(first) == {"build_interactions", "train_factor_model"}
    assert fs.exists(spark, f"{ws}/_stages/train_factor_model.json")

    # A stop in the middle of stage 3 leaves no marker; the rerun reuses stages 1 and 2.
    def broken(out):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        pipeline.run_stage(spark, ws, "cluster_families", broken)
    from harrier.config import PipelineConfig

    with pytest.raises(ValueError, match="another configuration"):
        pipeline.run_pipeline(spark, lines, ws, PipelineConfig(seed=7))
    lines.limit(5).write.parquet(f"{scratch}/other_lines")
    with pytest.raises(ValueError, match="another input"):
        pipeline.run_pipeline(spark, spark.read.parquet(f"{scratch}/other_lines"), ws)
    full = pipeline.run_pipeline(spark, lines, ws, PipelineConfig(grid_parallelism=2))
    assert full["build_interactions"] == first["build_interactions"]
    assert full["train_factor_model"] == first["train_factor_model"]

    s1 = full["build_interactions"]
    matrix = pipeline.read_matrix(spark, s1)
    for key in ("host_id", "family_id"):
        ids = sorted(r[0] for r in matrix.select(key).distinct().collect())
        assert ids == list(range(len(ids)))
    n_lines = lines.count()
    det, bad = pipeline.logs.split_classified(spark.read.parquet(s1["lines"]))
    assert det.count() + bad.count() == n_lines
    assert matrix.agg(F.sum("n_detections")).first()[0] == det.count()
    assert {r[0] for r in pipeline.read_matrix(spark, s1, "test").select("split").distinct().collect()} == {"test"}

    grid_rows = spark.read.parquet(full["train_factor_model"]["grid_results"]).collect()
    assert len(grid_rows) == 4 and sum(r["is_best"] for r in grid_rows) == 1

    result = pipeline.targeted_campaigns(spark, full).collect()
    report = {r["cluster_id"]: r for r in spark.read.parquet(full["cluster_families"]["report"]).collect()}
    support = {r["family"]: r["count"] for r in matrix.groupBy("family").count().collect()}
    for r in result:
        assert r["members"] == sorted(r["members"]) and len(r["members"]) >= 2
        assert not set(r["members"]) & set(GENERIC_FAMILIES)
        assert all(support[m] >= 3 for m in r["members"]) and r["sse"] >= 0
        assert r["n_industries"] == 1 or r["n_countries"] == 1
        assert r["sse"] == report[r["cluster_id"]]["sse"]


def test_last_stage_names_members_as_the_text_report_does(spark, scratch):
    from harrier.config import DEFAULT_CONFIG

    # Made-up log lines and report; the name with a slash is not matched.
    lines = spark.createDataFrame(
        [("f", i, f"G{i}\t{i}\tTW\t{name}\tBank") for i, name in enumerate(["TROJ_A.X", "Mal/B.Y", "TROJ_C.Z"])],
        "log_file string, line_no long, line string")
    s1 = pipeline.run_pipeline(spark, lines, f"{scratch}/ws", until="build_interactions")["build_interactions"]
    report = f"{scratch}/report"
    spark.createDataFrame(
        [(4, 1, 0.5, 3, [("Mal/B", 3), ("TROJ_A", 3), ("TROJ_C", 3)])],
        "cluster_id int, rank int, sse double, size long, members array<struct<family:string,support:long>>",
    ).write.parquet(report)
    paths = pipeline.analyze_clusters_stage(spark, s1, {"report": report}, f"{scratch}/s4", DEFAULT_CONFIG)
    row = spark.read.parquet(paths["flagged"]).first()
    assert (row["cluster_id"], row["label"], row["n_rows"]) == (4, "TROJ_A\tTROJ_C", 2)


def test_command_line_runs_and_resumes(spark, sf_small, scratch, capsys):
    from harrier.__main__ import main

    ws = f"{scratch}/cli"
    args = ["--lines-table", f"{sf_small}/log_lines.parquet", "--workspace", ws, "--k", "20"]
    assert main(args) == 0
    first = capsys.readouterr().out
    marker = fs.read_text(spark, f"{ws}/_stages/build_interactions.json")
    assert main(args) == 0
    assert capsys.readouterr().out == first
    assert fs.read_text(spark, f"{ws}/_stages/build_interactions.json") == marker
    with pytest.raises(ValueError, match="another configuration"):
        main(["--lines-table", f"{sf_small}/log_lines.parquet", "--workspace", ws, "--k", "30"])


def test_cluster_report_laws(spark, sf_medium, scratch):
    import numpy as np

    from harrier.config import PipelineConfig
    from harrier.plans.clustering import named_vectors
    from harrier.sources.tables import read_table

    cfg = PipelineConfig(kmeans_k=12, kmeans_max_iter=50)
    vectors = read_table(spark, sf_medium, "family_factors").select(F.col("family_id").cast("long"), "features")
    names = named_vectors(spark, sf_medium)
    paths = pipeline.cluster_report(vectors, names, f"{scratch}/s3", cfg)
    report = spark.read.parquet(paths["report"]).orderBy("rank").collect()
    centers = {r["cluster_id"]: np.array(r["center"]) for r in spark.read.parquet(paths["centers"]).collect()}
    vec = {r["family_id"]: np.array(r["features"]) for r in vectors.collect()}
    fid = {r["family"]: (r["family_id"], r["support"]) for r in names.collect()}
    assert [r["rank"] for r in report] == list(range(1, len(report) + 1))
    assert [r["sse"] for r in report] == sorted(r["sse"] for r in report)
    for r in report:
        fams = [m["family"] for m in r["members"]]
        assert fams == sorted(fams) and len(fams) >= 2 and r["size"] == len(fams)
        assert not set(fams) & set(GENERIC_FAMILIES)
        sse = 0.0
        for f in fams:
            family_id, support = fid[f]
            assert support >= 3
            d = {c: float(((vec[family_id] - v) ** 2).sum()) for c, v in centers.items()}
            assert d[r["cluster_id"]] <= min(d.values()) + 1e-12
            sse += d[r["cluster_id"]]
        assert abs(sse - r["sse"]) < 1e-9
    text = spark.read.text(paths["report_text"]).count()
    assert text == len(report)


def test_strict_mode_stops_stage_one(spark, scratch):
    from harrier.config import PipelineConfig

    # Made-up log lines; the third one has a non-numeric time.
    lines = spark.createDataFrame(
        [("f", 1, "G1\t1\tTW\tTROJ_A.X\t-"), ("f", 2, "G2\t2\tTW\tTROJ_A.Y\tBank"), ("f", 3, "G3\tnope\tTW\tA\t-")],
        "log_file string, line_no long, line string")
    ws = f"{scratch}/strict"
    with pytest.raises(Exception, match="malformed log line"):
        pipeline.run_pipeline(spark, lines, ws, PipelineConfig(on_malformed="fail"), until="build_interactions")
    assert not fs.exists(spark, f"{ws}/_stages/build_interactions.json")
    stages = pipeline.run_pipeline(spark, lines, f"{scratch}/lenient", until="build_interactions")
    _, bad = pipeline.logs.split_classified(spark.read.parquet(stages["build_interactions"]["lines"]))
    assert [r["line_no"] for r in bad.collect()] == [3]


def test_raw_log_files_give_the_same_results_as_the_lines_table(spark, sf_small, scratch):
    import os

    from harrier.plans.logs import late_lines
    from harrier.sources import logs as logsrc

    table = read_log_lines(spark, sf_small)
    root = f"{scratch}/raw"
    by_file: dict[str, list] = {}
    for r in table.collect():
        by_file.setdefault(r["log_file"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(rows)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = logsrc.scan_log_files(spark, f"{root}/*/*.log").withColumn(
            "log_file", F.regexp_replace("log_file", f"^file:{root}/", ""))
        got = {(r["log_file"], r["line_no"]): r["line"] for r in scanned.collect()}
        want = {(r["log_file"], r["line_no"]): r["line"] for r in table.collect()}
        assert got == want
        valid_t, _ = logsrc.parse_detection_lines(table, "quarantine")
        valid_s, _ = logsrc.parse_detection_lines(scanned, "quarantine")
        assert sorted(tuple(r) for r in late_lines(valid_s).collect()) == sorted(tuple(r) for r in late_lines(valid_t).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = pipeline.run_pipeline(spark, table, f"{scratch}/ws_table", until="build_interactions")
    b = pipeline.run_pipeline(spark, scanned, f"{scratch}/ws_files", until="build_interactions")
    rows_a = sorted(tuple(r) for r in pipeline.read_matrix(spark, a["build_interactions"]).collect())
    rows_b = sorted(tuple(r) for r in pipeline.read_matrix(spark, b["build_interactions"]).collect())
    assert rows_a == rows_b
