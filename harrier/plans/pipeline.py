"""The four stages as one restartable job, from raw log lines to flagged campaigns.

Each stage writes its outputs under the workspace folder and then records a
small marker (``_stages/<name>.json``) listing them.  A rerun on the same
workspace skips every stage whose marker exists and reads its stored outputs,
so a stop between or during stages resumes from the last completed stage.
Every stage reads its inputs back from storage, which also keeps lineage
short when executors are lost.  Each marker records the settings that change
results and the state of the input files; resuming a workspace with others
fails.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.textforms import format_report_line
from harrier.operators import clustering as cl, grid, indexing, interactions as ix, matching
from harrier.plans.campaigns import export_evidence, match_clusters
from harrier.plans.clustering import eligibility, kmeans_centers, named_vectors
from harrier.plans.common import write_and_reload
from harrier.session import new_run_dir
from harrier.sources import fs, logs, stores
from harrier.sources.stores import write_parquet
from harrier.sources.tables import read_log_lines, read_table

STAGES = ("build_interactions", "train_factor_model", "cluster_families", "analyze_clusters")
RESOURCE_SETTINGS = ("als_item_blocks", "grid_parallelism", "evidence_rows_per_file")


def _marker(workspace: str, stage: str) -> str:
    return f"{workspace}/_stages/{stage}.json"


def completed_stage(spark: SparkSession, workspace: str, stage: str, fingerprint: str | None = None,
                    source: str | None = None) -> dict | None:
    """Stored paths of a completed stage, or None; fails if it was built with another configuration or input."""
    text = fs.read_text(spark, _marker(workspace, stage))
    if not text:
        return None
    marker = json.loads(text)
    if fingerprint is not None and marker.get("config") != fingerprint:
        raise ValueError(f"{workspace} holds stage {stage} built with another configuration; use a new workspace")
    if source is not None and marker.get("input") != source:
        raise ValueError(f"{workspace} holds stage {stage} built from another input; use a new workspace")
    return marker["paths"]


def run_stage(spark: SparkSession, workspace: str, stage: str, body: Callable[[str], dict],
              fingerprint: str | None = None, source: str | None = None) -> dict:
    """Run ``body(out_dir)`` unless the stage already completed in this workspace.

    ``body`` writes its tables under ``out_dir`` and returns their paths; the
    marker (paths, configuration and input) is written only after all of them are stored.
    """
    done = completed_stage(spark, workspace, stage, fingerprint, source)
    if done is not None:
        return done
    out_dir = f"{workspace}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
    paths = body(out_dir)
    marker = {"paths": paths, "config": fingerprint, "input": source}
    fs.write_text(spark, _marker(workspace, stage), json.dumps(marker, sort_keys=True))
    return paths


def config_fingerprint(cfg: PipelineConfig) -> str:
    """The settings that change results, as text."""
    settings = dataclasses.asdict(cfg)
    return json.dumps({k: v for k, v in settings.items() if k not in RESOURCE_SETTINGS}, sort_keys=True)


# ---------------------------------------------------------------- stage 1

def build_interactions_stage(spark: SparkSession, lines: DataFrame, out: str, cfg: PipelineConfig) -> dict:
    """Valid detections, quarantine, dictionaries, named counts and the id-coded matrix by split."""
    paths = {"lines": f"{out}/lines"}
    # One pass over the lines stores detections and quarantine side by side.
    write_parquet(logs.classify_lines(lines, cfg.on_malformed), paths["lines"], ["kind"])
    det, _ = logs.split_classified(logs.read_classified(spark, paths["lines"]))
    detections = logs.as_detections(det)
    paths["infection_counts"] = f"{out}/infection_counts"
    counts = write_and_reload(ix.infection_counts(ix.with_family(detections)), paths["infection_counts"])
    # Both dictionaries come from the pair counts, which are far smaller than the detections.
    paths["host_index"] = f"{out}/host_index"
    hosts = write_and_reload(indexing.dense_index(counts, "guid", "host_id", cfg.index_bucket_hex), paths["host_index"])
    paths["family_index"] = f"{out}/family_index"
    families = write_and_reload(indexing.dense_index(counts, "family", "family_id", cfg.index_bucket_hex),
                                paths["family_index"])
    matrix = ix.assign_split(ix.encode_pairs(counts, hosts, families), cfg.seed, cfg.train_fraction)
    paths["matrix"] = f"{out}/matrix"
    write_and_reload(
        matrix.select("guid", "family", "host_id", "family_id", "n_detections", "split"), paths["matrix"], ["split"]
    )
    return paths


def stage_detections(spark: SparkSession, paths: dict) -> DataFrame:
    """The valid detections stored by stage 1."""
    det, _ = logs.split_classified(logs.read_classified(spark, paths["lines"]))
    return logs.as_detections(det)


def read_matrix(spark: SparkSession, paths: dict, split: str | None = None) -> DataFrame:
    """The stored matrix; a split filter prunes to that split's folder."""
    m = spark.read.parquet(paths["matrix"])
    if split is not None:
        m = m.where(F.col("split") == split)
    return m.select("guid", "family", F.col("host_id").cast("long"), F.col("family_id").cast("long"),
                    F.col("n_detections").cast("long"), F.col("split").cast("string"))


# ---------------------------------------------------------------- stage 2

def train_factor_model_stage(spark: SparkSession, s1: dict, out: str, cfg: PipelineConfig) -> dict:
    """ALS grid on train, held-out RMSE on test, best model's vectors and every point's worst pairs."""
    def ratings(split: str) -> DataFrame:
        return ix.binarize(read_matrix(spark, s1, split), mode=cfg.rating_mode).select("host_id", "family_id", "rating")

    outcome = grid.als_grid(ratings("train"), ratings("test"), cfg)
    paths = {k: f"{out}/{k}" for k in ("grid_results", "worst_predictions", "host_vectors", "family_vectors")}
    write_and_reload(outcome.results, paths["grid_results"])
    write_and_reload(outcome.worst, paths["worst_predictions"])
    write_and_reload(outcome.host_vectors, paths["host_vectors"])
    write_and_reload(outcome.family_vectors, paths["family_vectors"])
    return paths


# ---------------------------------------------------------------- stage 3

def cluster_report(vectors: DataFrame, names: DataFrame, out: str, cfg: PipelineConfig) -> dict:
    """Fit k-means on ``family_id, features``, assign, and store the ranked report and the centres.

    ``names`` holds ``family_id, family, support``; vectors without a name or
    support take part in the fit but not in the report.
    """
    paths = {"centers": f"{out}/centers", "report": f"{out}/report", "report_text": f"{out}/report_text"}
    centers = write_and_reload(kmeans_centers(vectors, cfg), paths["centers"])
    assignment = cl.assign_to_centers(vectors, centers, "family_id")
    flags = eligibility(names.select("family", "support"), cfg).select("family", "ineligible")
    members = assignment.join(names.select("family_id", "family", "support"), "family_id").join(flags, "family")
    clean = write_and_reload(cl.clean_members(members, cfg.min_cluster_size), f"{out}/members")
    ranked = cl.rank_clusters(cl.summarize_clusters(clean), cfg.min_cluster_size)
    report = write_and_reload(ranked.select("cluster_id", "rank", "sse", "size", "members"), paths["report"])
    stores.write_report_text(report, paths["report_text"])
    return paths


def cluster_families_stage(spark: SparkSession, s1: dict, s2: dict, out: str, cfg: PipelineConfig) -> dict:
    """k-means on the learned family vectors; support counts rows of the full matrix (distinct hosts)."""
    vectors = spark.read.parquet(s2["family_vectors"]).select(F.col("family_id").cast("long"), "features")
    names = read_matrix(spark, s1).groupBy("family_id", "family").agg(F.count(F.lit(1)).alias("support"))
    return cluster_report(vectors, names, out, cfg)


# ---------------------------------------------------------------- stage 4

def analyze_clusters_stage(spark: SparkSession, s1: dict, s3: dict, out: str, cfg: PipelineConfig) -> dict:
    """Match detections to reported clusters, profile them, export flagged evidence."""
    detections = stage_detections(spark, s1)
    # Members are named as in the text report, so both ways to run this stage skip the same unusual names.
    report = spark.read.parquet(s3["report"]).select(
        F.col("cluster_id").alias("line_no"), format_report_line("sse", "size", "members").alias("line"))
    members = matching.extracted_members(report).where(F.col("member") != "")
    labels = matching.cluster_labels(report)
    cm = match_clusters(detections, members, labels.select("cluster_id"), cfg.match)
    paths = {"profile": f"{out}/profile"}
    cm.profile = write_and_reload(cm.profile, paths["profile"])
    export_evidence(cm, labels, out, cfg)
    paths.update({"flagged": f"{out}/flagged", "evidence": f"{out}/evidence", "hosts": f"{out}/hosts"})
    return paths


# ---------------------------------------------------------------- the whole job

def run_pipeline(spark: SparkSession, lines: DataFrame, workspace: str,
                 cfg: PipelineConfig = DEFAULT_CONFIG, until: str = STAGES[-1]) -> dict[str, dict]:
    """Run (or resume) the stages in order up to ``until``; returns each stage's stored paths."""
    done: dict[str, dict] = {}
    fp, source = config_fingerprint(cfg), fs.input_state(spark, lines)
    done["build_interactions"] = run_stage(
        spark, workspace, "build_interactions", lambda o: build_interactions_stage(spark, lines, o, cfg), fp, source)
    if until == "build_interactions":
        return done
    done["train_factor_model"] = run_stage(
        spark, workspace, "train_factor_model",
        lambda o: train_factor_model_stage(spark, done["build_interactions"], o, cfg), fp, source)
    if until == "train_factor_model":
        return done
    done["cluster_families"] = run_stage(
        spark, workspace, "cluster_families",
        lambda o: cluster_families_stage(spark, done["build_interactions"], done["train_factor_model"], o, cfg), fp, source)
    if until == "cluster_families":
        return done
    done["analyze_clusters"] = run_stage(
        spark, workspace, "analyze_clusters",
        lambda o: analyze_clusters_stage(spark, done["build_interactions"], done["cluster_families"], o, cfg), fp, source)
    return done


def targeted_campaigns(spark: SparkSession, stages: dict[str, dict]) -> DataFrame:
    """Flagged clusters with their sorted member names and score."""
    flagged = spark.read.parquet(stages["analyze_clusters"]["flagged"])
    report = spark.read.parquet(stages["cluster_families"]["report"])
    return flagged.join(report.select("cluster_id", "sse", F.col("members.family").alias("members")), "cluster_id").select(
        F.col("cluster_id").cast("int"), "members", "sse",
        *[F.col(c).cast("long") for c in ("n_rows", "n_hosts", "n_industries", "n_countries")],
    )


# ---------------------------------------------------------------- named queries

def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 from raw log lines: the host-by-family count matrix with dense ids and the split."""
    stages = run_pipeline(spark, read_log_lines(spark, data_dir), new_run_dir(spark, "build_interactions"),
                          until="build_interactions")
    return read_matrix(spark, stages["build_interactions"])


def train_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: the ALS grid with held-out RMSE and the best point marked; best vectors stored."""
    stages = run_pipeline(spark, read_log_lines(spark, data_dir), new_run_dir(spark, "train_factor_model"),
                          until="train_factor_model")
    res = spark.read.parquet(stages["train_factor_model"]["grid_results"])
    return res.select("rank", "reg_param", "max_iter", "rmse", "rmse_scored", "is_best")


def cluster_families(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage 3 on the stored family vectors: k-means, clean clusters of two or more, ranked."""
    vectors = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    paths = cluster_report(vectors, named_vectors(spark, data_dir), new_run_dir(spark, "cluster_families"), cfg)
    return spark.read.parquet(paths["report"]).select("cluster_id", "rank", "sse", "size", "members")


def find_targeted_campaigns(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """All four stages from raw log lines to flagged clusters of families.

    With a ``workspace``, a stopped run resumes after its last finished stage.
    """
    workspace = workspace or new_run_dir(spark, "find_targeted_campaigns")
    stages = run_pipeline(spark, read_log_lines(spark, data_dir), workspace)
    return targeted_campaigns(spark, stages)
