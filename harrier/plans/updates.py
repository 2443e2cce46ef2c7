"""Between full runs: place new families, refresh the campaigns, follow clusters, and look ahead.

These jobs use the stored vectors, centres and dictionary of an earlier run as
they are; nothing is fitted again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.textforms import MEMBER_NAME
from harrier.operators import clustering as cl, interactions as ix
from harrier.operators.placement import fold_in
from harrier.operators.recommend import top_unseen
from harrier.plans.campaigns import PARSE_CLUSTER_REPORT_SQL, export_evidence, match_clusters
from harrier.plans.clustering import RANK_CLUSTERS_SQL, cluster_members, eligibility, fresh_report, named_vectors
from harrier.plans.common import write_and_reload
from harrier.plans.factorization import DOT_SQL
from harrier.plans.interactions import family_sql
from harrier.plans.pipeline import config_fingerprint, run_stage, stage_detections
from harrier.session import new_run_dir
from harrier.sources import fs, logs
from harrier.sources.stores import parse_report, write_parquet
from harrier.sources.tables import read_detections, read_log_lines, read_table

MODEL_TABLES = ("host_factors", "family_index", "family_factors", "kmeans_centers")


# ---------------------------------------------------------------- new families

def place_families(spark: SparkSession, data_dir: str, detections: DataFrame, out: str,
                   cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """``family, n_hosts, features, cluster_id, sq_distance`` of families the stored model has no vector for.

    Only families that a report may name are placed, and only if one of their
    hosts has a stored vector.  The learned vectors are stored under ``out``.
    """
    pairs = ix.infection_counts(detections)
    flags = eligibility(ix.family_support(detections), cfg).where(~F.col("ineligible")).select("family")
    known = read_table(spark, data_dir, "family_index").join(
        read_table(spark, data_dir, "family_factors"), "family_id").select("family")
    fresh = pairs.join(flags.join(known, "family", "left_anti"), "family", "left_semi")
    vectors = write_and_reload(fold_in(fresh, read_table(spark, data_dir, "host_factors")), f"{out}/vectors")
    placed = cl.assign_to_centers(vectors, read_table(spark, data_dir, "kmeans_centers"), "family")
    return vectors.join(placed, "family").select("family", "n_hosts", "features", "cluster_id", "sq_distance")


def place_new_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector and the nearest stored cluster for every established family that has no stored vector."""
    return place_families(spark, data_dir, read_detections(spark, data_dir), new_run_dir(spark, "place_new_families"))


# ---------------------------------------------------------------- campaigns without a refit

def refreshed_members(spark: SparkSession, data_dir: str, detections: DataFrame, placed: DataFrame,
                      cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """``cluster_id, family, support, sq_distance, ineligible, is_new`` of stored and newly placed families."""
    support = ix.family_support(detections)
    stored = cl.assign_to_centers(
        read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features"),
        read_table(spark, data_dir, "kmeans_centers"), "family_id")
    old = cluster_members(stored, named_vectors(spark, data_dir, support), support, cfg)
    new = placed.join(support.select("family", "support"), "family").withColumn("ineligible", F.lit(False))
    columns = ["cluster_id", "family", "support", "sq_distance", "ineligible"]
    return old.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new.select(*columns, F.lit(True).alias("is_new")))


def run_refresh(spark: SparkSession, data_dir: str, lines: DataFrame, workspace: str,
                cfg: PipelineConfig = DEFAULT_CONFIG) -> dict[str, dict]:
    """New log lines to an up-to-date campaign list, in three stored stages; returns their paths.

    ``read_new_lines`` stores valid detections and quarantined lines (or stops
    at the first malformed one, see ``cfg.on_malformed``), ``place_families``
    stores the new families' vectors and clusters, and ``refresh_report``
    stores every cluster's members and victims, and the evidence and host lists
    of the flagged ones.  A rerun on the same workspace continues after the
    last finished stage, and refuses other lines, another model or other settings.
    """
    inputs = [lines, *(read_table(spark, data_dir, t) for t in MODEL_TABLES)]
    source = hashlib.sha256(repr([fs.input_state(spark, df) for df in inputs]).encode()).hexdigest()
    fingerprint = config_fingerprint(cfg)

    def read_new_lines(out: str) -> dict:
        write_parquet(logs.classify_lines(lines, cfg.on_malformed), f"{out}/lines", ["kind"])
        return {"lines": f"{out}/lines"}

    def place(out: str) -> dict:
        placed = place_families(spark, data_dir, stage_detections(spark, done["read_new_lines"]), out, cfg)
        write_parquet(placed, f"{out}/placed")
        return {"vectors": f"{out}/vectors", "placed": f"{out}/placed"}

    def report(out: str) -> dict:
        detections = stage_detections(spark, done["read_new_lines"])
        placed = spark.read.parquet(done["place_families"]["placed"])
        members = write_and_reload(cl.clean_members(
            refreshed_members(spark, data_dir, detections, placed, cfg), cfg.min_cluster_size), f"{out}/members")
        clusters = write_and_reload(cl.summarize_clusters(members).join(
            members.groupBy("cluster_id").agg(F.count_if("is_new").alias("n_new")), "cluster_id",
        ).select("cluster_id", F.col("members.family").alias("members"), "n_new", "sse"), f"{out}/clusters")
        named = members.where(F.col("family").rlike(rf"^{MEMBER_NAME}+\z")).select("cluster_id", F.col("family").alias("member"))
        found = match_clusters(detections, named, clusters, cfg.match)
        found.profile = write_and_reload(found.profile, f"{out}/profile")
        export_evidence(found, clusters.select("cluster_id", F.array_join("members", "\t").alias("label")), out, cfg)
        return {name: f"{out}/{name}" for name in ("clusters", "profile", "flagged", "evidence", "hosts")}

    done: dict[str, dict] = {}
    for name, stage in (("read_new_lines", read_new_lines), ("place_families", place), ("refresh_report", report)):
        done[name] = run_stage(spark, workspace, name, stage, fingerprint, source)
    return done


def refresh_campaigns(spark: SparkSession, data_dir: str, workspace: str | None = None,
                      cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every reportable cluster with its new members and its victims in the new log lines, flagged or not."""
    paths = run_refresh(spark, data_dir, read_log_lines(spark, data_dir),
                        workspace or new_run_dir(spark, "refresh_campaigns"), cfg)["refresh_report"]
    return spark.read.parquet(paths["clusters"]).join(spark.read.parquet(paths["profile"]), "cluster_id").select(
        "cluster_id", "members", "n_new", "sse", "n_rows", "n_hosts", "n_industries", "n_countries", "is_flagged")


# ---------------------------------------------------------------- clusters from run to run

def match_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of clusters of two reports that share members, and the clusters left without a partner.

    Both hold ``cluster_id, members`` (structs with ``family``).  Clusters meet
    through their members, so only pairs that share one are ever formed.
    """
    def members(report: DataFrame, side: str) -> DataFrame:
        return report.select(F.col("cluster_id").cast("int").alias(f"{side}_cluster_id"), F.explode(F.filter(
            F.array_distinct("members.family"), lambda name: name != "")).alias("member"))

    def sizes(report: DataFrame, side: str) -> DataFrame:
        names = F.filter(F.array_distinct("members.family"), lambda name: name != "")
        return report.select(F.col("cluster_id").cast("int").alias(f"{side}_cluster_id"),
                             F.size(names).cast("long").alias(f"{side}_size"))

    shared = members(old, "old").join(members(new, "new"), "member").groupBy("old_cluster_id", "new_cluster_id").agg(
        F.count(F.lit(1)).alias("n_shared"))
    pairs = sizes(old, "old").join(shared, "old_cluster_id", "left").join(sizes(new, "new"), "new_cluster_id", "full")
    n_shared = F.coalesce("n_shared", F.lit(0))
    lost, gained = (F.coalesce(F.col(c), F.lit(0)) - n_shared for c in ("old_size", "new_size"))
    rows = pairs.select(
        "old_cluster_id", "new_cluster_id", n_shared.cast("long").alias("n_shared"),
        lost.cast("long").alias("n_lost"), gained.cast("long").alias("n_gained"),
        F.when(n_shared > 0, n_shared / (n_shared + lost + gained)).otherwise(F.lit(0.0)).alias("jaccard"))
    best = Window.partitionBy("old_cluster_id").orderBy(F.desc("jaccard"), "new_cluster_id")
    return rows.withColumn("is_successor", (F.col("n_shared") > 0) & (F.row_number().over(best) == 1))


def track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each cluster of the stored report in a fresh one: successors, splits, merges, losses."""
    fresh = write_and_reload(fresh_report(spark, data_dir), new_run_dir(spark, "track_clusters"))
    return match_reports(parse_report(read_table(spark, data_dir, "cluster_report_lines")), fresh)


def _members_sql(report_sql: str) -> str:
    return (f"SELECT cluster_id, list_filter(list_distinct(list_transform(members, lambda m: m.family)), "
            f"lambda f: f <> '') AS names FROM ({report_sql})")


TRACK_CLUSTERS_SQL = f"""
WITH o AS ({_members_sql(PARSE_CLUSTER_REPORT_SQL)}), n AS ({_members_sql(RANK_CLUSTERS_SQL)}),
p AS (SELECT o.cluster_id AS old_id, n.cluster_id AS new_id, len(list_intersect(o.names, n.names)) AS n_shared,
             len(o.names) AS old_size, len(n.names) AS new_size
      FROM o JOIN n ON list_has_any(o.names, n.names)),
j AS (SELECT *, n_shared / (old_size + new_size - n_shared) AS jaccard FROM p)
SELECT old_id AS old_cluster_id, new_id AS new_cluster_id, n_shared::BIGINT AS n_shared,
       (old_size - n_shared)::BIGINT AS n_lost, (new_size - n_shared)::BIGINT AS n_gained, jaccard,
       row_number() OVER (PARTITION BY old_id ORDER BY jaccard DESC, new_id) = 1 AS is_successor FROM j
UNION ALL SELECT cluster_id, NULL, 0, len(names), 0, 0.0, false FROM o WHERE cluster_id NOT IN (SELECT old_id FROM p)
UNION ALL SELECT NULL, cluster_id, 0, 0, len(names), 0.0, false FROM n WHERE cluster_id NOT IN (SELECT new_id FROM p)
"""


# ---------------------------------------------------------------- looking ahead

def predict_next_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every host with a stored vector, the ten undetected families that the factor model rates highest."""
    index = read_table(spark, data_dir, "family_index").select(F.col("family_id").cast("long"), "family")
    vectors = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    seen = ix.infection_counts(read_detections(spark, data_dir)).join(index, "family").select("guid", "family_id")
    return top_unseen(read_table(spark, data_dir, "host_factors"), index.join(vectors, "family_id"), seen)


PREDICT_NEXT_INFECTIONS_SQL = f"""
WITH seen AS (SELECT DISTINCT guid, {family_sql()} AS family FROM detections),
s AS (SELECT h.guid, i.family_id::BIGINT AS family_id, i.family, {DOT_SQL} AS score
      FROM host_factors h, family_factors f JOIN family_index i ON i.family_id = f.family_id)
SELECT guid, rank, family_id, family, score FROM (
  SELECT s.*, (row_number() OVER (PARTITION BY s.guid ORDER BY score DESC, family_id))::INTEGER AS rank
  FROM s ANTI JOIN seen ON seen.guid = s.guid AND seen.family = s.family) WHERE rank <= 10
"""
