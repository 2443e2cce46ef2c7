"""Choosing settings by what they yield: the number of clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.textforms import format_report_line
from harrier.operators import clustering as cl, interactions as ix, matching, ml
from harrier.plans.campaigns import match_clusters
from harrier.plans.clustering import cluster_members, named_vectors
from harrier.plans.common import write_and_reload
from harrier.session import new_run_dir
from harrier.sources.tables import read_detections, read_table

FAMILIES_PER_CLUSTER = (2, 4, 8, 16, 32)


def cluster_count_search(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG,
                         ratios: tuple[int, ...] = FAMILIES_PER_CLUSTER) -> DataFrame:
    """One k-means fit for each wanted number of families per cluster, and what its report would yield.

    A fixed k leaves nearly all clusters with one family when there are few
    families, and mixes campaigns when there are many.  The clusters of all
    fits are matched to the detections together, in one pass.
    """
    run = new_run_dir(spark, "cluster_count_search")
    support = write_and_reload(ix.family_support(read_detections(spark, data_dir)), f"{run}/support")
    named = write_and_reload(named_vectors(spark, data_dir, support), f"{run}/named")
    vectors = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    n_vectors = vectors.count()
    if not n_vectors:
        raise ValueError("no family vectors to cluster")
    fits, assigned = [], []
    for number, ratio in enumerate(ratios):
        k = -(-n_vectors // ratio)
        # k-means takes at least two centres; one centre is the mean of all vectors.
        centers = ml.fit_kmeans(vectors, k, cfg.kmeans_max_iter, cfg.seed) if k > 1 else ml.mean_center(vectors)
        fits.append((number, ratio, k, centers.tolist()))
        assigned.append(cl.assign_to_centers(vectors, ml.centers_frame(spark, centers), "family_id")
                        .withColumn("fit", F.lit(number)))
    nearest = write_and_reload(reduce(DataFrame.union, assigned), f"{run}/nearest")
    cost = nearest.groupBy("fit").agg(F.sum("sq_distance").alias("cost"))

    # Cluster ids of different fits are kept apart by an id of their own.
    own_id = (F.col("fit") * F.lit(n_vectors) + F.col("cluster_id")).cast("int")
    members = cluster_members(nearest.withColumn("cluster_id", own_id), named, support, cfg)
    members = write_and_reload(members, f"{run}/members")
    fit_of = F.floor(F.col("cluster_id") / n_vectors).cast("int").alias("fit")
    singletons = members.groupBy("cluster_id").count().where("count = 1").groupBy(fit_of).agg(
        F.count(F.lit(1)).alias("n_singletons"))
    reported = cl.summarize_clusters(cl.clean_members(members, cfg.min_cluster_size))
    lines = write_and_reload(reported.select(
        F.col("cluster_id").alias("line_no"), format_report_line("sse", "size", "members").alias("line")), f"{run}/report")
    clusters = lines.select(F.col("line_no").alias("cluster_id"))
    profile = match_clusters(read_detections(spark, data_dir), matching.extracted_members(lines).where("member != ''"),
                             clusters, cfg.match).profile
    yields = profile.groupBy(fit_of).agg(
        F.count(F.lit(1)).alias("n_reported"), F.count_if("is_flagged").alias("n_flagged"))
    rows = spark.createDataFrame(fits, "fit int, families_per_cluster int, k int, centers array<array<double>>")
    return rows.join(cost, "fit").join(singletons, "fit", "left").join(yields, "fit", "left").fillna(
        0, ["n_singletons", "n_reported", "n_flagged"]).select(
        "families_per_cluster", "k", "centers", "cost", "n_singletons", "n_reported", "n_flagged")
