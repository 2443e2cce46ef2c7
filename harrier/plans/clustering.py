"""Stage 3 queries: family vectors, eligibility flags, assignment, cluster summaries and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.families import is_generic
from harrier.operators import clustering as cl, interactions as ix, ml
from harrier.plans.common import write_and_reload
from harrier.plans.interactions import FAMILY_SUPPORT_SQL
from harrier.session import new_run_dir
from harrier.sources import stores
from harrier.sources.tables import read_detections, read_table


def _generic_sql(cfg: PipelineConfig = DEFAULT_CONFIG) -> str:
    return "(" + ", ".join("'" + f.replace("'", "''") + "'" for f in cfg.generic_families) + ")"


def named_vectors(spark: SparkSession, data_dir: str, support: DataFrame | None = None) -> DataFrame:
    """``family_id, family, support, features`` for indexed, detected families that have a vector.

    ``support`` (``family, support``) may be passed in when the caller already has it.
    """
    fam_index = read_table(spark, data_dir, "family_index").select(F.col("family_id").cast("long"), "family")
    if support is None:
        support = ix.family_support(read_detections(spark, data_dir))
    sup = support.select("family", "support")
    vecs = read_table(spark, data_dir, "family_factors").select(
        F.col("family_id").cast("long"), F.col("features").cast("array<double>")
    )
    return fam_index.join(sup, "family").join(vecs, "family_id").select("family_id", "family", "support", "features")


def attach_family_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named, supported family's stored vector; families without one drop out."""
    return named_vectors(spark, data_dir)


ATTACH_FAMILY_FACTORS_SQL = f"""
SELECT fi.family_id::BIGINT AS family_id, fi.family, s.support, ff.features
FROM family_index fi JOIN ({FAMILY_SUPPORT_SQL}) s ON fi.family = s.family
JOIN family_factors ff ON ff.family_id = fi.family_id
"""


def eligibility(support: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """``family, support, is_generic, is_rare, ineligible`` from a family support table."""
    return support.select(
        "family", "support",
        is_generic("family", cfg.generic_families).alias("is_generic"),
        (F.col("support") < cfg.min_support).alias("is_rare"),
    ).withColumn("ineligible", F.col("is_generic") | F.col("is_rare"))


def flag_generic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families on the generic-name denylist."""
    sup = ix.family_support(read_detections(spark, data_dir))
    return eligibility(sup).select("family", "is_generic")


FLAG_GENERIC_FAMILIES_SQL = f"""
SELECT family, family IN {_generic_sql()} AS is_generic FROM ({FAMILY_SUPPORT_SQL})
"""


def flag_rare_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families seen on fewer than three hosts, and which families are ineligible for a report."""
    sup = ix.family_support(read_detections(spark, data_dir))
    return eligibility(sup).select("family", "support", "is_rare", "ineligible")


FLAG_RARE_FAMILIES_SQL = f"""
SELECT family, support, support < 3 AS is_rare, (support < 3 OR family IN {_generic_sql()}) AS ineligible
FROM ({FAMILY_SUPPORT_SQL})
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre of every stored family vector, with the squared distance."""
    vecs = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    return cl.assign_to_centers(vecs, read_table(spark, data_dir, "kmeans_centers"), "family_id")


ASSIGN_CLUSTERS_SQL = """
WITH d AS (
  SELECT f.family_id, c.cluster_id,
         list_reduce(list_transform(range(1, len(f.features) + 1),
                     lambda i: (f.features[i] - c.center[i]) * (f.features[i] - c.center[i])), lambda a, b: a + b) AS sq
  FROM family_factors f, kmeans_centers c
)
SELECT family_id::BIGINT AS family_id, cluster_id::INTEGER AS cluster_id, sq AS sq_distance
FROM (SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY sq, cluster_id) AS rn FROM d) WHERE rn = 1
"""


def cluster_members(assignment: DataFrame, named: DataFrame, support: DataFrame,
                    cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assigned families with name, support and eligibility (vectors lacking a name or support leave)."""
    flags = eligibility(support, cfg).select("family", "ineligible")
    return assignment.join(named.select("family_id", "family", "support"), "family_id").join(flags, "family")


def stored_members(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named families at their nearest stored centre, with support and eligibility."""
    sup = ix.family_support(read_detections(spark, data_dir))
    vecs = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    assignment = cl.assign_to_centers(vecs, read_table(spark, data_dir, "kmeans_centers"), "family_id")
    return cluster_members(assignment, named_vectors(spark, data_dir, sup), sup, cfg)


def summarize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, summed squared distance, sorted members and ineligible count of each stored cluster."""
    return cl.summarize_clusters(stored_members(spark, data_dir)).select(
        "cluster_id", "size", "sse", "members", "n_ineligible"
    )


SUMMARIZE_CLUSTERS_SQL = f"""
WITH a AS ({ASSIGN_CLUSTERS_SQL}),
n AS ({ATTACH_FAMILY_FACTORS_SQL}),
e AS ({FLAG_RARE_FAMILIES_SQL})
SELECT a.cluster_id, count(*)::BIGINT AS size,
       list_reduce(list_sort(list(a.sq_distance)), lambda x, y: x + y) AS sse,
       list_sort(list({{'family': n.family, 'support': n.support}})) AS members,
       count(*) FILTER (WHERE e.ineligible)::BIGINT AS n_ineligible
FROM a JOIN n ON a.family_id = n.family_id JOIN e ON e.family = n.family
GROUP BY a.cluster_id
"""


def drop_tainted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters without a generic or rare member, kept whole."""
    clean = cl.clean_members(stored_members(spark, data_dir))
    return cl.summarize_clusters(clean).select("cluster_id", "size", "sse", "members")


DROP_TAINTED_CLUSTERS_SQL = f"""
SELECT cluster_id, size, sse, members FROM ({SUMMARIZE_CLUSTERS_SQL}) WHERE n_ineligible = 0
"""


def drop_singleton_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of two or more families, whatever their ineligible count."""
    return cl.drop_singletons(cl.summarize_clusters(stored_members(spark, data_dir))).select(
        "cluster_id", "size", "sse", "members", "n_ineligible"
    )


DROP_SINGLETON_CLUSTERS_SQL = f"""
SELECT cluster_id, size, sse, members, n_ineligible FROM ({SUMMARIZE_CLUSTERS_SQL}) WHERE size >= 2
"""


def fresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clusters of two or more stored vectors, tightest first."""
    clean = cl.clean_members(stored_members(spark, data_dir), DEFAULT_CONFIG.min_cluster_size)
    return cl.rank_clusters(cl.summarize_clusters(clean)).select("rank", "cluster_id", "sse", "size", "members")


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster report: clean clusters of two or more, tightest first, written as one text file."""
    ranked = fresh_report(spark, data_dir)
    run = new_run_dir(spark, "rank_clusters")
    out = write_and_reload(ranked, f"{run}/report")
    stores.write_report_text(out, f"{run}/report_text")
    return out


RANK_CLUSTERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY sse, cluster_id))::INTEGER AS rank, cluster_id, sse, size, members
FROM ({SUMMARIZE_CLUSTERS_SQL}) WHERE n_ineligible = 0 AND size >= 2
"""


def kmeans_centers(vectors: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, key: str = "family_id") -> DataFrame:
    """Fitted centres with their sizes: ``cluster_id, center, size``."""
    spark = vectors.sparkSession
    centers = ml.centers_frame(spark, ml.fit_kmeans(vectors, cfg.kmeans_k, cfg.kmeans_max_iter, cfg.seed))
    sizes = cl.assign_to_centers(vectors, centers, key).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size")
    )
    return centers.join(sizes, "cluster_id", "left").select(
        "cluster_id", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size")
    )


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k 1600, at most 200 iterations) on all stored family vectors; centres saved."""
    vecs = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    centers = kmeans_centers(vecs)
    return write_and_reload(centers, f"{new_run_dir(spark, 'fit_kmeans')}/centers")


def cluster_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tight each stored cluster is: members, mean and largest squared distance to its centre.

    Every stored family vector counts, named or not, as in the fit.
    """
    vecs = read_table(spark, data_dir, "family_factors").select(F.col("family_id").cast("long"), "features")
    assignment = cl.assign_to_centers(vecs, read_table(spark, data_dir, "kmeans_centers"), "family_id")
    return assignment.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_vectors"),
        F.avg("sq_distance").alias("mean_sq_distance"),
        F.max("sq_distance").alias("max_sq_distance"),
    )


CLUSTER_COHESION_SQL = f"""
SELECT cluster_id, count(*)::BIGINT AS n_vectors, avg(sq_distance) AS mean_sq_distance, max(sq_distance) AS max_sq_distance
FROM ({ASSIGN_CLUSTERS_SQL}) GROUP BY cluster_id
"""
