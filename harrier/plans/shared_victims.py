"""Targeted campaigns without a model: families found on largely the same hosts, grouped and profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.operators import indexing, interactions as ix
from harrier.plans.campaigns import export_evidence, match_clusters
from harrier.plans.clustering import FLAG_RARE_FAMILIES_SQL, eligibility
from harrier.plans.common import link_components, write_and_reload
from harrier.plans.interactions import family_sql
from harrier.session import new_run_dir
from harrier.sources.tables import read_detections


def likely_links(hosts: DataFrame) -> DataFrame:
    """Pairs of families that may share half of their hosts: (a, b, a_size, b_size), few beside all that share one.

    ``hosts`` is a stored table of distinct ``family, guid``.  Hosts are ordered
    from the least to the most often hit.  Two families that share half of their
    hosts share one among the first half of both lists, and one more.  So only
    those are joined, and a gateway that sees every family comes last and joins
    none that has three hosts.  Common hosts up to the end of the shorter of two
    first halves are all met there; pairs drop out if even all hosts after it
    could not make up half.
    """
    busy = hosts.groupBy("guid").agg(F.count(F.lit(1)).alias("n_families"))
    run = new_run_dir(hosts.sparkSession, "shared_host_links")
    sizes = write_and_reload(hosts.groupBy("family").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "id", F.monotonically_increasing_id()), f"{run}/sizes")
    place = F.row_number().over(Window.partitionBy("family").orderBy("n_families", "guid"))
    first = write_and_reload(hosts.join(busy, "guid").withColumn("place", place).join(sizes, "family").where(
        F.col("place") <= F.floor(F.col("size") / 2) + 1).select("id", "guid", "n_families", "place", "size"), f"{run}/first")
    ends = first.where(F.col("place") == F.floor(F.col("size") / 2) + 1).select("id", F.struct("n_families", "guid").alias("end"))
    families = sizes.join(ends, "id")

    def side(name: str) -> DataFrame:
        return first.select("guid", F.col("id").alias(f"{name}_id"), F.col("place").alias(f"{name}_place"),
                            F.col("size").alias(f"{name}_size"))

    def named(name: str) -> DataFrame:
        return families.select(F.col("id").alias(f"{name}_id"), F.col("family").alias(name),
                               F.col("size").alias(f"{name}_size"), F.col("end").alias(f"{name}_end"))

    met = side("a").join(side("b"), "guid").where(
        (F.col("a_id") < F.col("b_id")) & (2 * F.least("a_size", "b_size") >= F.greatest("a_size", "b_size"))) \
        .groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("n"), F.max("a_place").alias("a_place"), F.max("b_place").alias("b_place"))
    a_rest, b_rest = (F.col(f"{x}_size") - F.floor(F.col(f"{x}_size") / 2) - 1 for x in "ab")
    rest = F.when(F.col("a_end") <= F.col("b_end"), F.least(a_rest, F.col("b_size") - F.col("b_place"))).otherwise(
        F.least(b_rest, F.col("a_size") - F.col("a_place")))
    return met.join(named("a"), "a_id").join(named("b"), "b_id").where(
        3 * (F.col("n") + rest) >= F.col("a_size") + F.col("b_size")).select("a", "b", "a_size", "b_size")


def shared_host_links(hosts: DataFrame) -> DataFrame:
    """Pairs of families (``a < b``) whose common hosts are at least half of the hosts of either.

    ``hosts`` is a stored table of distinct ``family, guid``.  Common hosts are
    counted in full for the likely pairs only.
    """
    near = write_and_reload(likely_links(hosts), new_run_dir(hosts.sparkSession, "likely_links"))
    common = near.join(hosts.select(F.col("family").alias("a"), "guid"), "a").join(
        hosts.select(F.col("family").alias("b"), "guid"), ["b", "guid"]).groupBy("a", "b", "a_size", "b_size").agg(
        F.count(F.lit(1)).alias("n"))
    return common.where(3 * F.col("n") >= F.col("a_size") + F.col("b_size")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def find_shared_victims(detections: DataFrame, out_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups of eligible families linked by shared hosts, with their victims' profile and the campaign flag.

    Detections and host lists of the flagged groups are written under ``out_dir``.
    """
    rows = ix.with_family(detections)
    eligible = eligibility(ix.family_support(detections), cfg).where(~F.col("ineligible") & (F.col("family") != ""))
    hosts = write_and_reload(rows.where(F.col("guid").isNotNull()).select("family", "guid").distinct().join(
        eligible.select("family"), "family", "left_semi"), f"{out_dir}/family_hosts")
    grouped = write_and_reload(link_components(shared_host_links(hosts), "a", "b").select(
        F.col("component").alias("group_name"), F.col("node").alias("member")), f"{out_dir}/members")
    ids = write_and_reload(indexing.dense_index(grouped, "group_name", "cluster_id").select(
        "group_name", F.col("cluster_id").cast("int")), f"{out_dir}/groups")
    found = match_clusters(detections, grouped.join(ids, "group_name").select("cluster_id", "member"),
                           ids.select("cluster_id"), match="exact")
    export_evidence(found, ids.select("cluster_id", F.col("group_name").alias("label")), out_dir, cfg)
    members = grouped.groupBy("group_name").agg(F.sort_array(F.collect_list("member")).alias("members"))
    return members.join(ids, "group_name").join(found.profile, "cluster_id").select(
        "group_name", "members", "n_rows", "n_hosts", "n_industries", "n_countries", "is_flagged")


def shared_victim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of families that hit largely the same hosts; those within one industry or country are flagged."""
    return find_shared_victims(read_detections(spark, data_dir), new_run_dir(spark, "shared_victim_campaigns"))


SHARED_VICTIM_CAMPAIGNS_SQL = f"""
WITH RECURSIVE d AS (SELECT *, {family_sql()} AS family FROM detections),
e AS (SELECT family FROM ({FLAG_RARE_FAMILIES_SQL}) WHERE NOT ineligible AND family <> ''),
h AS (SELECT DISTINCT family, guid FROM d WHERE guid IS NOT NULL AND family IN (SELECT family FROM e)),
s AS (SELECT family, count(*) AS n FROM h GROUP BY 1),
c AS (SELECT a.family AS a, b.family AS b, count(*) AS n FROM h a JOIN h b ON a.guid = b.guid AND a.family <> b.family GROUP BY 1, 2),
l AS (SELECT c.a, c.b FROM c JOIN s x ON x.family = c.a JOIN s y ON y.family = c.b WHERE c.n >= 0.5 * (x.n + y.n - c.n)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS family, min(b) AS group_name FROM r GROUP BY 1)
SELECT group_name, list_sort(list(DISTINCT family)) AS members, count(*)::BIGINT AS n_rows, count(DISTINCT guid)::BIGINT AS n_hosts,
       count(DISTINCT CASE WHEN industry = '-' THEN 'Not specified' ELSE industry END)::BIGINT AS n_industries,
       count(DISTINCT CASE WHEN country NOT IN ('', 'XXX') THEN country END)::BIGINT AS n_countries,
       (n_industries = 1 OR n_countries = 1) AS is_flagged
FROM d JOIN g USING (family) GROUP BY group_name
"""
