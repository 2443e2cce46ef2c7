"""Per-cluster victim profiles and the targeted-campaign flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from harrier.functions.families import filled_country, industry_label, known_country

PROFILE_COLUMNS = ["cluster_id", "n_rows", "n_hosts", "n_industries", "n_countries", "is_flagged"]
MATCHES_PER_PART = 500_000
MOST_PARTS = 200  # the default of spark.shuffle.sort.bypassMergeThreshold


def matched_detections(detections: DataFrame, pairs: DataFrame, raw: str = "family_raw") -> DataFrame:
    """``cluster_id`` plus the detection columns, once per (cluster, row) match, country filled."""
    return detections.join(pairs, raw).select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        "guid", "ts", filled_country("country").alias("country"), raw, "industry",
    )


def dealt_by_host(matched: DataFrame) -> DataFrame:
    """Rows dealt out by cluster and host, to more parts the more rows there are.

    A task that groups a part holds its hosts in memory, so parts should stay
    small.  The rows are counted first, which reads the raw names only.  Up to
    ``MOST_PARTS`` parts, Spark writes rows straight to the files of their parts;
    with more it first gathers all matches of a scan split in memory, which takes
    far more than the larger parts do.
    """
    parts = max(matched.sparkSession.sparkContext.defaultParallelism, 1 + matched.count() // MATCHES_PER_PART)
    return matched.repartition(min(parts, MOST_PARTS), "cluster_id", "guid")


def by_host(matched: DataFrame) -> GroupedData:
    """Rows grouped by cluster and host, dealt out first.

    Nearly every row of a scan may bring a new host, so grouping before the
    shuffle would hold a whole split's hosts in memory and save little.
    """
    return dealt_by_host(matched).groupBy("cluster_id", "guid")


def victim_values(matched: DataFrame, *keep: str) -> DataFrame:
    """``cluster_id, kind, value`` and the columns ``keep``: two rows for each match, its industry and its known country."""
    return matched.select("cluster_id", *keep, F.explode(F.array(
        F.struct(F.lit("industry").alias("kind"), industry_label("industry").alias("value")),
        F.struct(F.lit("country").alias("kind"), known_country("country").alias("value")))).alias("v")).select(
        "cluster_id", *keep, "v.kind", "v.value")


def cluster_profile(matched: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """``cluster_id, n_rows, n_hosts, n_industries, n_countries, is_flagged``.

    Industries and countries are few, so they are counted where the rows are
    read; hosts are dealt out first.  One cluster holding a third of all rows
    is still spread over many tasks.  With ``clusters`` given, clusters without a match appear with
    zero counts.  Unknown industry counts as one value; unknown country does not.
    """
    values = victim_values(matched).groupBy("cluster_id", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    is_industry = F.col("kind") == "industry"
    prof = values.groupBy("cluster_id").agg(
        F.sum(F.when(is_industry, F.col("n"))).alias("n_rows"),
        F.count(F.when(is_industry, F.col("value"))).alias("n_industries"),
        F.count(F.when(~is_industry, F.col("value"))).alias("n_countries"),
    ).join(cluster_hosts(matched).groupBy("cluster_id").agg(F.count("guid").alias("n_hosts")), "cluster_id")
    if clusters is not None:
        prof = clusters.select(F.col("cluster_id").cast("int")).distinct().join(prof, "cluster_id", "left")
    counts = ["n_rows", "n_hosts", "n_industries", "n_countries"]
    prof = prof.select("cluster_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return prof.withColumn("is_flagged", (F.col("n_industries") == 1) | (F.col("n_countries") == 1))


def cluster_hosts(matched: DataFrame) -> DataFrame:
    """Distinct ``cluster_id, guid``."""
    return dealt_by_host(matched.select("cluster_id", "guid")).distinct()
