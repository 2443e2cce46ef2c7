"""Stage 4 queries: report members, matching detections to clusters, victim profiles and evidence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.families import day_of, industry_label, known_country
from harrier.operators import matching, profiles
from harrier.operators.activity import cooccurrence
from harrier.plans.common import write_and_reload
from harrier.plans.interactions import family_sql
from harrier.session import new_run_dir
from harrier.sources import stores
from harrier.sources.tables import read_detections, read_table

EVIDENCE_COLUMNS = ["cluster_id", "label", "guid", "ts", "country", "family_raw", "industry"]


# ---------------------------------------------------------------- the report as text

def parse_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored text report as typed rows with every member kept."""
    return stores.parse_report(read_table(spark, data_dir, "cluster_report_lines"))


_LINE_RE = r"'^\(([^,]*),([^,]*),(.*)\)$'"
_ITEM_RE = r"'^\((.*),([0-9]+)\)$'"
PARSE_CLUSTER_REPORT_SQL = f"""
WITH p AS (
  SELECT line_no, regexp_extract(line, {_LINE_RE}, 1) AS sse_s, regexp_extract(line, {_LINE_RE}, 2) AS size_s,
         regexp_extract(line, {_LINE_RE}, 3) AS items
  FROM cluster_report_lines
)
SELECT line_no::INTEGER AS cluster_id, sse_s::DOUBLE AS sse, size_s::BIGINT AS size,
       list_transform(list_filter(string_split(items, chr(9)), lambda s: s <> ''),
                      lambda s: {{'family': regexp_extract(s, {_ITEM_RE}, 1),
                                  'support': regexp_extract(s, {_ITEM_RE}, 2)::BIGINT}}) AS members
FROM p
"""


def extract_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names of each report line by the strict name rule, in order of appearance."""
    return matching.extracted_members(read_table(spark, data_dir, "cluster_report_lines"))


EXTRACT_CLUSTER_MEMBERS_SQL = r"""
SELECT line_no::INTEGER AS cluster_id, unnest(range(1, len(m) + 1))::INTEGER AS pos, unnest(m) AS member
FROM (SELECT line_no, regexp_extract_all(line, '\(([A-Za-z0-9_-]*),[0-9]+\)', 1) AS m FROM cluster_report_lines)
"""


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report line's member names joined by tabs."""
    return matching.cluster_labels(read_table(spark, data_dir, "cluster_report_lines"))


LABEL_CLUSTERS_SQL = r"""
SELECT line_no::INTEGER AS cluster_id, array_to_string(m, chr(9)) AS label, len(m)::INTEGER AS n_members
FROM (SELECT line_no, regexp_extract_all(line, '\(([A-Za-z0-9_-]*),[0-9]+\)', 1) AS m FROM cluster_report_lines)
"""


# ---------------------------------------------------------------- matching and profiles

@dataclass
class ClusterMatch:
    pairs: DataFrame  # family_raw, cluster_id (materialised)
    matched: DataFrame  # cluster_id + detection columns, country filled
    profile: DataFrame  # cluster_id, n_rows, n_hosts, n_industries, n_countries, is_flagged


def match_clusters(detections: DataFrame, members: DataFrame, clusters: DataFrame,
                   match: str = "contains") -> ClusterMatch:
    """Match detections to clusters by member names and profile every cluster.

    The (raw name, cluster) pairs come from the distinct raw names only and are
    stored in the shared folder.  Read back, their size in bytes is known, so
    the planner itself chooses to broadcast them to the detection scan or to
    shuffle, splitting hot raw names.
    """
    pairs = write_and_reload(matching.name_cluster_pairs(detections, members, match),
                             new_run_dir(detections.sparkSession, "name_cluster_pairs"))
    matched = profiles.matched_detections(detections, pairs)
    profile = profiles.cluster_profile(matched, clusters)
    return ClusterMatch(pairs, matched, profile)


def _report_match(spark: SparkSession, data_dir: str, match: str = "contains") -> tuple[ClusterMatch, DataFrame]:
    report = read_table(spark, data_dir, "cluster_report_lines")
    members = matching.extracted_members(report).where(F.col("member") != "")
    clusters = report.select(F.col("line_no").cast("int").alias("cluster_id"))
    return match_clusters(read_detections(spark, data_dir), members, clusters, match), report


def reported_matches(spark: SparkSession, data_dir: str) -> ClusterMatch:
    """Matches and profiles of the clusters of the stored report."""
    return _report_match(spark, data_dir)[0]


def match_cluster_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections of every reported cluster, by substring match of a member name."""
    return _report_match(spark, data_dir)[0].matched


_NONEMPTY_MEMBERS_SQL = f"SELECT cluster_id, member FROM ({EXTRACT_CLUSTER_MEMBERS_SQL}) WHERE member <> ''"
_FILLED_COUNTRY_SQL = "CASE WHEN d.country IS NULL OR d.country = '' THEN 'XXX' ELSE d.country END"


def _matched_sql(pairs_sql: str) -> str:
    return f"""
SELECT p.cluster_id, d.guid, d.ts, {_FILLED_COUNTRY_SQL} AS country, d.family_raw, d.industry
FROM detections d JOIN ({pairs_sql}) p ON d.family_raw = p.family_raw
"""


CONTAINS_PAIRS_SQL = f"""
SELECT DISTINCT n.family_raw, m.cluster_id
FROM (SELECT DISTINCT family_raw FROM detections) n JOIN ({_NONEMPTY_MEMBERS_SQL}) m ON contains(n.family_raw, m.member)
"""
EXACT_PAIRS_SQL = f"""
SELECT DISTINCT n.family_raw, m.cluster_id
FROM (SELECT DISTINCT family_raw FROM detections) n JOIN ({_NONEMPTY_MEMBERS_SQL}) m ON {family_sql('n.family_raw')} = m.member
"""
MATCH_CLUSTER_DETECTIONS_SQL = _matched_sql(CONTAINS_PAIRS_SQL)


def match_cluster_detections_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections of every reported cluster whose normalised family equals a member name."""
    return _report_match(spark, data_dir, "exact")[0].matched


MATCH_CLUSTER_DETECTIONS_EXACT_SQL = _matched_sql(EXACT_PAIRS_SQL)


def _profile_sql(matched_sql: str) -> str:
    return f"""
WITH m AS ({matched_sql}),
a AS (SELECT cluster_id, count(*) AS n_rows, count(DISTINCT guid) AS n_hosts,
             count(DISTINCT CASE WHEN industry = '-' THEN 'Not specified' ELSE industry END) AS n_industries,
             count(DISTINCT CASE WHEN country <> 'XXX' THEN country END) AS n_countries
      FROM m GROUP BY cluster_id)
SELECT r.line_no::INTEGER AS cluster_id, coalesce(a.n_rows, 0)::BIGINT AS n_rows, coalesce(a.n_hosts, 0)::BIGINT AS n_hosts,
       coalesce(a.n_industries, 0)::BIGINT AS n_industries, coalesce(a.n_countries, 0)::BIGINT AS n_countries,
       (coalesce(a.n_industries, 0) = 1 OR coalesce(a.n_countries, 0) = 1) AS is_flagged
FROM cluster_report_lines r LEFT JOIN a ON a.cluster_id = r.line_no
"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows, hosts, industries and known countries of every cluster, and the flag."""
    return _report_match(spark, data_dir)[0].profile


CLUSTER_PROFILE_SQL = _profile_sql(MATCH_CLUSTER_DETECTIONS_SQL)


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts behind each cluster's matched detections."""
    return profiles.cluster_hosts(_report_match(spark, data_dir)[0].matched)


CLUSTER_HOSTS_SQL = f"SELECT DISTINCT cluster_id, guid FROM ({MATCH_CLUSTER_DETECTIONS_SQL})"


# ---------------------------------------------------------------- evidence

def flagged_clusters(profile: DataFrame, labels: DataFrame) -> DataFrame:
    """Flagged clusters with their labels and counts (at most one row per reported cluster)."""
    return profile.where("is_flagged").join(labels.select("cluster_id", "label"), "cluster_id", "left").select(
        "cluster_id", F.coalesce("label", F.lit("")).alias("label"),
        "n_rows", "n_hosts", "n_industries", "n_countries",
    )


def export_evidence(cm: ClusterMatch, labels: DataFrame, out_dir: str,
                    cfg: PipelineConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write flagged clusters' detections and host lists, one folder per cluster.

    Rows are spread over ``ceil(n_rows / evidence_rows_per_file)`` hash salts per
    cluster before writing, so a huge cluster is written by many tasks and a
    small one lands in one file.  The detections are scanned once for the
    profile and once for the evidence.  Returns (flagged, evidence, hosts) read back.
    """
    flagged = flagged_clusters(cm.profile, labels)
    flagged = write_and_reload(flagged, f"{out_dir}/flagged")
    per_file = cfg.evidence_rows_per_file
    salts = flagged.select(
        "cluster_id", "label", F.greatest(F.lit(1), F.ceil(F.col("n_rows") / F.lit(per_file))).cast("int").alias("_files")
    )
    evidence = cm.matched.join(salts, "cluster_id")
    evidence = evidence.withColumn(
        "_salt", F.pmod(F.xxhash64("guid", "ts", "family_raw", "industry", "country"), F.col("_files"))
    ).repartition("cluster_id", "_salt").select(*EVIDENCE_COLUMNS)
    evidence = write_and_reload(evidence, f"{out_dir}/evidence", ["cluster_id"])
    # Host lists come from the stored evidence (flagged clusters only), not another pass over all detections.
    hosts = profiles.cluster_hosts(evidence).join(salts.select("cluster_id", "_files"), "cluster_id").repartition(
        "cluster_id", F.pmod(F.xxhash64("guid"), F.col("_files"))).select("cluster_id", "guid")
    hosts = write_and_reload(hosts, f"{out_dir}/hosts", ["cluster_id"])
    return flagged, evidence, hosts


def _report_evidence(spark: SparkSession, data_dir: str, name: str, match: str = "contains"):
    cm, report = _report_match(spark, data_dir, match)
    labels = matching.cluster_labels(report)
    return export_evidence(cm, labels, new_run_dir(spark, name))


def export_cluster_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw detections of every flagged cluster, written one folder per cluster."""
    return _report_evidence(spark, data_dir, "export_cluster_detections")[1]


_FLAGGED_SQL = f"SELECT cluster_id FROM ({CLUSTER_PROFILE_SQL}) WHERE is_flagged"
EXPORT_CLUSTER_DETECTIONS_SQL = f"""
SELECT m.cluster_id, l.label, m.guid, m.ts, m.country, m.family_raw, m.industry
FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) m JOIN ({LABEL_CLUSTERS_SQL}) l ON l.cluster_id = m.cluster_id
WHERE m.cluster_id IN ({_FLAGGED_SQL})
"""


def export_cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts of every flagged cluster, written one folder per cluster."""
    return _report_evidence(spark, data_dir, "export_cluster_hosts")[2]


EXPORT_CLUSTER_HOSTS_SQL = f"SELECT cluster_id, guid FROM ({CLUSTER_HOSTS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL})"


def analyze_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: flag clusters confined to one industry or country and export their evidence."""
    return _report_evidence(spark, data_dir, "analyze_clusters")[0]


def _analyze_sql(profile_sql: str) -> str:
    return f"""
SELECT p.cluster_id, l.label, p.n_rows, p.n_hosts, p.n_industries, p.n_countries
FROM ({profile_sql}) p JOIN ({LABEL_CLUSTERS_SQL}) l ON l.cluster_id = p.cluster_id WHERE p.is_flagged
"""


ANALYZE_CLUSTERS_SQL = _analyze_sql(CLUSTER_PROFILE_SQL)


def analyze_clusters_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4 with exact family matching instead of substring matching."""
    return _report_evidence(spark, data_dir, "analyze_clusters_exact", "exact")[0]


ANALYZE_CLUSTERS_EXACT_SQL = _analyze_sql(_profile_sql(MATCH_CLUSTER_DETECTIONS_EXACT_SQL))


# ---------------------------------------------------------------- campaign analytics

def timeline(evidence: DataFrame) -> DataFrame:
    """Per flagged cluster and day: matched rows, hosts, and hosts first hit that day."""
    ev = evidence.withColumn("day", day_of("ts"))
    daily = ev.groupBy("cluster_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("guid").alias("n_hosts")
    )
    first = ev.groupBy("cluster_id", "guid").agg(F.min("ts").alias("_first")).withColumn("day", day_of("_first"))
    fresh = first.groupBy("cluster_id", "day").agg(F.count(F.lit(1)).alias("new_hosts"))
    return daily.join(fresh, ["cluster_id", "day"], "left").select(
        "cluster_id", "day", "n_rows", "n_hosts", F.coalesce("new_hosts", F.lit(0)).cast("long").alias("new_hosts")
    )


def victim_breakdown(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy("cluster_id", "country", "industry").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("guid").alias("n_hosts")
    )


def _flagged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    cm, _ = _report_match(spark, data_dir)
    flagged = write_and_reload(cm.profile.where("is_flagged").select("cluster_id"),
                               new_run_dir(spark, "flagged_clusters"))
    return cm.matched.join(flagged, "cluster_id", "left_semi")


def campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day activity of every flagged cluster."""
    return timeline(_flagged_matches(spark, data_dir))


_DAY_SQL = "((ts - ((ts % 86400) + 86400) % 86400) // 86400)::BIGINT"
CAMPAIGN_TIMELINE_SQL = f"""
WITH e AS (SELECT cluster_id, guid, ts, {_DAY_SQL} AS day FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL})),
d AS (SELECT cluster_id, day, count(*)::BIGINT AS n_rows, count(DISTINCT guid)::BIGINT AS n_hosts FROM e GROUP BY 1, 2),
f AS (SELECT cluster_id, {_DAY_SQL.replace('ts', 'mts')} AS day, count(*) AS new_hosts
      FROM (SELECT cluster_id, guid, min(ts) AS mts FROM e GROUP BY 1, 2) GROUP BY 1, 2)
SELECT d.cluster_id, d.day, d.n_rows, d.n_hosts, coalesce(f.new_hosts, 0)::BIGINT AS new_hosts
FROM d LEFT JOIN f ON d.cluster_id = f.cluster_id AND d.day = f.day
"""


def campaign_victim_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged cluster's evidence broken down by victim country and industry."""
    return victim_breakdown(_flagged_matches(spark, data_dir))


CAMPAIGN_VICTIM_BREAKDOWN_SQL = f"""
SELECT cluster_id, country, industry, count(*)::BIGINT AS n_rows, count(DISTINCT guid)::BIGINT AS n_hosts
FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL}) GROUP BY 1, 2, 3
"""


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of flagged clusters whose evidence shares victim hosts, with the shared host count.

    Campaigns that hit the same hosts may be one operation split across
    clusters.  Built on the salted host co-occurrence, so a host present in
    many clusters is spread over tasks.
    """
    hosts = profiles.cluster_hosts(_flagged_matches(spark, data_dir))
    pairs = cooccurrence(hosts, min_hosts=1, entity="guid", item="cluster_id")
    return pairs.select(F.col("cluster_id_a").alias("cluster_a"), F.col("cluster_id_b").alias("cluster_b"), "n_hosts")


CAMPAIGN_OVERLAP_SQL = f"""
WITH h AS (SELECT DISTINCT cluster_id, guid FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL}))
SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*)::BIGINT AS n_hosts
FROM h a JOIN h b ON a.guid = b.guid AND a.cluster_id < b.cluster_id GROUP BY 1, 2
"""


def host_campaign_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and flagged campaign: matched detections and the first and last time it was hit.

    Lets responders order clean-up by how long and how often each host was exposed.
    """
    return _flagged_matches(spark, data_dir).groupBy("guid", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


HOST_CAMPAIGN_EXPOSURE_SQL = f"""
SELECT guid, cluster_id, count(*)::BIGINT AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL}) GROUP BY guid, cluster_id
"""


def campaign_first_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged campaign, the hosts hit on its first day, with country and industry as detected.

    One row per (cluster, host, country, industry) among the campaign's matched
    rows on the day of its earliest matched row; the first victims hint at the
    entry point.
    """
    ev = _flagged_matches(spark, data_dir).withColumn("day", day_of("ts"))
    first = ev.groupBy("cluster_id").agg(F.min("day").alias("day"))
    return ev.join(first, ["cluster_id", "day"]).groupBy("cluster_id", "day", "guid", "country", "industry").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumnRenamed("day", "first_day")


CAMPAIGN_FIRST_VICTIMS_SQL = f"""
WITH e AS (SELECT cluster_id, guid, country, industry, {_DAY_SQL} AS day
           FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) WHERE cluster_id IN ({_FLAGGED_SQL})),
f AS (SELECT cluster_id, min(day) AS day FROM e GROUP BY cluster_id)
SELECT e.cluster_id, e.day AS first_day, e.guid, e.country, e.industry, count(*)::BIGINT AS n_rows
FROM e JOIN f ON e.cluster_id = f.cluster_id AND e.day = f.day
GROUP BY e.cluster_id, e.day, e.guid, e.country, e.industry
"""


def chance_of_one_value(hosts: DataFrame, population: DataFrame) -> DataFrame:
    """``kind, cluster_id, log10_chance``: how likely a cluster's hosts all share one value by chance.

    ``population`` holds ``kind, value, guid`` of all detections: a value's
    share is its number of distinct hosts over the sum of these numbers within
    its kind.  ``hosts`` holds ``kind, cluster_id, m``.  The chance that m random
    hosts agree is the sum of share^m over all values; powers are taken relative
    to the largest share, in logarithms, so any m gives a finite result.
    """
    sizes = population.distinct().groupBy("kind", "value").count()
    top = sizes.groupBy("kind").agg(F.max("count").alias("largest"), F.sum("count").alias("total"))
    terms = hosts.join(sizes.select("kind", "count"), "kind").join(top, "kind")
    relative = F.sum(F.exp(F.col("m") * F.log(F.col("count") / F.col("largest"))))
    return terms.groupBy("kind", "cluster_id", "m", "largest", "total").agg(
        relative.alias("relative")).select("kind", "cluster_id", (
            F.col("m") * F.log10(F.col("largest") / F.col("total")) + F.log10("relative")).alias("log10_chance"))


def campaign_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged clusters ranked by how unlikely their confinement is by chance.

    A cluster of a few hosts in a common country is often confined by luck; one
    of many hosts in a rare country is not.
    """
    cm, _ = _report_match(spark, data_dir)
    flagged = write_and_reload(cm.profile.where("is_flagged"), new_run_dir(spark, "flagged_clusters"))

    def values(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, "guid", F.explode(F.array(
            F.struct(F.lit("country").alias("kind"), known_country("country").alias("value")),
            F.struct(F.lit("industry").alias("kind"), industry_label("industry").alias("value")))).alias("v")).select(
                *columns, "v.kind", "v.value", "guid").where("value IS NOT NULL")

    confined = flagged.select("cluster_id", F.explode(F.array(
        F.when(F.col("n_countries") == 1, F.lit("country")),
        F.when(F.col("n_industries") == 1, F.lit("industry")))).alias("kind")).where("kind IS NOT NULL")
    hosts = values(cm.matched, "cluster_id").join(confined, ["cluster_id", "kind"]).groupBy("kind", "cluster_id").agg(
        F.count_distinct("guid").alias("m"))
    chances = chance_of_one_value(hosts, values(read_detections(spark, data_dir)))

    def of(kind: str) -> Column:
        # Adding 0 turns a rounded -0.0 into 0.0.
        return F.max(F.when(F.col("kind") == kind, F.round("log10_chance", 6) + F.lit(0.0))).alias(f"{kind}_log10")

    rows = chances.groupBy("cluster_id").agg(of("country"), of("industry"))
    order = Window.orderBy(F.least("country_log10", "industry_log10"), "cluster_id")
    return rows.select(F.row_number().over(order).alias("rank"), "cluster_id", "country_log10", "industry_log10")


def _chance_sql(kind: str, value: str, matched_value: str, count: str) -> str:
    return f"""
{kind}_n AS (SELECT {value} AS v, count(DISTINCT guid) AS n FROM detections d WHERE {value} IS NOT NULL GROUP BY 1),
{kind}_t AS (SELECT max(n) AS top, sum(n) AS total FROM {kind}_n),
{kind}_m AS (SELECT m.cluster_id, count(DISTINCT guid) AS m FROM m JOIN p ON m.cluster_id = p.cluster_id
             WHERE p.{count} = 1 AND {matched_value} IS NOT NULL GROUP BY 1),
{kind}_c AS (SELECT cluster_id, round(m * log10(any_value(top) / any_value(total)) + log10(sum(pow(n / top, m))), 6) + 0.0 AS c
             FROM {kind}_m, {kind}_n, {kind}_t GROUP BY cluster_id, m)"""


_KNOWN_COUNTRY_SQL = "CASE WHEN country <> '' AND country <> 'XXX' THEN country END"
_INDUSTRY_SQL = "CASE WHEN industry = '-' THEN 'Not specified' ELSE industry END"
CAMPAIGN_SIGNIFICANCE_SQL = f"""
WITH m AS ({MATCH_CLUSTER_DETECTIONS_SQL}), p AS (SELECT * FROM ({CLUSTER_PROFILE_SQL}) WHERE is_flagged),
{_chance_sql('country', _KNOWN_COUNTRY_SQL, _KNOWN_COUNTRY_SQL, 'n_countries')},
{_chance_sql('industry', _INDUSTRY_SQL, _INDUSTRY_SQL, 'n_industries')}
SELECT (row_number() OVER (ORDER BY least(a.c, b.c), p.cluster_id))::INTEGER AS rank, p.cluster_id,
       a.c AS country_log10, b.c AS industry_log10
FROM p LEFT JOIN country_c a ON a.cluster_id = p.cluster_id LEFT JOIN industry_c b ON b.cluster_id = p.cluster_id
"""


def family_spread(evidence: DataFrame, members: DataFrame) -> DataFrame:
    """Per cluster, member family and day: rows, hosts, newly hit hosts and the hosts that the member reached first.

    ``evidence`` holds ``cluster_id`` and detection columns, ``members`` is
    ``cluster_id, member``.  A row counts for every member its raw name contains.
    """
    hits = matching.member_hits(evidence.select("family_raw").distinct(), members)
    rows = evidence.join(hits, ["cluster_id", "family_raw"]).withColumn("day", day_of("ts"))
    daily = rows.groupBy("cluster_id", "member", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("guid").alias("n_hosts"))
    first = rows.groupBy("cluster_id", "member", "guid").agg(F.min("ts").alias("first"))
    # Every row counts for some member, so the earliest of the members' first times is the cluster's.
    led = F.col("first") == F.min("first").over(Window.partitionBy("cluster_id", "guid"))
    fresh = first.withColumn("led", led).groupBy("cluster_id", "member", day_of("first").alias("day")).agg(
        F.count(F.lit(1)).alias("new_hosts"), F.count_if("led").alias("led_hosts"))
    so_far = Window.partitionBy("cluster_id", "member").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.join(fresh, ["cluster_id", "member", "day"], "left").fillna(0, ["new_hosts", "led_hosts"]).select(
        "cluster_id", "member", "day", "n_rows", "n_hosts", "new_hosts",
        F.sum("new_hosts").over(so_far).alias("cumulative_hosts"), "led_hosts")


def campaign_family_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each member family of every flagged campaign spread; the one with most ``led_hosts`` led it."""
    members = matching.extracted_members(read_table(spark, data_dir, "cluster_report_lines"))
    return family_spread(_flagged_matches(spark, data_dir), members)


CAMPAIGN_FAMILY_SPREAD_SQL = f"""
WITH e AS (SELECT m.*, {_DAY_SQL} AS day FROM ({MATCH_CLUSTER_DETECTIONS_SQL}) m WHERE cluster_id IN ({_FLAGGED_SQL})),
r AS (SELECT e.cluster_id, n.member, e.day, e.guid, e.ts FROM e
      JOIN (SELECT DISTINCT * FROM ({_NONEMPTY_MEMBERS_SQL})) n ON n.cluster_id = e.cluster_id AND contains(e.family_raw, n.member)),
d AS (SELECT cluster_id, member, day, count(*) AS n_rows, count(DISTINCT guid) AS n_hosts FROM r GROUP BY ALL),
f AS (SELECT cluster_id, member, guid, min(ts) AS first, min(day) AS day FROM r GROUP BY ALL),
h AS (SELECT cluster_id, guid, min(ts) AS first FROM e GROUP BY ALL),
w AS (SELECT f.cluster_id, f.member, f.day, count(*) AS new_hosts, count(*) FILTER (WHERE f.first = h.first) AS led_hosts
      FROM f JOIN h ON f.cluster_id = h.cluster_id AND f.guid = h.guid GROUP BY ALL)
SELECT d.cluster_id, d.member, d.day, n_rows::BIGINT AS n_rows, n_hosts::BIGINT AS n_hosts,
       coalesce(new_hosts, 0)::BIGINT AS new_hosts,
       (sum(coalesce(new_hosts, 0)) OVER (PARTITION BY d.cluster_id, d.member ORDER BY d.day))::BIGINT AS cumulative_hosts,
       coalesce(led_hosts, 0)::BIGINT AS led_hosts
FROM d LEFT JOIN w ON d.cluster_id = w.cluster_id AND d.member = w.member AND d.day = w.day
"""
