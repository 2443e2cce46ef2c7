"""Matching raw detections to clusters by their member names.

Substring matching ("does the raw name contain any member name?") is run on
the distinct raw names only, as an equi-join: every raw name is cut into its
substrings of the lengths that member names actually have, and those are
joined to the member names.  No cross join, no Python, exact for any number
of members.  The (raw name, cluster) pairs found are then joined back to the
detections, so repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrier.functions.families import family_of
from harrier.functions.textforms import report_member_names


def extracted_members(report_lines: DataFrame) -> DataFrame:
    """``cluster_id, pos, member`` from text report lines, by the strict name rule (empty names kept)."""
    return report_lines.select(
        F.col("line_no").cast("int").alias("cluster_id"),
        F.posexplode(report_member_names("line")).alias("pos", "member"),
    ).select("cluster_id", (F.col("pos") + 1).cast("int").alias("pos"), "member")


def cluster_labels(report_lines: DataFrame) -> DataFrame:
    """``cluster_id, label, n_members``: extracted names joined by tabs, one row per line."""
    names = report_member_names("line")
    return report_lines.select(
        F.col("line_no").cast("int").alias("cluster_id"),
        F.array_join(names, "\t").alias("label"),
        F.size(names).cast("int").alias("n_members"),
    )


def member_lengths(members: DataFrame, member: str = "member") -> list[int]:
    """Distinct lengths of the member names; at most the longest name's length values."""
    return sorted(r[0] for r in members.select(F.length(member)).distinct().collect() if r[0])


def substring_pairs(names: DataFrame, members: DataFrame, raw: str = "family_raw",
                    member: str = "member", cluster: str = "cluster_id") -> DataFrame:
    """Distinct ``raw, cluster`` where the raw name contains a member name of that cluster."""
    return member_hits(names, members, raw, member, cluster).select(raw, cluster).distinct()


def member_hits(names: DataFrame, members: DataFrame, raw: str = "family_raw",
                member: str = "member", cluster: str = "cluster_id") -> DataFrame:
    """Distinct ``raw, cluster, member`` where the raw name contains that member name of that cluster.

    ``names`` holds distinct raw names; ``members`` is ``cluster, member`` with
    non-empty members.  Substrings are generated only for the member lengths
    present, so the work is about (name length x distinct member lengths).
    """
    members = members.where(F.col(member).isNotNull() & (F.length(member) > 0)).select(cluster, member).distinct()
    lengths = member_lengths(members, member)
    if not lengths:
        return names.sparkSession.createDataFrame([], f"{raw} string, {cluster} int, {member} string")
    n = F.length(raw)
    cut = (
        names.select(raw)
        .where(F.col(raw).isNotNull())
        .withColumn("_len", F.explode(F.filter(F.array(*[F.lit(x) for x in lengths]), lambda x: x <= n)))
        .withColumn("_pos", F.explode(F.sequence(F.lit(1), n - F.col("_len") + 1)))
        .select(raw, F.substring(F.col(raw), F.col("_pos"), F.col("_len")).alias(member))
    )
    return cut.join(members, member).select(raw, F.col(cluster).cast("int").alias(cluster), member).distinct()


def exact_pairs(names: DataFrame, members: DataFrame, raw: str = "family_raw",
                member: str = "member", cluster: str = "cluster_id") -> DataFrame:
    """Distinct ``raw, cluster`` where the raw name's family equals a member name exactly."""
    members = members.where(F.col(member).isNotNull() & (F.length(member) > 0)).select(cluster, member).distinct()
    fam = names.select(raw).where(F.col(raw).isNotNull()).withColumn(member, family_of(raw))
    return fam.join(members, member).select(raw, F.col(cluster).cast("int").alias(cluster)).distinct()


def name_cluster_pairs(detections: DataFrame, members: DataFrame, match: str = "contains",
                       raw: str = "family_raw") -> DataFrame:
    """``family_raw, cluster_id`` pairs for the distinct raw names of ``detections``."""
    names = detections.select(raw).distinct()
    if match == "contains":
        return substring_pairs(names, members, raw)
    if match == "exact":
        return exact_pairs(names, members, raw)
    raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
