"""Descriptive queries over detections: family and host activity, targeting, daily counts, co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG
from harrier.functions.families import is_generic
from harrier.operators import activity as act, interactions as ix
from harrier.plans.common import write_and_reload
from harrier.plans.interactions import family_sql
from harrier.session import new_run_dir
from harrier.sources.tables import read_detections

_DAY_SQL = "((ts - ((ts % 86400) + 86400) % 86400) // 86400)::BIGINT"
_KNOWN_COUNTRY_SQL = "CASE WHEN country IS NOT NULL AND country <> '' AND country <> 'XXX' THEN country END"
_FAMS_SQL = f"SELECT *, {family_sql()} AS family FROM detections"


def _fams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.with_family(read_detections(spark, data_dir))


def family_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, hosts, raw names and first/last time per family."""
    return act.family_activity(_fams(spark, data_dir))


FAMILY_ACTIVITY_SQL = f"""
SELECT family, count(*)::BIGINT AS n_detections, count(DISTINCT guid)::BIGINT AS support,
       count(DISTINCT family_raw)::BIGINT AS n_raw_names, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_FAMS_SQL}) GROUP BY family
"""


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, families, time range and known countries per host."""
    return act.host_activity(_fams(spark, data_dir))


HOST_ACTIVITY_SQL = f"""
SELECT guid, count(*)::BIGINT AS n_detections, count(DISTINCT family)::BIGINT AS n_families,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT {_KNOWN_COUNTRY_SQL})::BIGINT AS n_countries
FROM ({_FAMS_SQL}) GROUP BY guid
"""


def family_cooccurrence(spark: SparkSession, data_dir: str, min_hosts: int = 2) -> DataFrame:
    """Hosts shared by each pair of families."""
    return act.cooccurrence(_fams(spark, data_dir), min_hosts)


FAMILY_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT DISTINCT guid, family FROM ({_FAMS_SQL}))
SELECT a.family AS family_a, b.family AS family_b, count(*)::BIGINT AS n_hosts
FROM p a JOIN p b ON a.guid = b.guid AND a.family < b.family
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def infection_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families that tend to reach a host within a day after another one, to tell droppers from what they bring in."""
    starts = _fams(spark, data_dir).groupBy("guid", "family").agg(F.min("ts").alias("start"))
    return act.chains(write_and_reload(starts, new_run_dir(spark, "family_starts")))


INFECTION_CHAINS_SQL = f"""
WITH s AS (SELECT guid, family, min(ts) AS start FROM ({_FAMS_SQL}) GROUP BY ALL),
c AS (SELECT a.family, b.family AS next_family, count(*) AS n FROM s a JOIN s b
      ON a.guid = b.guid AND b.start > a.start AND b.start - a.start <= 86400 GROUP BY ALL),
h AS (SELECT family, count(*) AS n_hosts FROM s GROUP BY ALL)
SELECT c.family, c.next_family, c.n AS n_followed, coalesce(r.n, 0) AS n_reversed, h.n_hosts, c.n / h.n_hosts AS follow_rate
FROM c JOIN h ON h.family = c.family LEFT JOIN c r ON r.family = c.next_family AND r.next_family = c.family
WHERE c.n >= 3
"""


def family_targeting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries, known countries and top-country concentration per family."""
    return act.targeting_profile(_fams(spark, data_dir))


FAMILY_TARGETING_PROFILE_SQL = f"""
WITH f AS (SELECT family, industry, {_KNOWN_COUNTRY_SQL} AS c FROM ({_FAMS_SQL})),
b AS (SELECT family, count(*)::BIGINT AS n_rows, count(DISTINCT industry)::BIGINT AS n_industries,
             count(DISTINCT c)::BIGINT AS n_countries FROM f GROUP BY family),
k AS (SELECT family, c, count(*) AS k FROM f WHERE c IS NOT NULL GROUP BY 1, 2),
t AS (SELECT family, c AS top_country, k / sum(k) OVER (PARTITION BY family) AS top_country_share,
             row_number() OVER (PARTITION BY family ORDER BY k DESC, c) AS rn FROM k)
SELECT b.family, b.n_rows, b.n_industries, b.n_countries, t.top_country, t.top_country_share
FROM b LEFT JOIN (SELECT * FROM t WHERE rn = 1) t ON b.family = t.family
"""


def targeted_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single non-generic families with support >= 3 confined to one industry or one known country."""
    fams = _fams(spark, data_dir)
    prof = act.targeting_profile(fams).select("family", "n_industries", "n_countries")
    sup = ix.family_support(fams).select("family", "support")
    cfg = DEFAULT_CONFIG
    return (
        sup.join(prof, "family")
        .where((F.col("support") >= cfg.min_support) & ~is_generic("family", cfg.generic_families))
        .where((F.col("n_industries") == 1) | (F.col("n_countries") == 1))
        .select("family", "support", "n_industries", "n_countries")
    )


TARGETED_FAMILIES_SQL = f"""
SELECT p.family, s.support, p.n_industries, p.n_countries
FROM ({FAMILY_TARGETING_PROFILE_SQL}) p
JOIN (SELECT family, count(DISTINCT guid)::BIGINT AS support FROM ({_FAMS_SQL}) GROUP BY family) s ON p.family = s.family
WHERE s.support >= 3 AND p.family NOT IN ('TROJ_GEN', 'TROJ_GE', 'Malware', 'TROJ_GENERIC', 'HI', 'TROJ_SPNR')
  AND (p.n_industries = 1 OR p.n_countries = 1)
"""


def daily_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and distinct hosts per family per day of event time."""
    return act.daily_counts(_fams(spark, data_dir)).select("day", "family", "n_detections", "n_hosts")


DAILY_FAMILY_COUNTS_SQL = f"""
SELECT {_DAY_SQL} AS day, family, count(*)::BIGINT AS n_detections, count(DISTINCT guid)::BIGINT AS n_hosts
FROM ({_FAMS_SQL}) GROUP BY 1, 2
"""


def family_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts newly hit per family and day, with the running total."""
    return act.spread_daily(_fams(spark, data_dir)).select("family", "day", "new_hosts", "cumulative_hosts")


FAMILY_SPREAD_DAILY_SQL = f"""
WITH f AS (SELECT family, guid, min(ts) AS ts FROM ({_FAMS_SQL}) GROUP BY 1, 2),
n AS (SELECT family, {_DAY_SQL} AS day, count(*)::BIGINT AS new_hosts FROM f GROUP BY 1, 2)
SELECT family, day, new_hosts,
       (sum(new_hosts) OVER (PARTITION BY family ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_hosts
FROM n
"""
