"""Stage 1 queries: detection fields, dictionaries, pair counts, the split and the matrix.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.config import DEFAULT_CONFIG, PipelineConfig
from harrier.functions.families import family_of, filled_country, industry_label
from harrier.operators import indexing, interactions as ix
from harrier.plans.common import write_and_reload
from harrier.session import new_run_dir
from harrier.sources import stores, versioned
from harrier.sources.tables import read_detections, read_table

# The family rule in DuckDB: text before the first '.', trailing '_' removed, first two '_' parts.
FAMILY_SQL_EXPR = "array_to_string(string_split(rtrim(split_part({col}, '.', 1), '_'), '_')[1:2], '_')"


def family_sql(col: str = "family_raw") -> str:
    return FAMILY_SQL_EXPR.format(col=col)


# ---------------------------------------------------------------- per-field rules

def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct country value maps to its filled form, and how many rows carry it."""
    d = read_detections(spark, data_dir)
    return d.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "country", filled_country("country").alias("country_filled"), "n_rows"
    )


FILL_MISSING_COUNTRY_SQL = """
SELECT country,
       CASE WHEN country IS NULL OR country = '' THEN 'XXX' ELSE country END AS country_filled,
       count(*)::BIGINT AS n_rows
FROM detections GROUP BY country
"""


def normalize_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw detection name with its two-level family and row count."""
    d = read_detections(spark, data_dir)
    return d.groupBy("family_raw").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "family_raw", family_of("family_raw").alias("family"), "n_rows"
    )


NORMALIZE_FAMILY_SQL = f"""
SELECT family_raw, {family_sql()} AS family, count(*)::BIGINT AS n_rows
FROM detections GROUP BY family_raw
"""


def label_unknown_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct industry with the label it is counted under ('-' becomes 'Not specified')."""
    d = read_detections(spark, data_dir)
    return d.groupBy("industry").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "industry", industry_label("industry").alias("industry_label"), "n_rows"
    )


LABEL_UNKNOWN_INDUSTRY_SQL = """
SELECT industry, CASE WHEN industry = '-' THEN 'Not specified' ELSE industry END AS industry_label,
       count(*)::BIGINT AS n_rows
FROM detections GROUP BY industry
"""


# ---------------------------------------------------------------- counts and dictionaries

def count_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per (host, family), written with readable names."""
    counts = ix.infection_counts(read_detections(spark, data_dir))
    return write_and_reload(counts, f"{new_run_dir(spark, 'count_infections')}/infection_counts")


COUNT_INFECTIONS_SQL = f"""
SELECT guid, {family_sql()} AS family, count(*)::BIGINT AS n_detections
FROM detections GROUP BY 1, 2
"""


def host_index(detections: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return indexing.dense_index(detections, "guid", "host_id", cfg.index_bucket_hex)


def family_index(detections: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return indexing.dense_index(ix.with_family(detections), "family", "family_id", cfg.index_bucket_hex)


def build_host_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense host ids 0..H-1, written as the host dictionary."""
    idx = host_index(read_detections(spark, data_dir))
    return write_and_reload(idx, f"{new_run_dir(spark, 'build_host_index')}/host_index")


BUILD_HOST_INDEX_SQL = """
SELECT guid, (row_number() OVER (ORDER BY md5(guid), guid) - 1)::BIGINT AS host_id
FROM (SELECT DISTINCT guid FROM detections WHERE guid IS NOT NULL)
"""


def build_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense family ids 0..F-1, written as the family dictionary."""
    idx = family_index(read_detections(spark, data_dir))
    return write_and_reload(idx, f"{new_run_dir(spark, 'build_family_index')}/family_index")


BUILD_FAMILY_INDEX_SQL = f"""
SELECT family, (row_number() OVER (ORDER BY md5(family), family) - 1)::BIGINT AS family_id
FROM (SELECT DISTINCT {family_sql()} AS family FROM detections)
"""


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with dense host ids and the stored family ids; unindexed families drop out."""
    d = read_detections(spark, data_dir)
    counts = ix.infection_counts(d)
    fam_index = read_table(spark, data_dir, "family_index")
    enc = ix.encode_pairs(counts, host_index(d), fam_index)
    return enc.select("guid", "family", "host_id", F.col("family_id").cast("long"), "n_detections")


ENCODE_INTERACTIONS_SQL = f"""
WITH c AS (SELECT guid, {family_sql()} AS family, count(*)::BIGINT AS n_detections FROM detections GROUP BY 1, 2),
h AS ({BUILD_HOST_INDEX_SQL})
SELECT c.guid, c.family, h.host_id, fi.family_id::BIGINT AS family_id, c.n_detections
FROM c JOIN h ON c.guid = h.guid JOIN family_index fi ON c.family = fi.family
"""

SPLIT_SQL_EXPR = "CASE WHEN substr(md5(concat_ws('|', '{seed}', guid, family)), 1, 8) < '{hex}' THEN 'train' ELSE 'test' END"


def split_sql(cfg: PipelineConfig = DEFAULT_CONFIG) -> str:
    return SPLIT_SQL_EXPR.format(seed=cfg.seed, hex=format(ix.split_threshold(cfg.train_fraction), "08x"))


def split_pairs(detections: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return ix.assign_split(ix.infection_counts(detections), cfg.seed, cfg.train_fraction)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with 'train' or 'test', written as separately readable partitions."""
    pairs = split_pairs(read_detections(spark, data_dir))
    return write_and_reload(pairs, f"{new_run_dir(spark, 'split_train_test')}/pairs", ["split"])


SPLIT_TRAIN_TEST_SQL = f"""
SELECT guid, family, n_detections, {split_sql()} AS split
FROM ({COUNT_INFECTIONS_SQL})
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and detections in each split."""
    return ix.split_sizes(split_pairs(read_detections(spark, data_dir)))


SPLIT_SIZES_SQL = f"""
SELECT s.split, count(p.guid)::BIGINT AS n_pairs, coalesce(sum(p.n_detections), 0)::BIGINT AS n_detections
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN ({SPLIT_TRAIN_TEST_SQL}) p ON p.split = s.split
GROUP BY s.split
"""


def binarize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair rated 1.0 with 32-bit host and family ids."""
    d = read_detections(spark, data_dir)
    enc = ix.encode_pairs(ix.infection_counts(d), host_index(d), family_index(d))
    return ix.binarize(enc).select("guid", "family", "host_id", "family_id", "rating")


BINARIZE_INTERACTIONS_SQL = f"""
WITH c AS ({COUNT_INFECTIONS_SQL}), h AS ({BUILD_HOST_INDEX_SQL}), f AS ({BUILD_FAMILY_INDEX_SQL})
SELECT c.guid, c.family, h.host_id::INTEGER AS host_id, f.family_id::INTEGER AS family_id, 1.0::DOUBLE AS rating
FROM c JOIN h ON c.guid = h.guid JOIN f ON c.family = f.family
"""


def family_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts (support) and rows per family."""
    return ix.family_support(read_detections(spark, data_dir))


FAMILY_SUPPORT_SQL = f"""
SELECT {family_sql()} AS family, count(DISTINCT guid)::BIGINT AS support, count(*)::BIGINT AS n_detections
FROM detections GROUP BY 1
"""


def name_family_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored family ids decoded to names beside their support."""
    fam_index = read_table(spark, data_dir, "family_index")
    sup = ix.family_support(read_detections(spark, data_dir))
    return fam_index.join(sup, "family").select(F.col("family_id").cast("long"), "family", "support")


NAME_FAMILY_SUPPORT_SQL = f"""
SELECT fi.family_id::BIGINT AS family_id, fi.family, s.support
FROM family_index fi JOIN ({FAMILY_SUPPORT_SQL}) s ON fi.family = s.family
"""


# ---------------------------------------------------------------- stored dictionary

def extend_stored_dictionary(spark: SparkSession, root: str, detections: DataFrame,
                             cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the families of ``detections`` into the versioned dictionary at ``root``.

    The latest complete version is read, existing ids are kept, unseen families
    get ids after the current maximum, and the result is committed as the next
    version.  Until that write completes, readers keep seeing the old version,
    so a failed run leaves the stored dictionary intact.  Returns the new
    version with ``is_new`` relative to the old one.
    """
    latest = versioned.latest_version(spark, root)
    if latest is None:
        raise ValueError(f"no committed dictionary under {root}")
    old = spark.read.parquet(latest[1]).select("family", F.col("family_id").cast("long"))
    merged = indexing.extend_index(old, ix.with_family(detections), "family", "family_id", cfg.index_bucket_hex)
    path = versioned.commit_version(merged.select("family", "family_id"), root, latest[0] + 1)
    new = spark.read.parquet(path)
    return new.join(old.select("family", F.lit(False).alias("_old")), "family", "left").select(
        "family", F.col("family_id").cast("long"), F.col("_old").isNull().alias("is_new")
    )


def extend_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current families into the stored dictionary, keeping old ids, as its next version."""
    root = f"{new_run_dir(spark, 'extend_family_index')}/family_index"
    stored = read_table(spark, data_dir, "family_index").select("family", F.col("family_id").cast("long"))
    versioned.commit_version(stored, root, 1)
    return extend_stored_dictionary(spark, root, read_detections(spark, data_dir))


EXTEND_FAMILY_INDEX_SQL = f"""
WITH fams AS (SELECT DISTINCT {family_sql()} AS family FROM detections),
fresh AS (SELECT family FROM fams WHERE family NOT IN (SELECT family FROM family_index)),
top AS (SELECT coalesce(max(family_id), -1) AS m FROM family_index)
SELECT family, family_id::BIGINT AS family_id, false AS is_new FROM family_index
UNION ALL
SELECT family, (top.m + row_number() OVER (ORDER BY md5(family), family))::BIGINT, true
FROM fresh, top
"""


def store_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the family dictionary as '(family,id)' text lines and read it back."""
    idx = read_table(spark, data_dir, "family_index").select("family", F.col("family_id").cast("long"))
    path = f"{new_run_dir(spark, 'store_family_index')}/family_index_text"
    stores.write_index_text(idx, path)
    return stores.read_index_text(spark, path)


STORE_FAMILY_INDEX_SQL = "SELECT family, family_id::BIGINT AS family_id FROM family_index"


def family_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the stored family dictionary has drifted from the current detections.

    One row per family that is indexed or detected: ``status`` is 'indexed'
    (in both), 'new' (detected, not indexed: it gets no vector until the
    dictionary is extended) or 'stale' (indexed, no longer detected).
    """
    stored = read_table(spark, data_dir, "family_index").select("family", F.col("family_id").cast("long"))
    sup = ix.family_support(read_detections(spark, data_dir))
    both = stored.join(sup, "family", "full_outer")
    status = (F.when(F.col("family_id").isNull(), F.lit("new"))
              .when(F.col("support").isNull(), F.lit("stale")).otherwise(F.lit("indexed")))
    return both.select(
        "family", "family_id",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("n_detections", F.lit(0)).cast("long").alias("n_detections"),
        status.alias("status"),
    )


FAMILY_INDEX_DRIFT_SQL = f"""
SELECT coalesce(fi.family, s.family) AS family, fi.family_id::BIGINT AS family_id,
       coalesce(s.support, 0)::BIGINT AS support, coalesce(s.n_detections, 0)::BIGINT AS n_detections,
       CASE WHEN fi.family_id IS NULL THEN 'new' WHEN s.support IS NULL THEN 'stale' ELSE 'indexed' END AS status
FROM family_index fi FULL OUTER JOIN ({FAMILY_SUPPORT_SQL}) s ON fi.family = s.family
"""


def store_interactions(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the id-coded matrix as '(host_id,family_id,count)' text, one folder per split, and read it back."""
    d = read_detections(spark, data_dir)
    pairs = split_pairs(d, cfg)
    matrix = ix.encode_pairs(pairs, host_index(d, cfg), family_index(d, cfg))
    path = f"{new_run_dir(spark, 'store_interactions')}/matrix_text"
    stores.write_matrix_text(matrix.select("host_id", "family_id", "n_detections", "split"), path)
    return stores.read_matrix_text(spark, path)


STORE_INTERACTIONS_SQL = f"""
WITH p AS ({SPLIT_TRAIN_TEST_SQL}), h AS ({BUILD_HOST_INDEX_SQL}), f AS ({BUILD_FAMILY_INDEX_SQL})
SELECT h.host_id, f.family_id, p.n_detections, p.split
FROM p JOIN h ON p.guid = h.guid JOIN f ON p.family = f.family
"""


def store_host_index(spark: SparkSession, data_dir: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the dense host dictionary as '(guid,id)' text lines and read it back."""
    idx = host_index(read_detections(spark, data_dir), cfg)
    path = f"{new_run_dir(spark, 'store_host_index')}/host_index_text"
    stores.write_index_text(idx, path, "guid", "host_id")
    return stores.read_index_text(spark, path, "guid", "host_id")


STORE_HOST_INDEX_SQL = BUILD_HOST_INDEX_SQL
