"""From detection events to the (host, family) interaction matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrier.functions.families import family_of

SPLIT_TRAIN = "train"
SPLIT_TEST = "test"


def with_family(detections: DataFrame, raw: str = "family_raw", out: str = "family") -> DataFrame:
    return detections.withColumn(out, family_of(raw))


def infection_counts(detections: DataFrame, entity: str = "guid", item: str = "family") -> DataFrame:
    """``entity, item, n_detections``: detections per pair; repeated rows each count.

    Map-side partial aggregation collapses a busy host's rows before the shuffle.
    """
    if item not in detections.columns:
        detections = with_family(detections, out=item)
    return detections.groupBy(entity, item).agg(F.count(F.lit(1)).alias("n_detections"))


def split_threshold(fraction: float) -> int:
    """Pairs whose 32-bit md5 prefix is below this value go to training."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("train fraction must lie in [0, 1]")
    return int(round(fraction * (1 << 32)))


def split_column(seed: int, fraction: float, entity: str = "guid", item: str = "family"):
    """'train' or 'test' from a seeded md5 of the pair's names: same on every rerun and layout."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(entity), F.col(item)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(bucket < F.lit(split_threshold(fraction)), F.lit(SPLIT_TRAIN)).otherwise(F.lit(SPLIT_TEST))


def assign_split(pairs: DataFrame, seed: int, fraction: float, entity: str = "guid", item: str = "family") -> DataFrame:
    return pairs.withColumn("split", split_column(seed, fraction, entity, item))


def split_sizes(split_pairs: DataFrame) -> DataFrame:
    """``split, n_pairs, n_detections`` for 'train' and 'test' (a split with no pair shows zeros)."""
    sizes = split_pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n_detections").cast("long").alias("n_detections")
    )
    spark = split_pairs.sparkSession
    both = spark.createDataFrame([(SPLIT_TRAIN,), (SPLIT_TEST,)], "split string")
    return both.join(sizes, "split", "left").select(
        "split",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_detections", F.lit(0)).cast("long").alias("n_detections"),
    )


def encode_pairs(counts: DataFrame, host_index: DataFrame, family_index: DataFrame,
                 entity: str = "guid", item: str = "family",
                 entity_id: str = "host_id", item_id: str = "family_id") -> DataFrame:
    """Replace names by dictionary ids; pairs whose names are not indexed drop out.

    The host dictionary grows with the data and is joined by shuffle; the
    family dictionary is small and the adaptive planner broadcasts it.
    """
    return counts.join(host_index.select(entity, entity_id), entity).join(
        family_index.select(item, item_id), item
    )


def binarize(pairs: DataFrame, entity_id: str = "host_id", item_id: str = "family_id",
             mode: str = "binary") -> DataFrame:
    """Ratings with 32-bit ids: 1.0 per pair in ``binary`` mode, the count in ``count`` mode."""
    if mode == "binary":
        rating = F.lit(1.0)
    elif mode == "count":
        rating = F.col("n_detections").cast("double")
    else:
        raise ValueError(f"rating mode must be 'binary' or 'count', not {mode!r}")
    return pairs.withColumn(entity_id, F.col(entity_id).cast("int")).withColumn(
        item_id, F.col(item_id).cast("int")
    ).withColumn("rating", rating)


def family_support(detections: DataFrame, entity: str = "guid", item: str = "family") -> DataFrame:
    """``item, support, n_detections``: distinct hosts and rows per family.

    Aggregated from the pair counts, so the distinct count needs no second
    shuffle of raw rows and a busy host adds one pair per family, not its rows.
    """
    pairs = infection_counts(detections, entity, item)
    return pairs.groupBy(item).agg(
        F.count(F.lit(1)).alias("support"), F.sum("n_detections").cast("long").alias("n_detections")
    )
