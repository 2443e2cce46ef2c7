"""Approximate queries: distinct-host support, heavy families and pair-count quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrier.operators import interactions as ix, sketches
from harrier.sources.tables import read_detections

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_family_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per family (HyperLogLog++, about 1% error) and exact row counts."""
    return sketches.approx_support(ix.with_family(read_detections(spark, data_dir)))


def approx_heavy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families with at least 1% of all detections, estimated in one bounded-memory pass."""
    heavy = sketches.heavy_values(ix.with_family(read_detections(spark, data_dir)), "family", 0.01, 0.001)
    return heavy.withColumnRenamed("est", "est_detections")


def approx_pair_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of detections per host-family pair."""
    counts = ix.infection_counts(read_detections(spark, data_dir))
    return sketches.pair_count_quantiles(counts, QUANTILES)
