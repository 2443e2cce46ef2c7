"""Incrementally maintained counts over the detection stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.functions.families import day_of, family_of
from harrier.session import new_run_dir
from harrier.sources.tables import DETECTIONS_SCHEMA
from harrier.streaming import state
from harrier.streaming.sources import drain, table_stream

# ---------------------------------------------------------------- (host, family) counts

COUNT_KEYS = ["guid", "family"]


def start_infection_counts(detections_stream: DataFrame, table_root: str, checkpoint_dir: str,
                           every: str | None = None):
    """Keep detection counts per (host, family) in the table at ``table_root``."""
    totals = detections_stream.groupBy("guid", family_of("family_raw").alias("family")).agg(
        F.count(F.lit(1)).alias("n_detections"))
    return [state.start_totals(totals, table_root, checkpoint_dir, every)]


def read_infection_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return state.read_totals(spark, table_root, COUNT_KEYS, "n_detections", "guid string, family string")


def stream_infection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-by-family counts kept current over the detection stream."""
    run = new_run_dir(spark, "stream_infection_counts")
    for q in start_infection_counts(table_stream(spark, data_dir, "detections", DETECTIONS_SCHEMA),
                                    f"{run}/counts", f"{run}/checkpoint"):
        drain(q)
    return read_infection_counts(spark, f"{run}/counts")


# ---------------------------------------------------------------- family support

def start_family_support(detections_stream: DataFrame, table_root: str, checkpoint_dir: str,
                         every: str | None = None):
    """Keep per-family rows and distinct hosts under ``table_root``."""
    rows = detections_stream.select(family_of("family_raw").alias("family"), "guid")
    return state.start_distinct_counts(rows, ["family"], "guid", table_root, checkpoint_dir, every)


def read_family_support(spark: SparkSession, table_root: str) -> DataFrame:
    s = state.read_distinct_counts(spark, table_root, ["family"], "family string")
    return s.select("family", F.col("n_entities").alias("support"), F.col("n_rows").alias("n_detections"))


def stream_family_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family support and detections kept current over the detection stream."""
    run = new_run_dir(spark, "stream_family_support")
    for q in start_family_support(table_stream(spark, data_dir, "detections", DETECTIONS_SCHEMA),
                                  f"{run}/support", f"{run}/checkpoint"):
        drain(q)
    return read_family_support(spark, f"{run}/support")


# ---------------------------------------------------------------- daily family counts

def start_daily_family_counts(detections_stream: DataFrame, table_root: str, checkpoint_dir: str,
                              every: str | None = None):
    """Per (day, family) rows and distinct hosts; a late row adds to the day of its own time."""
    rows = detections_stream.select(day_of("ts").alias("day"), family_of("family_raw").alias("family"), "guid")
    return state.start_distinct_counts(rows, ["day", "family"], "guid", table_root, checkpoint_dir, every)


def read_daily_family_counts(spark: SparkSession, table_root: str) -> DataFrame:
    s = state.read_distinct_counts(spark, table_root, ["day", "family"], "day long, family string")
    return s.select("day", "family", F.col("n_rows").alias("n_detections"), F.col("n_entities").alias("n_hosts"))


def stream_daily_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-family detections and hosts kept current over the detection stream."""
    run = new_run_dir(spark, "stream_daily_family_counts")
    for q in start_daily_family_counts(table_stream(spark, data_dir, "detections", DETECTIONS_SCHEMA),
                                       f"{run}/daily", f"{run}/checkpoint"):
        drain(q)
    return read_daily_family_counts(spark, f"{run}/daily")
