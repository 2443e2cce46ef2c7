"""Typed access to the tables the pipeline reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DETECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("guid", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("family_raw", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DETECTION_COLUMNS = ["guid", "ts", "country", "family_raw", "industry"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections").select(*DETECTION_COLUMNS)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines").select("log_file", "line_no", "line")
