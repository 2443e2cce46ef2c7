"""Stores for stage outputs: Parquet by default, the stages' plain-text line forms on request.

Text is written with ``lineSep='\\n'`` and read the same way, so a carriage
return or tab inside a name survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.functions import textforms as tf

LINE_SEP = "\n"


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column ``line`` table as text files (one file when ``single_file``)."""
    out = lines.select(F.col("line").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_SEP).text(path).select(F.col("value").alias("line"))


# Family (or host) dictionary: '(name,id)'.
def write_index_text(index: DataFrame, path: str, name: str = "family", id_col: str = "family_id") -> None:
    bad = index.where(F.col(name).contains(LINE_SEP)).limit(1).count()
    if bad:
        raise ValueError("a dictionary name holds a newline; the text form cannot store it")
    write_lines(index.select(tf.format_index_line(name, id_col).alias("line")), path)


def read_index_text(spark: SparkSession, path: str, name: str = "family", id_col: str = "family_id") -> DataFrame:
    n, i = tf.parse_index_line("line")
    return read_lines(spark, path).select(n.alias(name), i.alias(id_col))


# Latent vectors: '(id,v1<TAB>v2...)'.
def write_factors_text(factors: DataFrame, path: str, id_col: str = "family_id", features: str = "features") -> None:
    write_lines(factors.select(tf.format_factor_line(id_col, features).alias("line")), path)


def read_factors_text(spark: SparkSession, path: str, id_col: str = "family_id", features: str = "features") -> DataFrame:
    i, v = tf.parse_factor_line("line")
    return read_lines(spark, path).select(i.alias(id_col), v.alias(features))


# Id-coded matrix: '(host_id,family_id,count)', one folder per split.
def write_matrix_text(matrix: DataFrame, path: str) -> None:
    """Write each split of ``host_id, family_id, n_detections, split`` to ``<path>/split=<name>``."""
    lines = matrix.select("split", tf.format_matrix_line("host_id", "family_id", "n_detections").alias("value"))
    lines.write.mode("errorifexists").option("lineSep", LINE_SEP).partitionBy("split").text(path)


def read_matrix_text(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    df = spark.read.option("lineSep", LINE_SEP).text(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    h, f, n = tf.parse_matrix_line("value")
    return df.select(h.alias("host_id"), f.alias("family_id"), n.alias("n_detections"), F.col("split").cast("string"))


# Named pair counts: '(guid,(family,count))'.
def write_counts_text(counts: DataFrame, path: str) -> None:
    bad = counts.where(F.col("guid").contains(",") | F.col("family").contains(LINE_SEP)).limit(1).count()
    if bad:
        raise ValueError("a host id holds a comma or a family a newline; the text form cannot store it")
    write_lines(counts.select(tf.format_counts_line("guid", "family", "n_detections").alias("line")), path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    g, f, n = tf.parse_counts_line("line")
    return read_lines(spark, path).select(g.alias("guid"), f.alias("family"), n.alias("n_detections"))


# Cluster report: '(sse,size,(family,support)<TAB>...)', one file in rank order.
def write_report_text(report: DataFrame, path: str) -> None:
    """One text file, lines in rank order.  The report holds at most k rows."""
    lines = report.select(
        "rank", tf.format_report_line("sse", "size", "members").alias("line")
    ).repartition(1).sortWithinPartitions("rank")
    write_lines(lines.select("line"), path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a written report; the single file keeps rank order.

    Numbering runs over one ordered partition, which is fine for a report of at
    most k lines and is the only way to number lines of one text file in order.
    """
    lines = read_lines(spark, path)
    return lines.select(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("line_no"),
        "line",
    )


def parse_report(report_lines: DataFrame) -> DataFrame:
    """Typed rows of a text report: ``cluster_id (= line_no), sse, size, members``."""
    sse, size, members = tf.parse_report_line("line")
    return report_lines.select(
        F.col("line_no").cast("int").alias("cluster_id"), sse.alias("sse"), size.alias("size"), members.alias("members")
    )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
