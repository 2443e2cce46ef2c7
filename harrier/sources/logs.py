"""Raw detection log files: scanning, parsing into typed rows, and quarantining bad lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.functions.families import filled_country
from harrier.functions.logparse import checked_columns, fields_of

PARSED_COLUMNS = ["log_file", "line_no", "guid", "ts", "country", "family_raw", "industry"]
QUARANTINE_COLUMNS = ["log_file", "line_no", "line", "reason", "n_fields"]

MAX_BROADCAST_SPLITS = 4_000_000


class MalformedLineError(ValueError):
    """A log line broke the fixed five-field schema while running in strict mode."""


def scan_log_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read any number of log shards as ``log_file, line_no, line``, keeping duplicates.

    Lines are split on '\\n' only, so a carriage return stays in the last field.
    Line numbers are exact and computed without reading a file in one task:
    each line belongs to exactly one file split, lines within a split arrive
    in order, and a small table of per-split line counts gives every split its
    offset within its file.  This table is sent to the executors, so the text
    is not shuffled; only beyond ``MAX_BROADCAST_SPLITS`` splits the planner
    chooses.  A file that changes while it is read stops the job instead of
    giving wrong numbers.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("log_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("log_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("log_file", "_start", "_first", "_n",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # A file adds one split, and a full split is a task of its own or half of one at least.
    if len(raw.inputFiles()) + 2 * raw.rdd.getNumPartitions() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    place = F.col("_mid") - F.col("_first")
    return raw.join(splits, ["log_file", "_start"], "left").select(
        "log_file",
        F.when((place >= 0) & (place < F.col("_n")), F.col("_before") + place + F.lit(1)).otherwise(
            F.raise_error(F.concat(F.lit("log file changed while it was read: "), "log_file"))).cast("long").alias("line_no"),
        "line",
    )


def with_parse(lines: DataFrame) -> DataFrame:
    """Add ``_fields, n_fields, ts, reason`` to a ``log_file, line_no, line`` table."""
    # The split runs once per line in its own projection; the checks read its result.
    split = lines.select("log_file", "line_no", "line", fields_of("line").alias("_fields"))
    cols = checked_columns("_fields")
    return split.select("log_file", "line_no", "line", "_fields", *[c.alias(n) for n, c in cols.items()])


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed detection rows of the valid lines; country '' becomes 'XXX'."""
    f = F.col("_fields")
    return parsed.where(F.col("reason").isNull()).select(
        "log_file",
        "line_no",
        F.get(f, 0).alias("guid"),
        "ts",
        filled_country(F.get(f, 2)).alias("country"),
        F.get(f, 3).alias("family_raw"),
        F.get(f, 4).alias("industry"),
    )


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Every rejected line with its reason and field count."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def stop_on_malformed(parsed: DataFrame) -> DataFrame:
    """The same lines; reading a malformed one aborts the job."""
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed log line ("),
                F.col("reason"),
                F.lit(") in "),
                F.coalesce(F.col("log_file"), F.lit("?")),
                F.lit(" line "),
                F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
            )
        )
    )
    return parsed.where(guard)


def parse_detection_lines(lines: DataFrame, on_malformed: str = "quarantine") -> tuple[DataFrame, DataFrame | None]:
    """Split a lines table into typed detections and, in lenient mode, the quarantine.

    ``on_malformed="fail"`` makes any malformed line abort the job that reads the
    detections (via ``raise_error``); ``"quarantine"`` keeps bad lines aside.
    """
    parsed = with_parse(lines)
    if on_malformed == "quarantine":
        return valid_rows(parsed), malformed_rows(parsed)
    if on_malformed != "fail":
        raise ValueError(f"on_malformed must be 'fail' or 'quarantine', not {on_malformed!r}")
    return valid_rows(stop_on_malformed(parsed)), None


KIND_VALID = "detection"
KIND_BAD = "quarantine"


CLASSIFIED_SCHEMA = (
    "log_file string, line_no long, guid string, ts long, country string, family_raw string, industry string, "
    "line string, reason string, n_fields int, kind string"
)


def classify_lines(lines: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """Every line once, as typed detection fields or a rejection reason, tagged with its ``kind``.

    Writing this partitioned by ``kind`` stores detections and quarantine in one pass.
    ``on_malformed="fail"`` aborts the write at the first rejected line.
    """
    parsed = with_parse(lines)
    if on_malformed == "fail":
        parsed = stop_on_malformed(parsed)
    f = F.col("_fields")
    ok = F.col("reason").isNull()
    return parsed.select(
        "log_file", "line_no",
        F.when(ok, F.get(f, 0)).alias("guid"),
        F.when(ok, F.col("ts")).alias("ts"),
        F.when(ok, filled_country(F.get(f, 2))).alias("country"),
        F.when(ok, F.get(f, 3)).alias("family_raw"),
        F.when(ok, F.get(f, 4)).alias("industry"),
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(~ok, F.col("n_fields")).alias("n_fields"),
        F.when(ok, F.lit(KIND_VALID)).otherwise(F.lit(KIND_BAD)).alias("kind"),
    )


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """Stored classified lines; a folder without rows reads as an empty table."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(detections, quarantine) from classified lines; the ``kind`` filter prunes partitions."""
    det = classified.where(F.col("kind") == KIND_VALID).select(*PARSED_COLUMNS)
    bad = classified.where(F.col("kind") == KIND_BAD).select(
        "log_file", "line_no", "line", "reason", F.col("n_fields").cast("int")
    )
    return det, bad


def as_detections(parsed_rows: DataFrame) -> DataFrame:
    """Drop the file position columns, leaving the five detection fields."""
    return parsed_rows.select("guid", "ts", "country", "family_raw", "industry")
