"""Queries over raw log lines: typed detections, the quarantine, late arrivals, pattern filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.plans.common import write_and_reload
from harrier.sources.stores import write_parquet
from harrier.session import new_run_dir
from harrier.sources import logs
from harrier.sources.tables import read_detections, read_log_lines

# Valid lines of log_lines in DuckDB: trailing tabs dropped, five fields, a plain 64-bit integer time.
PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT log_file, line_no, line, rtrim(line, chr(9)) AS s FROM log_lines
), f AS (
  SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS fields FROM l
), p AS (
  SELECT *, len(fields)::INTEGER AS n_fields,
         CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
              THEN TRY_CAST(fields[2] AS BIGINT) END AS ts
  FROM f
)
SELECT *, CASE WHEN n_fields < 5 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts' END AS reason FROM p
"""


def store_parsed_lines(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and store detections and quarantine side by side (partitioned by kind)."""
    write_parquet(logs.classify_lines(lines), path, ["kind"])
    return logs.split_classified(logs.read_classified(spark, path))


def parse_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log lines as typed detections; malformed lines go to a quarantine beside them."""
    run = new_run_dir(spark, "parse_detection_log")
    return store_parsed_lines(spark, read_log_lines(spark, data_dir), f"{run}/lines")[0]


PARSE_DETECTION_LOG_SQL = f"""
SELECT log_file, line_no, fields[1] AS guid, ts,
       CASE WHEN fields[3] = '' THEN 'XXX' ELSE fields[3] END AS country,
       fields[4] AS family_raw, fields[5] AS industry
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with its reason, written beside the valid detections."""
    run = new_run_dir(spark, "quarantine_malformed_lines")
    return store_parsed_lines(spark, read_log_lines(spark, data_dir), f"{run}/lines")[1]


QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT log_file, line_no, line, reason, n_fields FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def late_lines(valid: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Valid lines whose time is below the largest time of the earlier valid lines of their file.

    A single log file may hold a large share of all lines, so the running
    maximum is not one window over the whole file: lines are cut into chunks
    of ``chunk_lines`` line numbers, each chunk takes its running maximum in
    parallel, and a small per-chunk table supplies the maximum of all earlier
    chunks.
    """
    chunked = valid.select("log_file", "line_no", "ts").withColumn(
        "_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    )
    earlier = Window.partitionBy("log_file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = chunked.withColumn("_in", F.max("ts").over(earlier))
    per_chunk = chunked.groupBy("log_file", "_chunk").agg(F.max("ts").alias("_cmax"))
    prior = Window.partitionBy("log_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select("log_file", "_chunk", F.max("_cmax").over(prior).alias("_prev"))
    joined = inside.join(before, ["log_file", "_chunk"])
    max_before = F.greatest(F.col("_in"), F.col("_prev"))
    return (
        joined.withColumn("max_ts_before", max_before)
        .where(F.col("ts") < F.col("max_ts_before"))
        .select("log_file", "line_no", "ts", "max_ts_before", (F.col("max_ts_before") - F.col("ts")).alias("lag"))
    )


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines that arrived after a later event of the same file, with the lag."""
    valid, _ = logs.parse_detection_lines(read_log_lines(spark, data_dir), on_malformed="quarantine")
    # Stored once, so that the lines are not parsed again for the maximum of each chunk.
    times = write_and_reload(valid.select("log_file", "line_no", "ts"), new_run_dir(spark, "line_times"))
    return late_lines(times)


LATE_LOG_LINES_SQL = f"""
WITH v AS (SELECT log_file, line_no, ts FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL),
m AS (SELECT *, max(ts) OVER (PARTITION BY log_file ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts_before FROM v)
SELECT log_file, line_no, ts, max_ts_before, max_ts_before - ts AS lag FROM m WHERE ts < max_ts_before
"""

DEFAULT_PATTERN = "^BKDR_"


def filter_detections(detections: DataFrame, pattern: str, take: bool = True, raw: str = "family_raw") -> DataFrame:
    """Rows whose raw name contains a match of ``pattern`` (``take``) or none (``not take``)."""
    hit = F.col(raw).rlike(pattern)
    return detections.where(hit if take else ~hit)


def filter_by_pattern(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, take: bool = True) -> DataFrame:
    """Detections whose raw name matches the pattern (default: backdoor names)."""
    return filter_detections(read_detections(spark, data_dir), pattern, take)


FILTER_BY_PATTERN_SQL = f"""
SELECT guid, ts, country, family_raw, industry FROM detections WHERE regexp_matches(family_raw, '{DEFAULT_PATTERN}')
"""
