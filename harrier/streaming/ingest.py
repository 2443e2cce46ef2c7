"""Continuous parsing of delivered log lines into detections and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from harrier.session import new_run_dir
from harrier.sources import logs
from harrier.sources.tables import LOG_LINES_SCHEMA
from harrier.streaming.sources import drain, table_stream

def start_parse_stream(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str, every: str | None = None):
    """Append parsed lines to ``out_dir`` partitioned by ``kind``, exactly once.

    One file sink carries both outputs: its commit log makes every line land
    once even across restarts, and the ``kind`` partitions keep detections and
    quarantine separately readable.
    """
    writer = (
        logs.classify_lines(lines_stream).writeStream.format("parquet").partitionBy("kind")
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start(out_dir)


def read_parsed(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(detections, quarantine) written by the parse stream, through the sink's commit log."""
    return logs.split_classified(logs.read_classified(spark, out_dir))


def stream_parse_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log_lines as a stream; the final detections equal the batch parse."""
    run = new_run_dir(spark, "stream_parse_detection_log")
    q = start_parse_stream(table_stream(spark, data_dir, "log_lines", LOG_LINES_SCHEMA), f"{run}/out", f"{run}/checkpoint")
    drain(q)
    return read_parsed(spark, f"{run}/out")[0]
