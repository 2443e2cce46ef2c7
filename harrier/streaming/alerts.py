"""Alerts on incoming detections that match a stored cluster's member names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.operators import matching, profiles
from harrier.session import new_run_dir
from harrier.sources import versioned
from harrier.sources.tables import DETECTIONS_SCHEMA, read_table
from harrier.streaming.sources import drain, table_stream

ALERT_SCHEMA = "cluster_id int, guid string, ts long, country string, family_raw string, industry string"


def start_cluster_alerts(detections_stream: DataFrame, members: DataFrame, alerts_root: str,
                         checkpoint_dir: str, every: str | None = None):
    """Append (cluster, detection) matches of each micro-batch to the alert table, exactly once.

    ``members`` (``cluster_id, member``) is read once and checkpointed; each
    batch matches only its own distinct raw names against it.
    """
    # Read once and stored in the shared folder, so every batch (and a restarted executor) reuses it.
    members = members.where(F.col("member") != "").select("cluster_id", "member").distinct().checkpoint()

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            pairs = matching.name_cluster_pairs(batch, members, "contains")
            # The pairs come from this batch's distinct names; the adaptive planner sizes the join.
            alerts = profiles.matched_detections(batch, pairs)
            # A repeated batch finds its version and writes nothing.
            if not versioned.is_committed(spark, alerts_root, batch_id + 1):
                versioned.commit_version(alerts, alerts_root, batch_id + 1)
        finally:
            batch.unpersist()

    writer = detections_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    return versioned.read_all(spark, alerts_root, ALERT_SCHEMA)


def stream_cluster_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for streamed detections matching the stored report's clusters."""
    members = matching.extracted_members(read_table(spark, data_dir, "cluster_report_lines"))
    run = new_run_dir(spark, "stream_cluster_match")
    drain(start_cluster_alerts(table_stream(spark, data_dir, "detections", DETECTIONS_SCHEMA), members,
                               f"{run}/alerts", f"{run}/checkpoint"))
    return read_alerts(spark, f"{run}/alerts")
