"""Session helpers: the shared working folder and run folders inside it."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Stage outputs, checkpoints and streaming state live there so that any
    executor can read them after another one is lost.  On a local master with
    no setting, a private folder is created and registered; on a cluster the
    setting is required.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="harrier-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints (used by ALS) go to the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of ``name`` under the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/harrier/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def recommended_settings(cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Session settings the jobs are designed for; apply them when building the session.

    Adaptive execution re-plans joins from real sizes (broadcasting small match
    tables, splitting skewed join partitions) and coalesces small shuffle
    partitions; ``cores`` sizes the initial shuffle so that partitions of the
    largest stage stay near ``target_partition_mb``.  Streaming state is kept
    in RocksDB so large (key, host) state does not live on the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(8, cores * 3)),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
