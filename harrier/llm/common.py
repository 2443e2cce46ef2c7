"""Helpers shared by the training-data operators: table access, stored steps, matching by id."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.plans.common import write_and_reload
from harrier.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so later steps do not repeat its work."""
    return write_and_reload(df, new_run_dir(df.sparkSession, name))


def free_worker_memory() -> None:
    """Give memory that is no longer used back to the system.

    Spark keeps Python workers for later tasks.  Arrow and the C library hold on
    to what a task has freed, which then lies idle beside the JVM of the executor.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def match_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "left_semi", max_rows: int = 4_000_000) -> DataFrame:
    """Rows of ``df`` whose bigint ``key`` is in the stored table ``ids``, or is not ("left_anti").

    Up to ``max_rows`` ids (8 bytes each) are sent to every executor, so ``df``
    is filtered while it is read; more ids are matched by a shuffled join.
    """
    wanted = ids.select(key)
    return df.join(F.broadcast(wanted) if wanted.count() <= max_rows else wanted, key, how)
