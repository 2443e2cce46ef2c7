"""Contiguous shards of nearly equal byte size.

Documents are put in one global order, a running byte total is built from
per-partition totals, and the total is cut at equal targets.  The order is
by text, so copies of a text lie next to each other: they compress well, and
all copies land in one shard unless a cut falls between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored

RECORD_OVERHEAD = 8


def assign_shards(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Give every row of ``docs`` a shard and a slot in it: (key, size, text_crc32, shard, slot).

    ``size`` is the UTF-8 length of the text (null: none) plus a fixed record
    overhead.  A shard holds the rows whose running byte total starts inside
    its share of all bytes, so sizes differ from the mean by less than one
    document.  ``slot`` counts the shard's rows from 0 without gaps.  Repeated
    rows and rows with a null key are kept and placed like any other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"), F.xxhash64(body).alias("place"),
    )
    # The partition of each row is stored: the two passes below must see the same layout.
    placed = stored(
        rows.repartitionByRange("place", key).withColumn("part", F.spark_partition_id()), "shards"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    # One row per partition, so the single-task window and the broadcast stay small.
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("place", key).rowsBetween(Window.unboundedPreceding, 0)
    cut = placed.withColumns({"upto": F.sum("size").over(inside), "nth": F.row_number().over(
        Window.partitionBy("part").orderBy("place", key))}).join(F.broadcast(offsets), "part").select(
        key, "size", "text_crc32",
        F.expr(f"cast((bytes_before + upto - size) * {int(shards)} div all_bytes as int)").alias("shard"),
        (F.col("rows_before") + F.col("nth") - 1).alias("position"),
    )
    first = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal size."""
    return assign_shards(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
