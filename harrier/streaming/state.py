"""Totals that a streaming aggregation keeps in Spark's state store, written out as they change.

Each micro-batch appends the new totals of the keys it touched, marked with the
batch's number; readers take the newest total of every key.  After a stop,
Spark restores its state and repeats an unfinished batch, which gives the same
totals under the same number, so repeated or half-written batches change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.sources import fs


def append_totals(changed: DataFrame, batch_id: int, table: str) -> None:
    changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)


def start_totals(totals: DataFrame, table: str, checkpoint_dir: str, every: str | None = None):
    """Keep ``table`` up to date with a streaming aggregation."""
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda changed, batch_id: append_totals(changed, batch_id, table))
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def read_totals(spark: SparkSession, table: str, keys: list[str], value: str, key_schema: str) -> DataFrame:
    """The current total of every key: ``keys, value``."""
    schema = f"{key_schema}, {value} long"
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(table)
    return rows.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def start_distinct_counts(rows: DataFrame, keys: list[str], entity: str, root: str, checkpoint_dir: str,
                          every: str | None = None) -> list:
    """Rows and distinct ``entity`` values per key, kept by two streaming queries.

    Spark's stateful ``dropDuplicates`` lets every (key, entity) pair through
    once ever, so counting what it passes on gives the distinct values.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = rows.dropDuplicates([*keys, entity]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_entities"))
    return [start_totals(counted, f"{root}/rows", f"{checkpoint_dir}/rows", every),
            start_totals(distinct, f"{root}/entities", f"{checkpoint_dir}/entities", every)]


def read_distinct_counts(spark: SparkSession, root: str, keys: list[str], key_schema: str) -> DataFrame:
    """``keys, n_rows, n_entities`` from the two tables of ``start_distinct_counts``."""
    rows = read_totals(spark, f"{root}/rows", keys, "n_rows", key_schema)
    entities = read_totals(spark, f"{root}/entities", keys, "n_entities", key_schema)
    return rows.join(entities, keys, "full_outer").fillna(0, ["n_rows", "n_entities"])
