"""Streaming sources over folders of Parquet files and a runner that drains them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from harrier.sources import fs
from harrier.sources.tables import table_path


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder) as they land, all new ones or ``max_files_per_trigger`` at a time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``, whether stored as one file or as a folder of files."""
    path = table_path(data_dir, name)
    if fs.is_dir(spark, path):
        return parquet_stream(spark, path, schema, max_files_per_trigger)
    return parquet_stream(spark, data_dir, schema, max_files_per_trigger, glob=f"{name}.parquet")


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
