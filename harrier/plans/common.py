"""Helpers shared by the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harrier.session import new_run_dir
from harrier.sources.stores import write_parquet

_NESTED = (T.ArrayType, T.MapType, T.StructType)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back in the same column order.

    Atomic columns are cast back to their original types (partition columns
    come back inferred); nested columns are kept as Parquet stores them.
    """
    write_parquet(df, path, partition_by)
    # Reading with the known schema also works when nothing was written.
    back = df.sparkSession.read.schema(_nullable(df.schema)).parquet(path)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cols.append(c if isinstance(f.dataType, _NESTED) else c.cast(f.dataType).alias(f.name))
    return back.select(*cols)


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: (node, component).

    ``component`` is the smallest node of the component.  Only nodes that have
    a link to another node are returned.  Alternates the large-star and
    small-star steps, each a group-by and a join, until the links no longer
    change; the number of steps grows with the logarithm of the longest path.
    """
    def stored(df: DataFrame) -> DataFrame:
        return write_and_reload(df, new_run_dir(df.sparkSession, "components"))

    edges = stored(
        links.where((F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n"))
        small = large.join(low, "u").select(
            F.when(F.col("v") != F.col("low"), F.col("v")).otherwise(F.col("u")).alias("u"),
            F.col("low").alias("v"),
        ).distinct()
        edges = stored(small)
        # Done when every node points at one other node that points nowhere.
        roles = edges.select("u", F.lit(1).alias("points")).union(edges.select("v", F.lit(0)).distinct())
        if roles.groupBy("u").agg(F.sum("points").alias("out"), F.count("*").alias("n")).where("n > 1").isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
