"""Versioned tables: each write commits a new version folder, readers see the last complete one.

A version folder only counts once Spark's job commit has written its
``_SUCCESS`` file, so a failed or interrupted write never replaces the
previous version.  Nothing is deleted: superseded versions stay readable.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from harrier.sources import fs

_VERSION = re.compile(r"^v(\d{12})-[0-9a-f]+$")


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, path) of the complete versions under ``root``, oldest first.

    When one version number was committed twice (a retried write), the first
    folder in name order wins, so readers always agree.
    """
    found: dict[int, str] = {}
    for name in fs.list_dir(spark, root):
        m = _VERSION.match(name)
        if not m:
            continue
        path = f"{root}/{name}"
        version = int(m.group(1))
        if version in found or not fs.exists(spark, f"{path}/_SUCCESS"):
            continue
        found[version] = path
    return sorted(found.items())


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def commit_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and return its folder."""
    path = f"{root}/v{version:012d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    latest = latest_version(spark, root)
    if latest is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(latest[1])


def latest_before(spark: SparkSession, root: str, version: int) -> tuple[int, str] | None:
    """The newest complete version numbered below ``version``."""
    older = [v for v in committed_versions(spark, root) if v[0] < version]
    return older[-1] if older else None


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    names = (n for n in fs.list_dir(spark, root) if n.startswith(f"v{version:012d}-"))
    return any(fs.exists(spark, f"{root}/{n}/_SUCCESS") for n in names)


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every complete version (for append-only tables written one version per batch)."""
    paths = [p for _, p in committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
