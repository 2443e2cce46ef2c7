"""Small file-system helpers over Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (markers, manifests) whole or not at all; fails if ``path`` is taken."""
    fs, jpath = _fs_and_path(spark, path)
    beside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(beside, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath) or not fs.rename(beside, jpath):
        fs.delete(beside, False)
        raise FileExistsError(path)


def input_state(spark: SparkSession, df: DataFrame) -> str | None:
    """A digest of the names, sizes and times of the files ``df`` reads; None if it reads none."""
    names = {urlparse(f).path for f in df.inputFiles()}
    if not names:
        return None
    found = []
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder + "/"))
        for st in jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath):
            name = st.getPath().toUri().getRawPath()
            if name in names:
                found.append(f"{name} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 file, or None when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
