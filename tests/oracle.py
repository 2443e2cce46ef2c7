"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict(recursive=True).values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalized(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> int:
    """Assert equal columns and equal rows as multisets (doubles rounded); returns the row count."""
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = normalized(rel.fetchall(), digits)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"row {g} != expected {e}"
    return len(got)
