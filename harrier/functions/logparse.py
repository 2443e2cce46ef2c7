"""Validation and field extraction for tab-separated detection log lines.

A line is split on tabs and trailing empty fields are dropped.  It is valid
when at least five fields remain and the second is a base-10 integer (optional
sign, ASCII digits only, no padding) that fits a signed 64-bit value.  Fields
after the fifth are ignored; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_FIELDS = 5
TS_PATTERN = r"^[+-]?[0-9]+\z"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_TS = "bad_ts"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fields_of(line: str | Column) -> Column:
    """The tab-separated fields of a line, trailing empty fields removed (a blank line has none)."""
    stripped = F.regexp_replace(_c(line), r"\t+\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, "\t", -1)
    )


def ts_of(field: Column) -> Column:
    """The time field as a bigint, or NULL when it is not a plain signed 64-bit integer."""
    return F.when(field.rlike(TS_PATTERN), field.try_cast("long"))


def checked_columns(fields: str | Column = "_fields") -> dict[str, Column]:
    """Field count, typed time and rejection reason (NULL when valid) from an already split line."""
    f = _c(fields)
    n_fields = F.size(f)
    ts = ts_of(F.get(f, 1))
    reason = (
        F.when(n_fields < F.lit(MIN_FIELDS), F.lit(REASON_TOO_FEW))
        .when(ts.isNull(), F.lit(REASON_BAD_TS))
    )
    return {"n_fields": n_fields.cast("int"), "ts": ts, "reason": reason}
