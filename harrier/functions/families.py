"""Per-row rules on detection fields, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from harrier.config import UNKNOWN_COUNTRY, UNKNOWN_INDUSTRY, UNKNOWN_INDUSTRY_LABEL

SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def family_of(raw: str | Column) -> Column:
    """Two-level family of a raw detection name.

    Text before the first '.', with every trailing '_' removed, cut to its
    first two '_'-separated parts: 'TROJ_AGENT.ABC' -> 'TROJ_AGENT',
    'TROJ__' -> 'TROJ', 'A__B' -> 'A_', '_.X' -> ''.  Case, blanks and
    non-ASCII characters are kept.
    """
    head = F.substring_index(_c(raw), ".", 1)
    return F.substring_index(F.rtrim(head, F.lit("_")), "_", 2)


def filled_country(country: str | Column) -> Column:
    """Unknown country ('' or NULL) becomes the sentinel 'XXX'; anything else is kept as written."""
    c = _c(country)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN_COUNTRY)).otherwise(c)


def known_country(country: str | Column) -> Column:
    """The filled country, or NULL when it is the unknown sentinel (so distinct counts skip it)."""
    filled = filled_country(country)
    return F.when(filled != F.lit(UNKNOWN_COUNTRY), filled)


def industry_label(industry: str | Column) -> Column:
    """'-' (industry not specified) becomes 'Not specified', which counts as one industry."""
    c = _c(industry)
    return F.when(c == F.lit(UNKNOWN_INDUSTRY), F.lit(UNKNOWN_INDUSTRY_LABEL)).otherwise(c)


def is_generic(family: str | Column, denylist: Iterable[str]) -> Column:
    """Exact, case-sensitive membership in the generic-name denylist."""
    return _c(family).isin(list(denylist))


def day_of(ts: str | Column) -> Column:
    """Day number since 1970-01-01 UTC of a time in seconds: floor(ts / 86400), exact for any bigint."""
    t = _c(ts)
    day = F.lit(SECONDS_PER_DAY)
    return F.call_function("div", t, day) - F.when(t % day < 0, F.lit(1)).otherwise(F.lit(0))
