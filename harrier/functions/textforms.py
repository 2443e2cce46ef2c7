"""The plain-text forms the pipeline exchanges between stages.

    family dictionary   (family,id)
    latent vectors      (id,v1<TAB>v2...)
    cluster report      (sse,size,(family,support)<TAB>(family,support)...)
    id-coded matrix     (host_id,family_id,count)
    named pair counts   (guid,(family,count))

Doubles are written with Java's shortest round-trip form (as Spark casts a
double to string), so reading the text back gives the same bits.  Parsers use
``try_cast``: a malformed stored line gives NULL fields instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report member as the report analysis stage recognises it: a name of ASCII
# letters, digits, '_' or '-' (possibly empty), a comma and a count.
MEMBER_NAME = "[A-Za-z0-9_-]"
MEMBER_PATTERN = rf"\(({MEMBER_NAME}*),[0-9]+\)"

_INDEX_LINE = r"(?s)^\((.*),(-?[0-9]+)\)\z"
_FACTOR_LINE = r"(?s)^\((-?[0-9]+),(.*)\)\z"
_REPORT_LINE = r"(?s)^\(([^,]*),([^,]*),(.*)\)\z"
_REPORT_ITEM = r"(?s)^\((.*),([0-9]+)\)\z"
_MATRIX_LINE = r"^\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+)\)\z"
_COUNTS_LINE = r"(?s)^\((.*),\((.*),(-?[0-9]+)\)\)\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_index_line(name: str | Column, ident: str | Column) -> Column:
    return F.concat(F.lit("("), _c(name), F.lit(","), _c(ident).cast("string"), F.lit(")"))


def parse_index_line(line: str | Column) -> tuple[Column, Column]:
    """(name, id) of an index line; the name is everything up to the last comma."""
    ln = _c(line)
    return (
        F.regexp_extract(ln, _INDEX_LINE, 1),
        F.regexp_extract(ln, _INDEX_LINE, 2).try_cast("long"),
    )


def format_factor_line(ident: str | Column, features: str | Column) -> Column:
    values = F.array_join(F.transform(_c(features), lambda x: x.cast("string")), "\t")
    return F.concat(F.lit("("), _c(ident).cast("string"), F.lit(","), values, F.lit(")"))


def parse_factor_line(line: str | Column) -> tuple[Column, Column]:
    ln = _c(line)
    body = F.regexp_extract(ln, _FACTOR_LINE, 2)
    values = F.transform(F.split(body, "\t"), lambda x: x.try_cast("double"))
    return F.regexp_extract(ln, _FACTOR_LINE, 1).try_cast("long"), values


def format_report_line(sse: str | Column, size: str | Column, members: str | Column) -> Column:
    items = F.array_join(
        F.transform(
            _c(members),
            lambda m: F.concat(
                F.lit("("), m["family"], F.lit(","), m["support"].cast("string"), F.lit(")")
            ),
        ),
        "\t",
    )
    return F.concat(
        F.lit("("), _c(sse).cast("string"), F.lit(","), _c(size).cast("string"), F.lit(","), items, F.lit(")")
    )


def parse_report_line(line: str | Column) -> tuple[Column, Column, Column]:
    """(sse, size, members) of a report line; every item is kept, whatever its name."""
    ln = _c(line)
    sse = F.regexp_extract(ln, _REPORT_LINE, 1).try_cast("double")
    size = F.regexp_extract(ln, _REPORT_LINE, 2).try_cast("long")
    items = F.filter(F.split(F.regexp_extract(ln, _REPORT_LINE, 3), "\t"), lambda s: s != F.lit(""))
    members = F.transform(
        items,
        lambda s: F.struct(
            F.regexp_extract(s, _REPORT_ITEM, 1).alias("family"),
            F.regexp_extract(s, _REPORT_ITEM, 2).try_cast("long").alias("support"),
        ),
    )
    return sse, size, members


def report_member_names(line: str | Column) -> Column:
    """Member names a report line yields under the strict name rule, in order of appearance."""
    return F.regexp_extract_all(_c(line), F.lit(MEMBER_PATTERN), 1)


def format_matrix_line(host_id: str | Column, family_id: str | Column, count: str | Column) -> Column:
    return F.concat(F.lit("("), _c(host_id).cast("string"), F.lit(","), _c(family_id).cast("string"), F.lit(","),
                    _c(count).cast("string"), F.lit(")"))


def parse_matrix_line(line: str | Column) -> tuple[Column, Column, Column]:
    ln = _c(line)
    return tuple(F.regexp_extract(ln, _MATRIX_LINE, i).try_cast("long") for i in (1, 2, 3))


def format_counts_line(guid: str | Column, family: str | Column, count: str | Column) -> Column:
    return F.concat(F.lit("("), _c(guid), F.lit(",("), _c(family), F.lit(","), _c(count).cast("string"), F.lit("))"))


def parse_counts_line(line: str | Column) -> tuple[Column, Column, Column]:
    """(guid, family, count); a GUID holds no comma, so the first comma ends it."""
    ln = _c(line)
    guid = F.substring_index(F.substring(ln, 2, F.length(ln)), ",", 1)
    rest = F.substring(ln, F.length(guid) + 3, F.length(ln))
    inner = F.regexp_extract(F.concat(F.lit("(x,"), rest), _COUNTS_LINE, 2)
    count = F.regexp_extract(F.concat(F.lit("(x,"), rest), _COUNTS_LINE, 3).try_cast("long")
    return guid, inner, count
