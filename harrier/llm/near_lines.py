"""Near-duplicate lines: a segment-partition join on edit distance.

A line within ``k`` edits of another one contains at least one of that line's
``k + 1`` segments unchanged, close to its old place.  So every line is
indexed by its segments and probed with the few substrings that can be such a
segment of a line of nearly its length.  Pairs that meet are checked with a
banded edit distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import match_ids, read_table, stored
from harrier.plans.common import link_components

MAX_EDITS = 2
MIN_CHARS = 32
LETTERS = "etaoinsrhldcumgp"


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): all lines of all texts, numbered from 0; a null text has none."""
    return docs.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _probe_offsets(edits: int) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of all substrings that must be probed.

    With ``i`` segments before it, a kept segment has moved by at most ``i``
    places, and by at most the edits left over counted from the line's end.
    """
    return [(d, i, s) for d in range(edits + 1) for i in range(edits + 1)
            for s in range(max(-i, d - (edits - i)), min(i, d + (edits - i)) + 1)]


def _keys(lines: DataFrame, edits: int, *columns: str) -> DataFrame:
    """(key, is_segment, line_id and the given columns) of every substring that is probed; a line's segments are among them.

    Segment ``i`` of ``k`` ends where ``(i + 1) / k`` of the line does.  The
    ends are columns of their own, which keeps the generated code small enough
    to be compiled.
    """
    probes = _probe_offsets(edits)
    ends = {(less, i): F.call_function("div", (F.col("size") - less) * i, F.lit(edits + 1)).cast("int").alias(f"end_{less}_{i}")
            for less in range(edits + 1) for i in range(edits + 2)}

    def key(less: int, number: int, shift: int) -> Column:
        start, end = F.col(f"end_{less}_{number}"), F.col(f"end_{less}_{number + 1}")
        return F.xxhash64(F.substring("line", start + (1 + shift), end - start), F.col("size") - less, F.lit(number))

    segments = [i for i, (less, _, shift) in enumerate(probes) if less == shift == 0]
    return lines.select("line_id", "line", "size", *columns, *ends.values()) \
        .select("line_id", *columns, F.posexplode(F.array(*[key(*p) for p in probes])).alias("probe", "key")) \
        .withColumn("is_segment", F.col("probe").isin(segments)).drop("probe")


def _letter_code(line: Column) -> Column:
    """How often a line has each of 16 letters, in 64 bits.

    A count modulo 8 is one of eight codes of four bits in a ring whose
    neighbours differ in one bit.  An edit changes two counts by one at most,
    so the codes of two lines differ in at most two bits for each edit.
    """
    ring = F.array(*[F.lit(code).cast("long") for code in (0, 1, 3, 7, 15, 14, 12, 8)])
    counts = [F.char_length(line) - F.char_length(F.replace(line, F.lit(letter))) for letter in LETTERS]
    return reduce(Column.bitwiseOR, [F.shiftleft(F.get(ring, n % 8), 4 * i) for i, n in enumerate(counts)])


def near_line_pairs(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of different lines within ``edits`` edits: (line_id, other_id, distance), each pair once.

    ``lines`` has line_id (a hash of the line), line and size (its characters),
    one row or more per text.  Lines must have more than ``edits`` characters.
    Lines that share a segment with another line are found first; only they are
    joined, and pairs whose letter counts differ too much are passed over.
    """
    keys = _keys(lines, edits)
    shared = stored(keys.groupBy("key").agg(
        F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.max("is_segment").alias("is_segment"),
    ).where("low < high and is_segment").select("key"), "shared_segments")
    ids = stored(match_ids(keys, shared, "key").select("line_id").distinct(), "line_ids")
    texts = stored(match_ids(lines, ids, "line_id").dropDuplicates(["line_id"]).select(
        "line_id", "line", "size", _letter_code(F.col("line")).alias("letters")), "line_texts")
    probe = _keys(texts, edits, "letters")
    other = probe.select("key", F.col("line_id").alias("other_id"), F.col("letters").alias("other_letters"))
    met = stored(
        probe.where("is_segment").join(other, "key").where(
            (F.col("line_id") != F.col("other_id"))
            & (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2 * edits))
        .select(F.least("line_id", "other_id").alias("line_id"), F.greatest("line_id", "other_id").alias("other_id"))
        .distinct(), "line_candidates")
    pairs = met.join(texts.select("line_id", "line"), "line_id").join(
        texts.select(F.col("line_id").alias("other_id"), F.col("line").alias("other")), "other_id")
    return pairs.withColumn("distance", F.levenshtein("line", "other", edits)).where("distance >= 0").select(
        "line_id", "other_id", "distance")


def group_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Groups of equal and nearly equal lines over all documents.

    One row per line that is not blank: doc_id, line_no, group_id (of all lines
    reachable over links), n_links (different texts within ``edits`` edits),
    first_doc_id and first_line_no (the group's first line by doc_id and line
    number) and kept (it is that line).  Lines under ``min_chars`` characters
    are too short to tell near copies from chance and are grouped with equal
    lines only.  Blank lines part paragraphs and have no row.  Repeated rows
    are copies of each other; only one of their equal lines is kept.
    """
    rows = split_lines(docs).where(F.col("line").rlike(r"\S")).withColumn("size", F.char_length("line")) \
        .withColumn("line_id", F.xxhash64("line"))
    pairs = stored(near_line_pairs(
        rows.where(F.col("size") >= min_chars).select("line_id", "line", "size"), edits), "line_pairs")
    groups = link_components(pairs, "line_id", "other_id").withColumnRenamed("node", "line_id")
    degree = pairs.select(F.explode(F.array("line_id", "other_id")).alias("line_id")).groupBy("line_id").agg(
        F.count("*").alias("n_links"))
    linked = stored(groups.join(degree, "line_id"), "linked_lines")
    placed = rows.select("doc_id", "line_no", "line_id").join(linked, "line_id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    first = placed.groupBy("group_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return placed.join(first, "group_id").select(
        "doc_id", "line_no", "group_id", "n_links", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without lines that repeat, exactly or nearly, a line of an earlier document or place.

    Columns stay as they are, with n_chars counted anew where there is one.
    A document that had text and loses all of it is left out; one without
    text, or with a null key, stays unchanged.
    """
    repeated = group_lines(docs.where("doc_id is not null"), edits, min_chars).where(~F.col("kept")).groupBy("doc_id").agg(
        F.collect_set("line_no").alias("repeated_"))
    left = F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("repeated_", i)), "\n")
    out = docs.join(repeated, "doc_id", "left").withColumn(
        "text", F.when(F.col("repeated_").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("repeated_").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text").cast("long")))
    return out.where(F.col("repeated_").isNull() | (F.trim("text") != "")).select(docs.columns)


def group_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the lines of all documents."""
    return group_lines(read_table(spark, data_dir, "documents"))
