"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full shingle sets.

Two small collections of hashes, each made of a few minhashes, are computed
for a document; every pair of one hash from each collection is the key of one
table.  So 8 + 8 hashes give 64 tables, for an eighth of the minhashes that
separate tables would need.

Documents with equal shingle sets form one class.  Candidates in a table are
not compared all with all: in each round every class is compared with a few
hubs of the tables it is in, and classes that are already connected are left
out.  A last sweep takes every pair of classes that share a table and are still
not connected, so the rounds only save work.  It passes over a pair without
reading its sets where bitmaps of the two prove that they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from harrier.llm.common import free_worker_memory, match_ids, read_table, stored
from harrier.plans.common import link_components

SIDE = 8        # hashes in each of the two collections
MINHASHES = 3   # minhashes in each hash
BITMAP_LONGS = 16   # 64-bit words in the bitmap of a shingle set
HUBS = 4            # hubs that a class is compared with in a round
BLOCK = 10_000      # members of a table that one task compares with the others
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


class WordHashes(dict):
    """Hashes of words, kept for repeated words and emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles of a whole text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Fewer words than ``width`` make one shingle of them all.
    """
    words = text.encode().lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    width = min(width, len(h))
    last = len(h) - width + 1
    out = h[:last] + np.uint64(width)
    for i in range(1, width):
        out = (out ^ (out >> SHIFT)) * MIX + h[i:i + last]
    return np.unique((out ^ (out >> SHIFT)) * MIX)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_id, set_id, n_shingles, left, right); an empty set has no set_id."""
    factors = np.random.default_rng(11).integers(1, 2**63, 2 * SIDE * MINHASHES, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, width, hashes)
                if not len(s):
                    rows.append((None, 0, None, None))
                    continue
                lows = np.full(len(factors), np.iinfo(np.uint64).max)
                for i in range(0, len(s), 4096):
                    lows = np.minimum(lows, (s[i:i + 4096, None] * factors).min(0))
                parts = lows.reshape(-1, MINHASHES)
                keys = parts[:, 0]
                for i in range(1, MINHASHES):
                    keys = (keys ^ (keys >> SHIFT)) * MIX + parts[:, i]
                keys = keys.view(np.int64)
                rows.append((xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63, len(s), keys[:SIDE], keys[SIDE:]))
            out = pd.DataFrame(rows, columns=["set_id", "n_shingles", "left", "right"])
            out["set_id"] = out["set_id"].astype("Int64")
            out.insert(0, "text_id", batch["text_id"].to_numpy())
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out
        hashes = batch = rows = out = None
        free_worker_memory()

    return docs.mapInPandas(
        sign, "doc_id long, text_id long, set_id long, n_shingles long, left array<long>, right array<long>")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles, size, bitmap) of the given (set_id, text) rows.

    Four bytes a shingle are enough for one pair.  A bit of the bitmap tells
    whether an odd number of shingles falls on it, so two sets differ in at
    least as many shingles as their bitmaps do in bits.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [np.unique(shingle_set(t, width, hashes).astype(np.uint32)) for t in batch["text"]]
            odd = [np.bincount(s % (64 * BITMAP_LONGS), minlength=64 * BITMAP_LONGS) % 2 for s in sets]
            yield pd.DataFrame({
                "set_id": batch["set_id"], "shingles": [s.tobytes() for s in sets], "size": [len(s) for s in sets],
                "bitmap": [np.packbits(o.astype(np.uint8)).view(np.int64) for o in odd]})
        hashes = batch = sets = odd = None
        free_worker_memory()

    return texts.select("set_id", "text").mapInPandas(
        build, "set_id long, shingles binary, size long, bitmap array<long>")


@F.pandas_udf(LongType())
def shared_shingles(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Size of the intersection of two packed shingle sets."""
    for a, b in batches:
        yield pd.Series([
            len(np.intersect1d(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), assume_unique=True))
            for x, y in zip(a, b)], dtype="int64")
    a = b = None
    free_worker_memory()


def _shared_tables(classes: DataFrame) -> DataFrame:
    """(table_key, set_id, n, i, j) for every table key that two or more classes have; i and j number its two hashes."""
    keys = classes.select("set_id", F.col("n_shingles").alias("n"), "right", F.posexplode("left").alias("i", "l")) \
        .select("set_id", "n", "i", "l", F.posexplode("right").alias("j", "r")) \
        .select(F.xxhash64("i", "l", "j", "r").alias("table_key"), "set_id", "n", "i", "j").repartition("table_key")
    shared = keys.groupBy("table_key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"),
                                           F.max("n").alias("most")).where("low < high").select("table_key")
    return keys.join(shared, "table_key")


def _round_pairs(tables: DataFrame, groups: DataFrame | None, links: DataFrame | None, tried: DataFrame | None,
                 number: int, percent: int) -> DataFrame:
    """New pairs (set_id, hub) of classes that share a table and are not connected yet.

    A table's hubs are two members picked by a hash that changes from round to
    round and the member with most links.  Each class takes the ``HUBS`` hubs it
    shares most tables with, of a size that allows the wanted similarity.
    """
    rows = tables.withColumn("component", F.col("set_id"))
    if groups is not None:
        rows = tables.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
            .withColumn("component", F.coalesce("component", "set_id"))
    rows = rows.withColumn("degree", F.lit(0))
    if links is not None:
        degree = links.select(F.explode(F.array("set_id", "hub")).alias("set_id")).groupBy("set_id").count()
        rows = rows.drop("degree").join(degree.withColumnRenamed("count", "degree"), "set_id", "left") \
            .fillna(0, ["degree"])
    member = F.struct(F.col("set_id").alias("hub"), F.col("n").alias("hub_n"), F.col("component").alias("hub_component"))
    hubs = rows.groupBy("table_key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by(member, F.xxhash64("set_id", F.lit(2 * number))).alias("one"),
        F.min_by(member, F.xxhash64("set_id", F.lit(2 * number + 1))).alias("two"),
        F.max_by(member, F.struct("degree", "set_id")).alias("three"),
    ).where("low < high").select("table_key", F.explode(F.array_distinct(F.array("one", "two", "three"))).alias("h"))
    pairs = rows.join(hubs.select("table_key", "h.*"), "table_key").where(
        (F.col("component") != F.col("hub_component"))
        & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
    ).groupBy("set_id", "hub").agg(F.count("*").alias("tables"))
    ends = F.least("set_id", "hub").alias("set_id"), F.greatest("set_id", "hub").alias("hub")
    if tried is not None:
        pairs = pairs.join(tried.union(tried.select("hub", "set_id")), ["set_id", "hub"], "left_anti")
    nearest = Window.partitionBy("set_id").orderBy(F.desc("tables"), "hub")
    return pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= HUBS).select(*ends).distinct()


def _open_pairs(tables: DataFrame, classes: DataFrame, groups: DataFrame | None, sets: DataFrame,
                percent: int) -> DataFrame:
    """All pairs (set_id, hub) that share a table, are not connected and may be similar enough.

    A pair that shares several tables is formed in the first of them only.
    Sets that share the wanted part of their union differ in at most
    (100 - percent) / (100 + percent) of their summed sizes.  The members of a
    large table are dealt over blocks, each compared with all members.
    """
    rows = tables.select("table_key", "set_id", "i", "j")
    if groups is None:
        rows = rows.withColumn("component", F.col("set_id"))
    else:
        rows = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
            .withColumn("component", F.coalesce("component", "set_id"))
    mixed = rows.groupBy("table_key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("low < high").select("table_key", "blocks")
    words = [F.col("bitmap")[i].alias(f"w{i}") for i in range(BITMAP_LONGS)]
    hashes = [F.col(side)[i].alias(f"{side}{i}") for side in ("left", "right") for i in range(SIDE)]
    rows = stored(rows.join(mixed, "table_key").join(sets.select("set_id", "size", *words), "set_id")
                  .join(classes.select("set_id", *hashes), "set_id"), "open_tables")
    one = rows.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    all_blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    other = all_blocks.select("table_key", "block", *[
        F.col(c).alias(f"hub_{c}") for c in rows.columns if c not in ("table_key", "blocks", "i", "j")])

    def first_shared(side: str) -> Column:
        return F.coalesce(*[F.when(F.col(f"{side}{i}") == F.col(f"hub_{side}{i}"), i) for i in range(SIDE)])

    differ = sum((F.bit_count(F.col(f"w{i}").bitwiseXOR(F.col(f"hub_w{i}"))) for i in range(BITMAP_LONGS)), F.lit(0))
    return one.join(other, ["table_key", "block"]).where(
        (F.col("component") < F.col("hub_component"))
        & (F.col("i") == first_shared("left")) & (F.col("j") == first_shared("right"))
        & (100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
        & ((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("hub_size")))
    ).select("set_id", F.col("hub_set_id").alias("hub"))


def _check_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, hub, linked) of the given pairs, by their full shingle sets."""
    other = sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles"),
                        F.col("size").alias("hub_size"))
    return pairs.join(sets.select("set_id", "shingles", "size"), "set_id").join(other, "hub") \
        .withColumn("both", shared_shingles("shingles", "hub_shingles")) \
        .select("set_id", "hub", (100 * F.col("both") >= percent * (
            F.col("size") + F.col("hub_size") - F.col("both"))).alias("linked"))


def _merge_groups(groups: DataFrame | None, new: DataFrame) -> DataFrame:
    """Components after adding links; only the groups that the links connect are worked on."""
    if groups is None:
        return link_components(new, "set_id", "hub")

    def component(side: str) -> DataFrame:
        return groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))

    ends = new.join(component("set_id"), "set_id", "left").join(component("hub"), "hub", "left").select(
        F.coalesce("set_id_component", "set_id").alias("a"), F.coalesce("hub_component", "hub").alias("b"))
    merged = stored(link_components(ends, "a", "b"), "merged_groups")
    roots = merged.select(F.col("node").alias("component"), F.col("component").alias("root"))
    moved = groups.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return moved.union(merged.join(groups, "node", "left_anti"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, hub_rounds: int = 2) -> DataFrame:
    """Group near-duplicate documents: (doc_id, n_shingles, component_id, kept), one row per input row.

    ``docs`` has doc_id (bigint) and text.  Documents are linked if their sets
    of ``width``-word shingles share at least ``percent`` per cent of their
    union; equal sets always are.  ``component_id`` is the smallest doc_id
    reachable over links.  Documents without words, or with a null text, have
    an empty set and are linked with nothing.  Repeated rows are copies of
    each other.  ``hub_rounds`` changes the time taken, not the groups.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_id", F.xxhash64("text"))
    signed = stored(_signatures(texts, width), "signatures")
    classes = signed.where("set_id is not null").dropDuplicates(["set_id"])
    tables = stored(_shared_tables(classes), "shared_tables")
    members = tables.select("set_id").distinct()
    wanted = stored(signed.join(members, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_id").alias("text_id")),
                    "candidate_texts")
    bodies = match_ids(texts, wanted, "text_id").dropDuplicates(["text_id"]).join(wanted, "text_id")
    sets = stored(_sets(bodies, width), "candidate_sets")
    links = groups = tried = None
    for number in range(hub_rounds):
        pairs = stored(_round_pairs(tables, groups, links, tried, number, percent), "pairs")
        checked = stored(_check_pairs(pairs, sets, percent), "checked_pairs")
        tried = checked.select("set_id", "hub") if tried is None else tried.union(checked.select("set_id", "hub"))
        new = checked.where("linked").select("set_id", "hub")
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        groups = stored(_merge_groups(groups, new), "groups")
    rest = stored(_check_pairs(_open_pairs(tables, classes, groups, sets, percent), sets, percent).where("linked"), "last_links")
    if not rest.isEmpty():
        groups = stored(_merge_groups(groups, rest.select("set_id", "hub")), "groups")
    rows = signed.select("doc_id", "n_shingles", "set_id").withColumn("component", F.col("set_id"))
    if groups is not None:
        rows = rows.drop("component").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
            .withColumn("component", F.coalesce("component", "set_id"))
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("first", "doc_id")).alias("kept"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows with that doc_id one stays; rows with a null doc_id stay.
    """
    groups = stored(near_duplicates(docs, width, percent).where("doc_id is not null"), "document_groups")
    removed = stored(groups.where(~F.col("kept")).select("doc_id").distinct(), "removed_documents")
    repeated = stored(groups.where("kept").groupBy("doc_id").count().where("count > 1"), "repeated_ids")
    left = match_ids(docs, removed, "doc_id", "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = match_ids(left, repeated, "doc_id", "left_anti")
    return once.unionByName(match_ids(left, repeated, "doc_id").dropDuplicates(["doc_id"])).select(docs.columns)


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by sets of four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)
