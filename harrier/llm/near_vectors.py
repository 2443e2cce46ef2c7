"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours.  The lists start
from buckets of random hyperplanes and are refined by comparing neighbours of
neighbours.  A list whose every entry is a link is saturated: there may be
more links than it can hold.  Such lists are enlarged to all vectors their
links lead to, compared block by block.  Twins of a sample of the vectors, just
near enough to be linked, take part in the search.  The share of them that is
found, and an exact search for the sample, tell whether more rounds are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored
from harrier.plans.common import link_components

NEIGHBOURS = 6
CHUNK = 64
TABLES = 12
BLOCK = 512
AUDITED = 1000
TWINS = 2**63 - 1 - AUDITED  # nodes from here on are twins
PAIRS = "node long, other long, cosine double"


def _matrix(packed, dtype=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1).astype(np.float64)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(node, dim, unit, rough, copies): distinct usable vectors of length 1, in double and single precision.

    ``node`` is a hash of the vector.  Vectors that are null, empty or zero, or
    hold null or non-finite components, are left out.
    """
    whole = vectors.where(
        "embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) "
        "or abs(x) = double('infinity')) and exists(embedding, x -> x != 0)")
    distinct = whole.groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.asarray(e, np.float64) for e in batch["embedding"]]
            rows = [e / np.abs(e).max() for e in rows]  # so that squares neither over- nor underflow
            rows = [e / np.sqrt(e @ e) for e in rows]
            yield pd.DataFrame({
                "node": batch["node"], "dim": [len(e) for e in rows], "unit": [e.tobytes() for e in rows],
                "rough": [e.astype(np.float32).tobytes() for e in rows], "copies": batch["copies"]})

    return distinct.mapInPandas(scale, "node long, dim int, unit binary, rough binary, copies long")


def _in_chunks(members: DataFrame, size: int) -> DataFrame:
    """Members (grp, node, rough) gathered into lists of about ``size``; large groups are split at random."""
    sizes = members.groupBy("grp").agg(F.count("*").alias("n"))
    part = F.expr(f"pmod(xxhash64(grp, node), cast(ceil(n / {size}) as bigint))")
    return members.join(sizes.where("n > 1"), "grp").withColumn("part", part).groupBy("grp", "part").agg(
        F.collect_list(F.struct("node", "rough")).alias("m")).select(
        F.col("m.node").alias("nodes"), F.col("m.rough").alias("roughs"))


def _compare_chunks(chunks: DataFrame, keep: int, link_at: float) -> DataFrame:
    """Within each chunk, every vector's ``keep`` nearest others and its link to the lowest linked node.

    The latter ties a dense group together, whose nearest neighbours alone may form islands.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for nodes, roughs in zip(batch["nodes"], batch["roughs"]):
                nodes, unique = np.unique(np.asarray(nodes), return_index=True)
                if len(nodes) < 2:
                    continue
                v = _matrix([roughs[i] for i in unique], np.float32)
                cosine = v @ v.T
                np.fill_diagonal(cosine, -2)
                k = min(keep, len(nodes) - 1)
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                lowest = (cosine >= link_at).argmax(1)[:, None]  # nodes are sorted
                near = np.concatenate([near, lowest], axis=1)
                at = np.repeat(np.arange(len(nodes)), near.shape[1])
                value = cosine[at, near.ravel()].round(9)  # equal in every chunk, so that a pair fills one place of a list
                found.append((nodes[at], nodes[near.ravel()], value))
            if found:
                a, b, c = (np.concatenate(x) for x in zip(*found))
                real = c > -1.5
                yield pd.DataFrame({"node": a[real], "other": b[real], "cosine": c[real]})

    return chunks.mapInPandas(compare, PAIRS)


def _hyperplane_members(units: DataFrame, count: int, seed: int) -> DataFrame:
    """Each vector in its bucket of every table; a bucket holds about ``CHUNK`` vectors on average."""
    bits = max(1, min(60, round(math.log2(max(2, count / CHUNK)))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, same in batch.groupby("dim"):
                v = _matrix(list(same["rough"]), np.float32)
                planes = np.random.default_rng([seed, int(dim)]).standard_normal((int(dim), TABLES * bits))
                sides = (v @ planes > 0).reshape(len(v), TABLES, bits)
                codes = sides @ (1 << np.arange(bits, dtype=np.int64))
                for t in range(TABLES):
                    yield pd.DataFrame({"dim": int(dim), "t": t, "code": codes[:, t], "node": same["node"],
                                        "rough": same["rough"]})

    placed = units.select("node", "dim", "rough").mapInPandas(place, "dim int, t int, code long, node long, rough binary")
    return placed.select(F.xxhash64("dim", "t", "code").alias("grp"), "node", "rough")


def _lists(pairs: DataFrame, link_at: float) -> DataFrame:
    """(node, other, cosine, listed): each node's best ``NEIGHBOURS`` pairs, which are its list, and all its links."""
    ranked = F.sort_array(F.collect_set(F.struct("cosine", "other")), False)
    return pairs.groupBy("node").agg(ranked.alias("near")).select("node", F.posexplode("near").alias("rank", "p")).select(
        "node", "p.other", "p.cosine", (F.col("rank") < NEIGHBOURS).alias("listed")).where(
        F.col("listed") | (F.col("cosine") >= link_at))


def _neighbour_members(lists: DataFrame, units: DataFrame) -> DataFrame:
    """Around every node, the node itself, its neighbours and those that have it as a neighbour."""
    around = lists.select(F.col("node").alias("grp"), F.col("other").alias("node")) \
        .union(lists.select("other", "node")).union(lists.select("node", "node").distinct()).distinct()
    dims = units.select("node", "rough")
    return around.join(dims, "node")


def _count_links(groups: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """(node, links, copies_linked): exact links of every node to the others its links lead to.

    A group is cut into blocks and every pair of blocks is one task's matrix
    product.  Only counts leave it, never the pairs.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").join(units.select("node", "unit", "copies"), "node").withColumn(
        "block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    dealt = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"),
        F.struct("block", "node", "unit", "copies").alias("m"))
    tasks = dealt.groupBy("component", "a", "b").agg(F.collect_list("m").alias("m")).select(
        "a", "b", F.col("m.block").alias("blocks"), F.col("m.node").alias("nodes"), F.col("m.unit").alias("units"),
        F.col("m.copies").alias("copies"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, blocks, nodes, units_, copies in batch.itertuples(index=False):
                blocks, nodes, copies = map(np.asarray, (blocks, nodes, copies))
                left, right = blocks == a, blocks == b
                v = _matrix(list(units_))
                linked = v[left] @ v[right].T >= threshold
                if a == b:
                    np.fill_diagonal(linked, False)
                yield pd.DataFrame({"node": nodes[left], "links": linked @ copies[right]})
                if a != b:
                    yield pd.DataFrame({"node": nodes[right], "links": linked.T @ copies[left]})

    return tasks.mapInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _sample(units: DataFrame) -> DataFrame:
    return units.orderBy(F.xxhash64("node", F.lit(3))).limit(AUDITED)


def plant_twins(units: DataFrame, threshold: float) -> DataFrame:
    """(node, dim, unit, rough, copies, base): for each of a sample of vectors, one at a cosine just above ``threshold``."""
    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cosine = threshold + 1e-3 * (1 - threshold)
        for batch in batches:
            twins = []
            for node, unit in zip(batch["node"], batch["unit"]):
                u = np.frombuffer(unit)
                aside = np.random.default_rng(abs(int(node))).standard_normal(len(u))
                aside -= (aside @ u) * u
                length = np.sqrt(aside @ aside)
                v = cosine * u + np.sqrt(1 - cosine**2) * aside / length if length > 1e-9 else u
                twins.append(v)
            yield pd.DataFrame({
                "node": batch["twin"], "dim": batch["dim"], "unit": [v.tobytes() for v in twins],
                "rough": [v.astype(np.float32).tobytes() for v in twins], "copies": 0, "base": batch["node"]})

    numbered = _sample(units).select(
        "node", "dim", "unit", (F.lit(TWINS - 1) + F.row_number().over(Window.orderBy("node"))).alias("twin"))
    return numbered.mapInPandas(plant, "node long, dim int, unit binary, rough binary, copies long, base long")


def twin_recall(pairs: DataFrame, twins: DataFrame, groups: DataFrame, link_at: float) -> float:
    """Share of the twins that were linked to a vector, of those whose own vector is in no large group."""
    large = groups.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS)
    alone = twins.select("node", "base").join(
        groups.join(large, "component").select(F.col("node").alias("base")), "base", "left_anti")
    linked = pairs.where((F.col("cosine") >= link_at) & ((F.col("node") >= TWINS) != (F.col("other") >= TWINS))).select(
        F.greatest("node", "other").alias("node"), F.lit(1).alias("linked")).distinct()
    found, asked = alone.join(linked, "node", "left").agg(F.count("linked"), F.count("*")).first()
    return found / asked if asked else 1.0


def audit_recall(units: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Mean share of its links that a vector of a sample was given, against an exact search over all vectors.

    Vectors with few and with many links are averaged apart and the lower mean
    counts, so a large group does not hide what others lack.
    """
    chosen = _sample(units).join(counted, "node", "left").select(
        "node", "dim", "unit", F.coalesce("links", F.lit(0)).alias("links")).toPandas()
    parts = {int(d): (p["node"].to_numpy(), _matrix(list(p["unit"]))) for d, p in chosen.groupby("dim")}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                if int(dim) in parts:
                    nodes, asked = parts[int(dim)]
                    linked = asked @ _matrix(list(rows["unit"])).T >= threshold
                    linked &= nodes[:, None] != rows["node"].to_numpy()[None, :]
                    n = linked @ rows["copies"].to_numpy()
                    yield pd.DataFrame({"node": nodes[n > 0], "n": n[n > 0]})

    true = units.mapInPandas(search, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).toPandas()
    both = true.merge(chosen[["node", "links"]], on="node")
    return float((both["links"] / both["n"]).groupby(both["n"] > NEIGHBOURS).mean().min()) if len(both) else 1.0


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, refinements: int = 2,
                           wanted_recall: float = 0.99, max_attempts: int = 12) -> DataFrame:
    """Link vectors by cosine: (vec_id, n_links, component_id, kept), one row per input row.

    ``vectors`` has vec_id and embedding.  ``n_links`` counts the other rows
    whose vectors have a cosine of ``threshold`` or more with this one;
    ``component_id`` is the smallest vec_id reachable over links.  Vectors of
    different lengths, and null, zero or non-finite ones, are not linked.  The
    search is repeated with new hyperplanes until ``wanted_recall`` is reached;
    a RuntimeError says so if ``max_attempts`` are not enough.
    """
    rows = vectors.select("vec_id", "embedding").withColumn("node", F.xxhash64("embedding"))
    units = stored(unit_vectors(rows), "units")
    count = units.count()
    link_at = threshold - 1e-6  # single precision; the counts below are exact
    twins = stored(plant_twins(units, threshold), "twins")
    searched = stored(units.union(twins.drop("base")), "searched")
    ends = units.select("node", "unit")
    pairs = counted = groups = None

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(x) @ np.frombuffer(y) for x, y in zip(a, b)], dtype=float)

    for attempt in range(max_attempts if count else 0):
        found = _compare_chunks(_in_chunks(_hyperplane_members(searched, count, attempt), CHUNK), NEIGHBOURS, link_at)
        pairs = stored(_lists(found if pairs is None else found.union(pairs.drop("listed")), link_at), "neighbours")
        for _ in range(refinements):
            around = _neighbour_members(pairs.where("listed").select("node", "other"), searched)
            found = _compare_chunks(_in_chunks(around, 2 * CHUNK), NEIGHBOURS, link_at)
            pairs = stored(_lists(found.union(pairs.drop("listed")), link_at), "neighbours")
        near = pairs.where((F.col("cosine") >= link_at) & (F.greatest("node", "other") < TWINS))
        links = near.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct() \
            .join(ends, "node").join(ends.select(F.col("node").alias("other"), F.col("unit").alias("other_unit")), "other")
        exact = links.withColumn("cosine", cosine("unit", "other_unit")).where(F.col("cosine") >= threshold)
        groups = stored(link_components(exact.select("node", "other"), "node", "other"), "vector_groups")
        recall = twin_recall(pairs, twins, groups, link_at)
        if recall >= wanted_recall:
            counted = stored(_count_links(groups, units, threshold), "link_counts")
            recall = audit_recall(units, counted, threshold)
            if recall >= wanted_recall:
                break
    else:
        if count:
            raise RuntimeError(f"{max_attempts} searches found {recall:.1%} of the links, {wanted_recall:.1%} are wanted")
    usable = rows.select("vec_id", "node").join(units.select("node", "copies"), "node", "left")
    if counted is not None:
        usable = usable.join(groups, "node", "left").join(counted, "node", "left")
    else:
        usable = usable.withColumns({"component": F.lit(None).cast("long"), "links": F.lit(0).cast("long")})
    placed = usable.withColumn("component", F.when(F.col("copies").isNotNull(), F.coalesce("component", "node")))
    first = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    own = F.coalesce("first", "vec_id")
    return placed.join(first, "component", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        own.alias("component_id"), (F.col("vec_id") == own).alias("kept"))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
