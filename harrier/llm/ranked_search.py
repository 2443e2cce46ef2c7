"""Ranked lexical search of many queries at once, with the work that queries share done once.

Queries are ranked over all documents in the same pass.  Terms that occur in
exactly the same queries form one group, and groups that several queries hold
together are joined pair by pair into larger ones.  This gives a graph of
partial sums: for each document a sum is computed once and then used by every
query, or larger sum, that contains it.

A block of queries, its term statistics and its graph have a bounded size and
are sent to all tasks; more queries are ranked block by block.  A task keeps
the best documents of each query so far, so only those leave it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored

BLOCK_TERMS = 100_000  # distinct terms of queries, summed over the queries of a block
DOCUMENTS = 256        # documents scored together
# ASCII letters and digits and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; only A to Z are put in lower case."""
    return bytes(text or b"").translate(TERM_BYTES).split()


@dataclass
class SharedSums:
    """A graph of partial sums over terms.

    Sum ``i`` below ``groups`` adds up the terms t with ``group_of[t] == i``.
    ``joins`` are rounds of (left, right) arrays; each pair gives the next sum.
    Query ``q`` adds up the sums ``parts[ends[q-1]:ends[q]]``.
    """

    group_of: np.ndarray
    groups: int
    joins: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    ends: np.ndarray

    def totals(self, terms: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """(first query, its and the following queries' totals) for ``width`` documents, a few queries at a time."""
        sums = np.zeros((self.groups + sum(len(left) for left, _ in self.joins), width), np.int64)
        np.add.at(sums, (self.group_of[terms], columns), values)
        done = self.groups
        for left, right in self.joins:
            np.add(sums[left], sums[right], out=sums[done:done + len(left)])
            done += len(left)
        starts = np.concatenate([[0], self.ends[:-1]])
        for first in range(0, len(self.ends), 100):
            last = min(first + 100, len(self.ends))
            parts = self.parts[starts[first]:self.ends[last - 1]]
            yield first, np.add.reduceat(sums[parts], starts[first:last] - starts[first], axis=0)


def share_sums(queries: list[list[int]], n_terms: int) -> SharedSums:
    """Find what the queries (non-empty lists of distinct term numbers) have in common."""
    holders: dict[int, list[int]] = defaultdict(list)
    for number, terms in enumerate(queries):
        for t in terms:
            holders[t].append(number)
    groups: dict[tuple[int, ...], int] = {}
    group_of = np.zeros(n_terms, np.int64)
    for t, held_by in holders.items():
        group_of[t] = groups.setdefault(tuple(held_by), len(groups))
    parts: list[list[int]] = [[] for _ in queries]
    for held_by, group in groups.items():
        for number in held_by:
            parts[number].append(group)
    n_sums, joins = len(groups), []
    while True:
        uses = Counter(p for row in parts for p in row)
        parts = [sorted(row, key=lambda p: (-uses[p], p)) for row in parts]
        common = Counter(pair for row in parts for pair in zip(row, row[1:]))
        new: dict[tuple[int, int], int] = {}
        joined = []
        for row in parts:
            out, i = [], 0
            while i < len(row):
                pair = tuple(row[i:i + 2])
                if len(pair) == 2 and common[pair] > 1:
                    out.append(new.setdefault(pair, n_sums + len(new)))
                    i += 2
                else:
                    out.append(row[i])
                    i += 1
            joined.append(out)
        if not new:
            break
        parts = joined
        joins.append(tuple(np.array(side) for side in zip(*new)))
        n_sums += len(new)
    return SharedSums(group_of, len(groups), joins, np.array([p for row in parts for p in row], np.int64),
                      np.cumsum([len(row) for row in parts]))


class BestDocuments:
    """The ``top`` best documents of each query so far; equal scores go by ascending doc_id."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.held = [np.empty(0, np.int64)] * 3  # query, score, doc_id
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.n_waiting = 0

    def add(self, first: int, scores: np.ndarray, docs: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.least[first:first + len(scores), None])
        self.waiting.append((query + first, scores[query, column], docs[column]))
        self.n_waiting += len(query)
        if self.n_waiting > 20 * self.top * len(self.least):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        query, score, doc = (np.concatenate(x) for x in zip(self.held, *self.waiting))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.top
        last = place == self.top - 1
        self.least[query[last]] = score[last]
        self.held, self.waiting, self.n_waiting = [query[kept], score[kept], doc[kept]], [], 0
        return self.held


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): length in terms of every document, and its counts of the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for text in batch["text"]:
                terms = terms_of(text)
                held = Counter(map(number, terms))
                held.pop(None, None)
                rows.append((len(terms), np.fromiter(held, np.int32, len(held)),
                             np.fromiter(held.values(), np.int32, len(held))))
            out = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out[out["n"] > 0]

    return docs.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _rank_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """The best documents of one block of (item_id, terms): (item_id, place in the block, doc_id, score)."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    wanted = [[numbers.setdefault(t, len(numbers)) for t in terms] for _, terms in queries]
    counted = stored(_term_counts(docs, numbers), "term_counts")
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers))
    for term, df in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        holding[term] = df
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    plan = spark.sparkContext.broadcast((share_sums(wanted, len(numbers)), weights, [item for item, _ in queries]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, weight, items = plan.value
        best = BestDocuments(len(items), top)
        for batch in batches:
            for i in range(0, len(batch), DOCUMENTS):
                part = batch[i:i + DOCUMENTS]
                terms, tf = np.concatenate(part["terms"].tolist()), np.concatenate(part["counts"].tolist()).astype(np.int64)
                column = np.repeat(np.arange(len(part)), part["terms"].map(len))
                # Lengths against the mean length, in hundredths; Python integers cannot overflow.
                m = np.array([10 + 90 * n * n_docs // length for n in part["n"].tolist()], np.int64)[column]
                value = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                for first, totals in sums.totals(terms, column, value, len(part)):
                    best.add(first, totals, part["doc_id"].to_numpy())
        query, total, doc = best.settle()
        yield pd.DataFrame({"item_id": pd.array([items[q] for q in query], "Int64"), "query": query,
                            "doc_id": doc, "score": total})

    return counted.mapInPandas(score, "item_id long, query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text.  A term counts
    more the fewer documents hold it, and less the longer the document is.
    Only documents with a score above 0 are returned; equal scores go by
    ascending doc_id.  Null and empty texts have no terms and find nothing;
    documents with a null doc_id are left out, and repeated rows count each.
    Queries with the same item_id and terms are one; with other terms they are
    ranked apart, under the same item_id.
    """
    split = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(set(terms_of(t)))), "array<binary>")
    asked = stored(queries.select(F.col("item_id").cast("long").alias("item_id"),
                                  split(F.col("text").cast("binary")).alias("terms"))
                   .where("size(terms) > 0").distinct(), "queries")
    size = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_TERMS))
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ranked = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block).orderBy("item_id", "terms").collect()
        found = _rank_block(texts, [(r["item_id"], [bytes(t) for t in r["terms"]]) for r in rows], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                      .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, ranked)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, over all documents."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
