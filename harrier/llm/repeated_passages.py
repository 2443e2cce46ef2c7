"""Removal of long passages that repeat across documents, found through fixed blocks.

Every document is cut into blocks of ``BLOCK`` words, and these are indexed.
Any passage of ``WINDOW`` words holds at least one whole block, so a passage
that two documents share shows up when the blocks of one are looked up with
every run of ``BLOCK`` words of the other.  Only around such hits are whole
windows compared, which extends each hit to the longest exact repeat.

Documents are never paired: for each block and each window only the smallest
doc_id that holds it is kept, so a passage in most documents costs one row per
occurrence.  Later documents with an equal text are set aside first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import match_ids, read_table, stored

BLOCK = 25
WINDOW = 2 * BLOCK
SEGMENT = 1 << 16  # words of a text that are hashed together
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
SYMBOLS = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as many as the longest segment so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(BASE, size, 2**64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(BASE, -size, 2**64))])
        return self.up[:n], self.down[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(29))) * MIX


def run_hashes(words: list[bytes], powers: Powers, width: int = BLOCK) -> np.ndarray:
    """One hash for each run of ``width`` words, in order.

    The hash is a polynomial over the bytes of the run, with one space between
    words, and is taken from running sums, so its cost does not grow with
    ``width``.
    """
    out = [np.empty(0, np.uint64)]
    for first in range(0, len(words) - width + 1, SEGMENT):
        data = np.frombuffer(b" ".join(words[first:first + SEGMENT + width - 1]), np.uint8)
        up, down = powers.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SYMBOLS[data] * up[:-1], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.append(gaps, len(data))
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
        out.append(mixed(mixed((sums[ends] - sums[starts]) * down[starts])))
    return np.concatenate(out)


def short(h: np.ndarray) -> np.ndarray:
    """48 bits of each hash: enough to find candidates, and half as large when shuffled."""
    return (h >> np.uint64(16)).view(np.int64)


def _runs(docs: DataFrame, step: int) -> DataFrame:
    """(run, doc_id) for every ``step``-th run of ``BLOCK`` words of every document."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch[i:i + 200]
                runs = [short(run_hashes(bytes(t).split(), powers)[::step]) for t in part["text"]]
                yield pd.DataFrame({"run": np.concatenate(runs),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(r) for r in runs])})

    return docs.mapInPandas(hashed, "run long, doc_id long")


def _near_anchors(docs: DataFrame) -> DataFrame:
    """(window, half, doc_id, indexed, probing) for every window of ``WINDOW`` words around a hit.

    A window is ``indexed`` if it holds a block of its own document that other
    documents hit, and ``probing`` if it holds a run that hit an earlier
    document's block.  ``window`` hashes all its words and ``half`` the first
    half, so together they tell windows apart.
    """
    def around(at: np.ndarray, n: int) -> np.ndarray:
        """Marks the ``n`` window starts from which a window holds one of the runs at ``at``."""
        edges = np.zeros(n + BLOCK + 1, np.int64)
        np.add.at(edges, np.maximum(at - BLOCK, 0), 1)
        np.add.at(edges, at + 1, -1)
        return np.cumsum(edges)[:n] > 0

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            for doc, text, hits, blocks in zip(batch["doc_id"], batch["text"], batch["hits"], batch["blocks"]):
                h = run_hashes(bytes(text).split(), powers)
                n = max(0, len(h) - BLOCK)
                key = short(h)
                fixed = np.arange(0, len(h), BLOCK)
                indexed = around(fixed[np.isin(key[fixed], blocks)], n)
                probing = around(np.flatnonzero(np.isin(key, hits)), n)
                at = np.flatnonzero(indexed | probing)
                yield pd.DataFrame({"window": window_hashes(h)[at], "half": h[at].view(np.int64), "doc_id": doc,
                                    "indexed": indexed[at], "probing": probing[at]})

    return docs.mapInPandas(windows, "window long, half long, doc_id long, indexed boolean, probing boolean")


def window_hashes(runs: np.ndarray) -> np.ndarray:
    """Hashes of all windows of ``WINDOW`` words, from the hashes of their halves."""
    return mixed(mixed(runs[:-BLOCK]) + runs[BLOCK:]).view(np.int64)


def _remove(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every word in one of the document's ``windows`` goes."""
    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            rows = []
            for text, windows, copy in zip(batch["text"], batch["windows"], batch["copy"]):
                words = bytes(text).split()
                n = len(words)
                if copy and n >= WINDOW:
                    words = []
                elif windows is not None and n >= WINDOW:
                    starts = np.flatnonzero(np.isin(window_hashes(run_hashes(words, powers)), windows))
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((n, n - len(words), b" ".join(words).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.select("doc_id", "text", "windows", "copy").mapInPandas(
        kept, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the passages that an earlier document holds: (doc_id, n_words, n_removed, kept).

    ``docs`` has doc_id (bigint) and text; other columns are left out.  Words
    are runs of characters other than ASCII white space.  A word goes if it
    lies in 50 consecutive words that also occur in a document with a smaller
    doc_id; ``kept`` joins the others by one space.  One row per input row: a
    null or empty text has no words, rows with the same doc_id do not repeat
    each other, and rows with a null doc_id are compared with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")) \
        .withColumn("digest", F.unhex(F.md5("text")))
    repeated = stored(texts.where("doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"), "equal_texts")
    small = repeated.count() <= 2_000_000  # 24 bytes each
    texts = texts.join(F.broadcast(repeated) if small else repeated, "digest", "left") \
        .select("doc_id", "text", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("copy"))
    originals = texts.where("doc_id is not null and not copy").select("doc_id", "text")

    blocks = stored(_runs(originals, BLOCK), "text_blocks")
    first = stored(blocks.groupBy("run").agg(F.min("doc_id").alias("first")), "first_blocks")
    hits = stored(_runs(originals, 1).join(first.hint("shuffle_hash"), "run").where("first < doc_id")
                  .select("run", "doc_id").distinct(), "block_hits")
    used = blocks.join(hits.select("run").distinct(), "run", "left_semi").distinct()
    anchors = stored(hits.withColumn("hit", F.lit(True)).union(used.withColumn("hit", F.lit(False))).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("hit"), F.col("run"))).alias("hits"),
        F.collect_list(F.when(~F.col("hit"), F.col("run"))).alias("blocks")), "anchors")
    windows = stored(_near_anchors(match_ids(originals, anchors, "doc_id").join(anchors, "doc_id")), "windows")
    earliest = stored(windows.where("indexed").groupBy("window", "half").agg(F.min("doc_id").alias("first")), "first_windows")
    found = windows.where("probing").join(earliest, ["window", "half"]).where("first < doc_id")
    removed = stored(found.groupBy("doc_id").agg(F.collect_set("window").alias("windows")), "removed_windows")

    clean = match_ids(texts, removed, "doc_id", "left_anti").withColumn("windows", F.lit(None).cast("array<long>"))
    return _remove(clean.unionByName(match_ids(texts, removed, "doc_id").join(removed, "doc_id")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
