"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often.

Each text is encoded with both vocabularies.  Where a token of each ends at
the same byte, a group ends; tokens whose bytes overlap are linked.  How many
documents hold a link is counted outside memory:

* a task collects links with the number of their document, sorts them and
  writes them as compressed runs, dealt over parts by the first token's id;
* the runs of a part are merged through a heap, which meets each pair's
  documents together and so counts them; the sums of several merges are added;
* pairs then lie in the order of the first token, which shows its most common
  partner; a last pass over the runs gives every document its links' counts.

Runs are ordinary table rows in the shared folder, so a lost executor costs
only its own tasks, and no pair or document is ever gathered in one place.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored

PARTS = 16               # parts that links are dealt over, by the id of the first token
RUN_LINKS = 3_000_000    # links a task collects before it writes runs
MERGED_RUNS = 64         # runs that one task merges
CACHED_CHUNKS = 500_000
LONGEST_KEPT = 64
SPACE = "▁"
SPACES = re.compile(r"\s\s|^\s|\s$|^$")


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a SentencePiece vocabulary (B) and aligns them.

    A space between two other characters starts a token in both vocabularies,
    so the stretches between such spaces are aligned one by one, and short
    ones are remembered.
    """

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        with open(byte_file, encoding="utf-8") as f:
            entries = json.load(f)["model"]["vocab"]
        alphabet = byte_level_alphabet()
        self.a_bytes = {i: bytes(map(alphabet.__getitem__, entry)) for entry, i in entries.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.whole = any(SPACE in p.lstrip(SPACE) for p in pieces)  # a piece may reach into the next word
        self.known: dict[str, tuple[str, bytes, bytes] | None] = {}

    def chunks(self, text: str) -> list[str]:
        """``text`` cut before every single space between two other characters; the first space is left out."""
        if self.whole:
            return [text]
        words = text.split(" ")
        if not SPACES.search(text):
            return words
        out = [words[0]]
        for word in words[1:]:
            if word and out[-1] and not word[0].isspace() and not out[-1][-1].isspace():
                out.append(word)
            else:
                out[-1] += " " + word
        return out

    def align(self, a_ids: list[int], b_ids: list[int], data: bytes) -> tuple[str, bytes, bytes] | None:
        """(groups as text, linked pairs, numbers of A tokens, B tokens and groups), or None if bytes differ."""
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return None
        pairs, a_names, b_names = array("I"), list(map(str, a_ids)), list(map(str, b_ids))
        groups, i, j, a_end, b_end, a_first, b_first = [], 0, 0, len(a_parts[0]), len(b_parts[0]), 0, 0
        while True:
            pairs.append(a_ids[i] << 16 | b_ids[j])
            a_done, b_done = a_end <= b_end, b_end <= a_end
            if a_done and b_done:
                groups.append(f"{','.join(a_names[a_first:i + 1])}|{','.join(b_names[b_first:j + 1])}")
                a_first, b_first = i + 1, j + 1
                if a_end == len(data):
                    break
            if a_done:
                i += 1
                a_end += len(a_parts[i])
            if b_done:
                j += 1
                b_end += len(b_parts[j])
        return ";".join(groups), pairs.tobytes(), array("q", (len(a_ids), len(b_ids), len(groups))).tobytes()

    def texts(self, texts: list[str]) -> list[tuple[str, np.ndarray, np.ndarray] | None]:
        """``align`` for whole texts, each with a space put before it; None for empty ones too."""
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        a_ids = self.a.encode_batch_fast([" " + c for c in new], add_special_tokens=False)
        b_ids = self.b.encode(new, num_threads=1)
        fresh = {c: self.align(a.ids, b, (" " + c).encode()) for c, a, b in zip(new, a_ids, b_ids)}
        self.known.update(fresh)
        out = []
        for text, chunks in zip(texts, cut):
            found = list(map(self.known.__getitem__, chunks))
            if not text or None in found:
                out.append(None)
                continue
            out.append((";".join(map(itemgetter(0), found)),
                        np.frombuffer(b"".join(map(itemgetter(1), found)), np.uint32),
                        np.frombuffer(b"".join(map(itemgetter(2), found)), np.int64).reshape(-1, 3).sum(0)))
        for chunk in fresh:
            if len(chunk) > LONGEST_KEPT:
                del self.known[chunk]
        return out


def pack_run(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> bytes:
    """A compressed run: pairs in ascending order with the documents that hold them, and how often."""
    columns = [np.diff(pairs, prepend=np.uint32(0)), docs.astype(np.uint32), times.astype(np.uint32)]
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def open_run(run: bytes) -> np.ndarray:
    """Rows of pairs, documents and times, as given to ``pack_run``."""
    columns = np.frombuffer(zstandard.decompress(run), np.uint32).reshape(3, -1)
    return np.stack([np.cumsum(columns[0], dtype=np.uint32), columns[1], columns[2]])


def write_runs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Encode all documents: rows of documents (``part`` null) and of runs (``part`` and ``run``).

    ``task_run`` and ``doc`` name a document within the runs it was written to.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        aligner, held, n_held, rows = Aligner(byte_file, piece_file), [], 0, []

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal held, n_held, rows
            if not rows:
                return
            task_run = uuid.uuid4().int >> 66
            out = pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out.assign(task_run=task_run, doc=range(len(rows)), part=pd.array([None] * len(rows), "Int32"), run=None)
            links = np.concatenate([pairs.astype(np.uint64) << np.uint64(32) | np.uint64(doc) for doc, pairs in held]
                                   or [np.empty(0, np.uint64)])
            links, times = np.unique(links, return_counts=True)
            pairs = (links >> np.uint64(32)).astype(np.uint32)
            part = (pairs >> np.uint32(16)) % PARTS
            for number in range(PARTS):
                mine = np.flatnonzero(part == number)
                if len(mine):
                    run = pack_run(pairs[mine], links[mine] & np.uint64(0xFFFFFFFF), times[mine])
                    yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0,
                                        "groups_sha256": None, "task_run": task_run, "doc": 0, "part": number, "run": [run]})
            held, n_held, rows = [], 0, []

        for batch in batches:
            for i in range(0, len(batch), 100):
                part = batch[i:i + 100]
                for doc_id, found in zip(part["doc_id"], aligner.texts(part["text"].tolist())):
                    if found is None:
                        rows.append((doc_id, 0, 0, 0, 0, ""))
                        continue
                    groups, pairs, (n_a, n_b, n_groups) = found
                    held.append((len(rows), pairs))
                    n_held += len(pairs)
                    rows.append((doc_id, n_a, n_b, n_groups, len(pairs), hashlib.sha256(groups.encode()).hexdigest()))
                if n_held > RUN_LINKS:
                    yield from flush()
        yield from flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        write, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "task_run long, doc long, part int, run binary")


def _dealt(rows: DataFrame, *order: str) -> DataFrame:
    """Rows sent to tasks by part and slice, and sorted there; runs fall into slices by ``task_run``."""
    return rows.repartition("part", "slice").sortWithinPartitions("part", "slice", *order)


def count_pairs(runs: DataFrame) -> DataFrame:
    """(part, pair, docs, best): documents that hold each linked pair, and whether its A token has none with more.

    ``runs`` has part, slice and run; the runs of one part and slice are merged together.
    """
    def counted(run: bytes) -> Iterator[tuple[int, int]]:
        pairs = open_run(run)[0]
        starts = np.flatnonzero(np.diff(pairs, prepend=pairs[0] + np.uint32(1)))
        yield from zip(pairs[starts].tolist(), np.diff(starts, append=len(pairs)).tolist())

    def merged(runs: list[bytes]) -> pd.DataFrame:
        pairs, docs, last = [], [], None
        for pair, n in heapq.merge(*map(counted, runs)):
            if pair == last:
                docs[-1] += n
            else:
                pairs.append(pair)
                docs.append(n)
                last = pair
        return pd.DataFrame({"pair": pairs, "docs": docs}, dtype="int64")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, at = [], None
        for batch in batches:
            for place, run in zip(zip(batch["part"], batch["slice"]), batch["run"]):
                if waiting and (place != at or len(waiting) == MERGED_RUNS):
                    yield merged(waiting)
                    waiting = []
                at = place
                waiting.append(run)
        if waiting:
            yield merged(waiting)

    sums = runs.mapInPandas(merge, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    a_id = F.shiftright("pair", 16)
    most = F.max("docs").over(Window.partitionBy(a_id))
    return sums.select((a_id % PARTS).cast("int").alias("part"), "pair", "docs", (F.col("docs") == most).alias("best"))


def pack_counts(counts: DataFrame) -> DataFrame:
    """One row (part, table) for each part; a table has at most as many pairs as the vocabularies allow."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pair")
        columns = [rows["pair"].to_numpy(np.int64), rows["docs"].to_numpy(np.int64), rows["best"].to_numpy(np.int64)]
        return pd.DataFrame({"part": rows["part"].iloc[:1],
                             "table": [zstandard.compress(np.stack(columns).tobytes(), 1)]})

    return counts.groupBy("part").applyInPandas(pack, "part int, table binary")


def _contributions(rows: DataFrame) -> DataFrame:
    """(task_run, doc, n_best, count_sum): what the links of each run add to its documents.

    ``rows`` are runs and, ahead of those of each part and slice, the part's table of counts.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.empty((3, 0), np.int64)
        for batch in batches:
            for task_run, run, packed in zip(batch["task_run"], batch["run"], batch["table"]):
                if packed is not None:
                    table = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(3, -1)
                    continue
                pairs, docs, times = open_run(run)
                _, count, best = table[:, np.searchsorted(table[0], pairs.astype(np.int64))]
                held, at = np.unique(docs, return_inverse=True)
                yield pd.DataFrame({"task_run": int(task_run), "doc": held.astype(np.int64),
                                    "n_best": np.bincount(at, best * times).astype(np.int64),
                                    "count_sum": np.bincount(at, count * times).astype(np.int64)})

    return rows.mapInPandas(add, "task_run long, doc long, n_best long, count_sum long")


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of two vocabularies in every text: (doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256), one row per input row.

    ``n_links`` counts pairs of tokens whose bytes overlap, ``n_best`` those
    among them that no other partner of the A token exceeds in documents, and
    ``count_sum`` adds up their numbers of documents.  Null and empty texts,
    and texts that either vocabulary does not give back byte by byte, have no
    tokens: zeros and an empty digest.  A repeated row is a document of its own.
    """
    written = stored(write_runs(docs, byte_file, piece_file), "token_runs")
    documents = written.where("part is null").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "task_run", "doc")
    slices = max(1, -(-documents.select("task_run").distinct().count() // MERGED_RUNS))
    runs = written.where("part is not null").select(
        "part", F.pmod("task_run", F.lit(slices)).cast("int").alias("slice"), "task_run", "run")
    counts = stored(count_pairs(_dealt(runs)), "pair_counts")
    tables = pack_counts(counts).select("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                                        F.lit(-1).cast("long").alias("task_run"), F.lit(None).cast("binary").alias("run"), "table")
    rows = _dealt(tables.unionByName(runs.withColumn("table", F.lit(None).cast("binary"))), "task_run")
    added = _contributions(rows.select("task_run", "run", "table")).groupBy("task_run", "doc").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.join(added, ["task_run", "doc"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def compare_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents aligned between the 50k byte-level and the 32k SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
