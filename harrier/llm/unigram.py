"""Unigram segmentation with a SentencePiece vocabulary: most likely pieces, byte fallback, exact decoding."""

from __future__ import annotations

import functools
import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import free_worker_memory, read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000  # twice as many are held at most


class DoubleArrayTrie:
    """Prefix tree over byte strings in two integer arrays.

    The child of node ``s`` by byte ``c`` is ``t = base[s] + c + 1`` if
    ``check[t] == s``.  ``value[t]`` is the number of the key that ends at
    ``t``, or -1.
    """

    def __init__(self, keys: list[bytes]):
        root: dict = {}
        for number, key in enumerate(keys):
            node = root
            for c in key:
                node = node.setdefault(c, {})
            node[-1] = number
        self.base, self.check, self.value = [0], [0], [-1]
        queue, free = [(0, root)], 258  # from here on every byte can reach a free place
        for state, node in queue:
            children = sorted(c for c in node if c >= 0)
            if not children:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            # Lone children fill gaps; larger families look near the end, where gaps are wide.
            first = free if len(children) == 1 else max(free, len(self.check) - 2048)
            base = max(1, first - children[0] - 1)
            while True:
                self._grow(base + children[-1] + 2)
                if all(self.check[base + c + 1] < 0 for c in children):
                    break
                base += 1
            self.base[state] = base
            for c in children:
                child = base + c + 1
                self.check[child] = state
                self.value[child] = node[c].get(-1, -1)
                queue.append((child, node[c]))
        self._grow(max(self.base) + 258)

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class UnigramModel:
    """Pieces with log scores, and the most likely segmentation of a text into them."""

    def __init__(self, pieces: list[tuple[str, float, int]], byte_ids: list[int]):
        """``pieces`` are (text, log score, id); ``byte_ids`` are the ids of the 256 byte pieces."""
        self.trie = DoubleArrayTrie([p.encode() for p, _, _ in pieces])
        self.scores = [s for _, s, _ in pieces]
        self.ids = [i for _, _, i in pieces]
        self.byte_ids = byte_ids
        self.unknown = min(self.scores) - UNKNOWN_PENALTY
        self.plain = {i: p.replace(SPACE, " ").encode() for p, _, i in pieces}
        self.plain |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Where no piece crosses the start of a word, words can be segmented one by one.
        crosses = any(SPACE in p.lstrip(SPACE) for p, _, _ in pieces)
        self.words = re.compile(f"(?s).+" if crosses else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(cls, model_file: str) -> UnigramModel:
        """Read a SentencePiece model.  Merge vocabularies hold ranks instead of log scores;
        by Zipf's law a piece of rank r is taken to be 1/r as frequent as the first."""
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kind = pb.ModelProto.SentencePiece
        ranks = model.trainer_spec.model_type == pb.TrainerSpec.BPE
        pieces = [(p.piece, -math.log1p(-p.score) if ranks else p.score, i)
                  for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        return cls(pieces, [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE])

    def segment(self, text: str) -> tuple[int, ...]:
        """Ids of the highest-scoring segmentation (Viterbi); of equal ones, the one found first."""
        data = text.encode()
        size = len(data)
        best, back = [-math.inf] * (size + 1), [(0, -1)] * (size + 1)
        best[0] = 0.0
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        for start in range(size):
            reached = best[start]
            if reached == -math.inf:
                continue
            lead = data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            node, end, single = 0, start, False
            while end < size:
                child = base[node] + data[end] + 1
                if check[child] != node or not child:
                    break
                node, end = child, end + 1
                piece = value[node]
                if piece >= 0:
                    single = single or end == start + width
                    if reached + scores[piece] > best[end]:
                        best[end], back[end] = reached + scores[piece], (start, piece)
            if not single and reached + self.unknown > best[start + width]:
                best[start + width], back[start + width] = reached + self.unknown, (start, -1)
        out: list[int] = []
        end = size
        while end:
            start, piece = back[end]
            out += [self.ids[piece]] if piece >= 0 else [self.byte_ids[b] for b in reversed(data[start:end])]
            end = start
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``.  A space is put before it and spaces become markers; a marker
        character in the text itself is written in bytes, so that decoding is exact."""
        out: list[int] = []
        cache = self.cache
        for number, part in enumerate(text.split(SPACE)):
            if number:
                out += [self.byte_ids[b] for b in SPACE.encode()]
            for word in self.words.findall((SPACE if not number else "") + part.replace(" ", SPACE)):
                ids = cache.get(word)
                if ids is None:
                    ids = self.older.get(word) or self.segment(word)
                    if len(word) < 64:
                        if len(cache) >= CACHED_WORDS:  # words in use move on to the new cache, rare ones are forgotten
                            self.older, self.cache = cache, {}
                            cache = self.cache
                        cache[word] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.plain.__getitem__, ids)).decode()[1:]


@functools.lru_cache(maxsize=1)
def loaded_model(model_file: str, changed: int) -> UnigramModel:
    """The model of a file last changed at ``changed``, built once for all tasks of a worker."""
    return UnigramModel.load(model_file)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``restored`` (decoding gives back the text) to every row.

    A null text counts as empty and encodes to the marker alone; columns of
    ``docs`` with the added names are replaced.
    """
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = loaded_model(model_file, os.stat(model_file).st_mtime_ns)
        for batch in texts:
            for first in range(0, len(batch), 500):  # ids take several times the memory of their texts
                part = batch[first:first + 500]
                ids = [model.encode(t or "") for t in part]
                yield pd.DataFrame({
                    "token_ids": ids, "restored": [model.decode(i) == (t or "") for i, t in zip(ids, part)]})
        model.cache, model.older = {}, {}  # the worker lives on
        batch = part = ids = None
        free_worker_memory()

    encoder = F.pandas_udf(encode, "token_ids array<int>, restored boolean")
    return docs.withColumn("coded_", encoder(F.col(text))).withColumns({
        "token_ids": F.col("coded_.token_ids"), "n_tokens": F.size("coded_.token_ids"),
        "restored": F.col("coded_.restored")}).drop("coded_")


def piece_model_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids, with the check that they decode to the same text."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), piece_model_file())
    return coded.select("doc_id", "n_tokens", "restored", "token_ids")
