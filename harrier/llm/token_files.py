"""Token-id files: independent compressed frames with a trailing seek table.

File layout (the public zstandard seekable format, plus one index frame):

* data frames: token ids of whole documents as little-endian uint32, each
  frame compressed on its own, about ``FRAME_BYTES`` before compression;
* an index frame, skipped by plain decompressors: for each document its key,
  whether the key is null, and its number of ids;
* the seek table: compressed size, plain size and checksum of every frame.

A reader loads the tail, then only the frames that hold the documents it wants.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored
from harrier.session import new_run_dir

FRAME_BYTES = 1 << 20
END_ID = 1
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")
DOCUMENT = np.dtype([("key", "<i8"), ("null", "u1"), ("n", "<u4")])


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenWriter:
    """Writes documents' ids to an open binary file; ``close`` adds the index and the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.ids: list[bytes] = []
        self.held = 0
        self.entries: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int]] = []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        plain = ids.astype("<u4").tobytes()
        self.documents.append((key or 0, key is None, len(ids)))
        self.ids.append(plain)
        self.held += len(plain)
        if self.held >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        plain = b"".join(self.ids)
        packed = self.zstd.compress(plain)
        self.out.write(packed)
        self.entries.append((len(packed), len(plain), checksum(plain)))
        self.ids, self.held = [], 0

    def close(self) -> None:
        if self.ids:
            self._end_frame()
        index = self.zstd.compress(np.array(self.documents, dtype=DOCUMENT).tobytes())
        self._skippable(index)
        self.entries.append((len(index) + 8, 0, checksum(b"")))
        table = b"".join(ENTRY.pack(*e) for e in self.entries)
        self._skippable(table + FOOTER.pack(len(self.entries), 0x80, SEEKABLE))

    def _skippable(self, body: bytes) -> None:
        self.out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)


class TokenReader:
    """Random access to one token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        frames, _, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a token file: no seek table at its end")
        start = size - FOOTER.size - frames * ENTRY.size
        self.frames = np.frombuffer(self._at(start, frames * ENTRY.size), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        self.zstd = zstandard.ZstdDecompressor()
        index = self._at(int(self.offsets[-2]), int(self.frames[-1, 0]))
        self.documents = np.frombuffer(self.zstd.decompress(index[8:]), DOCUMENT)
        self.starts = np.concatenate([[0], np.cumsum(self.documents["n"], dtype=np.int64)])
        self.frame_starts = np.concatenate([[0], np.cumsum(self.frames[:-1, 1] // 4, dtype=np.int64)])

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def frame(self, number: int) -> np.ndarray:
        """The ids in one data frame, checked against its checksum."""
        plain = self.zstd.decompress(self._at(int(self.offsets[number]), int(self.frames[number, 0])))
        if checksum(plain) != self.frames[number, 2]:
            raise ValueError(f"frame {number} is damaged: its checksum differs")
        return np.frombuffer(plain, "<u4")

    def document(self, position: int) -> np.ndarray:
        """The ids of the document at ``position``; reads only the frame that holds it."""
        number = int(np.searchsorted(self.frame_starts, self.starts[position], "right")) - 1
        if not self.documents["n"][position]:
            return np.empty(0, "<u4")
        first = self.starts[position] - self.frame_starts[number]
        return self.frame(number)[first:first + self.documents["n"][position]]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(key, ids) of all documents in file order, one frame in memory at a time."""
        held, number = None, -1
        for position, (key, null, n) in enumerate(self.documents.tolist()):
            wanted = int(np.searchsorted(self.frame_starts, self.starts[position], "right")) - 1 if n else number
            if wanted != number:
                held, number = self.frame(wanted), wanted
            first = self.starts[position] - self.frame_starts[number] if n else 0
            yield None if null else key, held[first:first + n] if n else np.empty(0, "<u4")


Encoder = Callable[[list[str]], list[np.ndarray]]
SEPARATOR = "\0"


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, cached_words: int = 2_000_000) -> Encoder:
    """An encoder for tokenizers that drop white space, so each word encodes on its own.

    Words go to the tokenizer once and are then looked up, which is several
    times faster than encoding whole texts and gives the same ids.  New words
    are encoded together, with a character between them that has an id of its
    own.  The words stay known in later tasks of the same Python worker; they
    are forgotten when there are too many, which bounds its memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    known: dict[str, bytes] = {}

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    between, = ids_of([SEPARATOR])[0]

    def learn(words: list[str]) -> None:
        odd = [w for w in words if SEPARATOR in w]
        known.update(zip(odd, (ids.tobytes() for ids in ids_of(odd))))
        plain = [w for w in words if SEPARATOR not in w]
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        for group, ids in zip(groups, ids_of([f" {SEPARATOR} ".join(g) for g in groups])):
            ends = (4 * np.append(np.flatnonzero(ids == between), len(ids))).tolist()
            packed, start = ids.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                known[word] = packed[start:end]
                start = end + 4

    def encode(texts: list[str]) -> list[np.ndarray]:
        if len(known) > cached_words:
            known.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        learn(list(set().union(*split).difference(known)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    return encode


def write_token_files(docs: DataFrame, make_encoder: Callable[[], Encoder], folder: str,
                      key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all documents and write their ids in ascending key order; returns the files' manifest.

    A null text is empty, so its document holds only ``end_id``; null keys come
    first, repeated keys stay, ordered by text.  Each task writes one file
    under a name of its own.  The manifest (file_no, path, n_docs, n_tokens)
    names one finished file for each task, so what a lost or repeated task
    leaves behind is never read.
    """
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, file_no = make_encoder(), TaskContext.get().partitionId()
        fs.create_dir(root, recursive=True)
        path, n_docs, n_tokens = f"{root}/{file_no:06d}-{uuid.uuid4().hex}.ids.zst", 0, 0
        with fs.open_output_stream(path, compression=None) as out:
            writer = TokenWriter(out)
            for batch in batches:
                for i in range(0, len(batch), 256):
                    part = batch[i:i + 256]
                    for doc, ids in zip(part["key"], encode(part["text"].tolist())):
                        writer.add(None if pd.isna(doc) else int(doc), np.append(ids, np.uint32(end_id)))
                        n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) + 1
            writer.close()
        yield pd.DataFrame({"file_no": [file_no], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return stored(ordered.mapInPandas(write, "file_no int, path string, n_docs long, n_tokens long"), "token_manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32), one row per document.

    ``start`` counts the ids of all documents before it, over all files.
    """
    fs, _ = pyarrow.fs.FileSystem.from_uri(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zlib

        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with fs.open_input_file(path) as source:
                    reader = TokenReader(source)
                    rows = [(key, len(ids), zlib.crc32(ids.tobytes())) for key, ids in reader]
                    out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_crc32"])
                    out["doc_id"] = out["doc_id"].astype("Int64")
                    out["start"] = start + reader.starts[:-1]
                    yield out[["doc_id", "start", "n_tokens", "ids_crc32"]]

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "file_no").select("path", "start")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files with the 49k word vocabulary and digest what the files hold."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_dir(spark, "token_files")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), lambda: word_encoder(vocabulary), folder)
    return read_token_files(manifest, folder)
