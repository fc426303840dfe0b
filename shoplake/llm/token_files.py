"""Token ids of whole documents in binary files that give any token directly.

Each id is cut into bytes, lowest first.  A level holds one byte of every id
that is long enough, a bitmap of the ids that go on in the next level, and a
directory of the set bits before each block of the bitmap.  The place of a
token in the next level is the number of set bits before it, so one token, or
any run of tokens, is read without decoding what lies before it.

A file holds whole documents in the order of their ids:

* ``TOKFILE1``, then five 64-bit numbers: the part and the file within it
  (together they order the files), documents, tokens and levels;
* the documents' ids (64 bit), which of them are null (8 bit), and the token
  after each document's last one (64 bit);
* each level: its length and whether ids go on (64 bit each), the bytes, the
  bitmap (lowest bit first) and the directory (32 bit for every 512 bits).

All numbers are little-endian.  Spark's text sink writes the files, so they go to any
store that Spark writes to; it ends each one with a line feed, which belongs to no level.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .common import read_parquet_table, slices, stored

MAGIC = b"TOKFILE1"
BLOCK = 512
END_ID = 0
TOKENS_PER_FILE = 32_000_000
REMEMBERED = 500_000
# A space before a visible character always starts a new piece for the tokenizer.
CUT = re.compile(r" (?=\S)")


class PieceEncoder:
    """The tokenizers library, asked once for each piece of text between single spaces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.seen: dict[str, bytes] = {}

    def _ask(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        whole = [any(s in t for s in self.special) for t in texts]
        pieces = [[t] if w else CUT.split(t) for t, w in zip(texts, whole)]
        missing = list({p for words in pieces for p in words[1:] if p not in self.seen})
        self.seen.update(zip(missing, self._ask([" " + p for p in missing])))
        first = self._ask([words[0] for words in pieces])
        out = [start + b"".join(map(self.seen.__getitem__, words[1:])) for start, words in zip(first, pieces)]
        for p in missing:
            if len(p) > 64:
                del self.seen[p]
        return out


@lru_cache(maxsize=2)
def load(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def pack_levels(ids: np.ndarray) -> list[bytes]:
    """The levels of ``ids`` (unsigned 32-bit numbers), lowest byte first."""
    levels = []
    while True:
        rest = ids >> 8
        goes_on = rest > 0
        more = bool(goes_on.any())
        level = [np.array([len(ids), more], "<u8").tobytes(), ids.astype(np.uint8).tobytes()]
        if more:
            bitmap = np.packbits(goes_on, bitorder="little")
            padded = np.pad(bitmap, (0, -len(bitmap) % (BLOCK // 8))).reshape(-1, BLOCK // 8)
            counts = np.bitwise_count(padded).sum(axis=1, dtype=np.uint64)
            level += [bitmap.tobytes(), (np.cumsum(counts) - counts).astype("<u4").tobytes()]
        levels.append(b"".join(level))
        if not more:
            return levels
        ids = rest[goes_on]


def pack_file(part: int, number: int, doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """One file of whole documents."""
    ids = np.frombuffer(b"".join(tokens), "<u4")
    ends = np.cumsum([len(t) // 4 for t in tokens]).astype("<i8")
    levels = pack_levels(ids)
    return b"".join(
        [
            MAGIC,
            np.array([part, number, len(doc_ids), len(ids), len(levels)], "<i8").tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.array([d is None for d in doc_ids], np.uint8).tobytes(),
            ends.tobytes(),
            *levels,
        ]
    )


class TokenFile:
    """Reader of one file's bytes (or memory map)."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, 8
        self.part, self.number, docs, self.n_tokens, levels = self._take("<i8", 5).tolist()
        ids, missing = self._take("<i8", docs), self._take("u1", docs)
        self.doc_ids = [None if m else i for i, m in zip(ids.tolist(), missing)]
        self.ends = self._take("<i8", docs)
        self.levels = []
        for _ in range(levels):
            n, more = self._take("<u8", 2).tolist()
            level = [self._take("u1", n), None, None]
            if more:
                level[1:] = self._take("u1", -(-n // 8)), self._take("<u4", -(-n // BLOCK))
            self.levels.append(level)

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, kind, n, self.at)
        self.at += out.nbytes
        return out

    @staticmethod
    def _ones_before(bitmap: np.ndarray, directory: np.ndarray, i: int) -> int:
        block = min(i // BLOCK, len(directory) - 1)
        whole, bits = bitmap[block * BLOCK // 8 : i // 8], i % 8
        found = int(directory[block]) + int(np.bitwise_count(whole).sum(dtype=np.int64))
        return found + (int(bitmap[i // 8]) & ((1 << bits) - 1)).bit_count() if bits else found

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end`` (not included), read from their places only."""
        start, end = max(0, start), min(end, self.n_tokens)
        out, at, lo, hi = np.zeros(max(0, end - start), np.uint32), slice(None), start, end
        for depth, (codes, bitmap, directory) in enumerate(self.levels):
            if hi <= lo:
                break
            out[at] |= codes[lo:hi].astype(np.uint32) << np.uint32(8 * depth)
            if bitmap is None:
                break
            bits = np.unpackbits(bitmap[lo // 8 : -(-hi // 8)], bitorder="little")[lo % 8 :][: hi - lo]
            here = np.flatnonzero(bits)
            at = here if isinstance(at, slice) else at[here]
            lo, hi = self._ones_before(bitmap, directory, lo), self._ones_before(bitmap, directory, hi)
        return out

    def document(self, place: int) -> np.ndarray:
        """Tokens of the document at ``place`` in this file."""
        return self.tokens(int(self.ends[place - 1]) if place else 0, int(self.ends[place]))


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text: str = "text",
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode whole texts and write them, in the order of their ids, as token files into the new ``folder``.

    ``tokenizer`` is a tokenizer description every executor can open; each
    document ends with ``end_id``.  A null or empty text has that id only, null
    ids come first, rows with the same id stay separate, and an empty table
    gives no file.  Other columns are not read.  A file has about
    ``tokens_per_file`` tokens at most, unless one document alone is longer.
    """
    order = [F.col("id"), F.xxhash64("text")]
    rows = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encoder, part, number = load(tokenizer), TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def file():
            return pa.RecordBatch.from_arrays([pa.array([pack_file(part, number, ids, tokens)], pa.binary())], ["file"])

        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                piece = batch.slice(lo, hi - lo)
                new = encoder.encode([t or "" for t in piece.column(1).to_pylist()])
                for doc, found in zip(piece.column(0).to_pylist(), new):
                    if ids and size + len(found) // 4 >= tokens_per_file:
                        yield file()
                        ids, tokens, size, number = [], [], 0, number + 1
                    ids.append(doc)
                    tokens.append(found + end)
                    size += len(found) // 4 + 1
        if ids:
            yield file()

    files = ordered.mapInArrow(pack, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the token files in ``folder``.

    One row per document: ``part`` and ``file`` (its file), ``doc_id``,
    ``first`` (its first token's place in the file), ``n_tokens`` and ``tokens``
    (32-bit little-endian numbers).
    """

    def unpack(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                for lo in range(0, len(file.doc_ids), 256):
                    places = range(lo, min(lo + 256, len(file.doc_ids)))
                    tokens = [file.document(i).astype("<u4").tobytes() for i in places]
                    counts = [len(t) // 4 for t in tokens]
                    columns = [
                        pa.array([file.part] * len(places), pa.int64()),
                        pa.array([file.number] * len(places), pa.int64()),
                        pa.array(file.doc_ids[lo : lo + 256], pa.int64()),
                        pa.array([int(file.ends[i]) - n for i, n in zip(places, counts)], pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "file", "doc_id", "first", "n_tokens", "tokens"])

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(unpack, "part long, file long, doc_id long, first long, n_tokens long, tokens binary")


def add_starts(documents: DataFrame) -> DataFrame:
    """Replace the place in the file by ``start``, the number of tokens in all documents before."""
    totals = documents.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return documents.join(starts, ["part", "file"]).withColumn("start", F.col("before") + F.col("first")).drop("before", "first")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: per document its first token, length and checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_parquet_table(spark, root, "documents"), folder, default_tokenizer())
    found = read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return add_starts(stored(found, "token-documents")).select("doc_id", "start", "n_tokens", "ids_crc32")
