"""Byte-pair encoding of texts with a given word vocabulary, and decoding.

The vocabulary file is a public tokenizer description (JSON) whose words end
in a marked symbol.  Texts are split at white space; every piece is encoded
once and remembered, because white space never becomes part of a token.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import map_texts, read_parquet_table

# Contractions, letter runs, single digits, and runs of other symbols.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four control characters, which are no white space here.
SEPARATORS = re.compile("[\x1c-\x1f]")
SHORT_WORD = 512
# Ends of a word that are a token of their own.
CLOSING = (".", ",", ";", ":", "!", "?")
REMEMBERED = 600_000
NO_MERGE = 1 << 62


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary file."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in visible}
    hidden = (b for b in range(256) if b not in symbols)
    symbols.update({b: chr(256 + i) for i, b in enumerate(hidden)})
    return [symbols[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        vocab = described["model"]["vocab"]
        end = described["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # A pair of token ids gives its rank, and a rank gives the joined token.
        self.ranks, self.joined = {}, []
        for rank, (left, right) in enumerate(described["model"]["merges"]):
            self.ranks[vocab[left], vocab[right]] = rank
            self.joined.append(vocab[left + right])
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        self.seen: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Join neighbouring parts, lowest rank first, leftmost first among equals."""
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of, joined = self.ranks.get, self.joined
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            parts[i] = joined[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap, for words whose rank array would be slow to scan."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = parts[i], parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = self.joined[rank], None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _piece(self, piece: str) -> bytes:
        # Lower-casing goes character by character, so a final sigma is not special.
        plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        plain = plain.lower()
        if plain.isalpha():
            found = self._word(plain)
        elif plain[-1:] in CLOSING and plain[:-1].isalpha():
            found = self._word(plain[:-1]) + self._word(plain[-1])
        else:
            found = b"".join(map(self._word, WORD.findall(plain)))
        return self._remember(piece, found)

    def _word(self, word: str) -> bytes:
        found = self.seen.get(word)
        if found is None:
            data = word.encode("utf-8", "replace")
            parts = [self.inner[b] for b in data]
            parts[-1] = self.last[data[-1]]
            found = self._remember(word, array("i", self.merge(parts)).tobytes())
        return found

    def _remember(self, piece: str, found: bytes) -> bytes:
        if len(self.seen) >= REMEMBERED:
            self.seen.clear()
        if len(piece) <= 64:
            self.seen[piece] = found
        return found

    def _plain(self, text: str) -> bytes:
        pieces = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        seen, encode = self.seen.get, self._piece
        return b"".join([found if (found := seen(p)) is not None else encode(p) for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it become those tokens."""
        if self.split_special is None or not any(name in text for name in self.special):
            return np.frombuffer(self._plain(text), np.int32)
        parts = self.split_special.split(text)
        return np.frombuffer(
            b"".join(
                np.int32(self.special[p]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)
            ),
            np.int32,
        )

    def decode(self, ids) -> str:
        """The tokens joined by one space, special ones included; unknown ids are left out."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids if i in tokens])


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (string) to each row.

    ``vocabulary`` is a path every executor can open.  Null counts as an empty
    text; empty texts have no ids and decode to an empty string.  Repeated
    rows stay repeated; columns named like the new ones are replaced.
    """

    def make():
        bpe = load(vocabulary)

        def work(texts):
            ids = [bpe.encode(t) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(offsets, flat), [bpe.decode(x.tolist()) for x in ids]]

        return work

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return map_texts(df, make, fields, text, keep)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids in column ``ids``; null ids give null."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        bpe = load(vocabulary)
        return pa.array([None if x is None else bpe.decode(x) for x in column.to_pylist()], pa.string())

    return df.withColumn("decoded", decoded(F.col(f"`{ids}`")))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the decoded text."""
    return token_digests(encode_texts(read_parquet_table(spark, root, "documents"), default_vocabulary(), keep=["doc_id"]))


def token_digests(encoded: DataFrame) -> DataFrame:
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
