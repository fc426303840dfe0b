"""Documents that hold benchmark passages, also reworded ones.

Passages of documents and of the benchmark become TF-IDF vectors over the words
of the benchmark.  A randomised singular value decomposition, summed up over all
passages in parallel, gives a latent space in which every passage is compared
with every benchmark item.  An item is found where a text holds most of its
words in order, or where a passage is close to it in the latent space and holds
a good part of its words in order and the words of the answer.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_parquet_table, slices, stored

WORDS = re.compile(r"\w+")
#: Words in a passage; passages start at every half of it.
PASSAGE = 64
COSINE = 0.5
VERBATIM = 0.8
REWORDED = 0.5
ANSWER = 0.6
POWER_STEPS = 2
#: Directions of the latent space that the passages of all documents add to those of the benchmark.
DIRECTIONS = 32
#: Benchmark passages searched at once; larger benchmarks take several turns.
ITEMS_AT_ONCE = 500
#: Half passages whose vectors are in memory at once.
ROWS_AT_ONCE = 2048


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def benchmark_passages(benchmark: DataFrame, id_column: str, text: str, answer: str | None) -> list[tuple]:
    """Item id, words and answer words of every piece of at most PASSAGE words.

    Without an answer column the last sentence of an item is taken for its answer.
    """
    pieces = set()
    for row in benchmark.toLocalIterator():
        words = words_of(row[text])
        reply = words_of(row[answer]) if answer else words_of((re.split(r"(?<=[.!?])\s+", (row[text] or "").strip()) or [""])[-1])
        parts = max(1, -(-len(words) // PASSAGE))
        for i in range(parts):
            piece = tuple(words[len(words) * i // parts : len(words) * (i + 1) // parts])
            if piece and row[id_column] is not None:
                pieces.add((row[id_column], piece, tuple(reply) if i == parts - 1 else ()))
    return sorted(pieces)


def common_words(a: tuple | list, b: tuple | list) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if word in places:
            hit = free & places[word]
            free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


def _numbered_texts(df: DataFrame, terms: dict) -> DataFrame:
    """Texts as word numbers, -1 for every word that is not in ``terms``."""

    def numbers_of(text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))

    def number(batches):
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                piece = batch.slice(lo, hi - lo)
                numbers = [numbers_of(t) for t in piece.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(numbers, pa.list_(pa.int32()))], names=["doc", "words"])

    return df.mapInArrow(number, "doc long, words array<int>")


def _passage_frequency(numbered: DataFrame, size: int) -> dict:
    """In how many passages of the table each term occurs; key -1 has the number of passages."""

    def count(batches):
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            seen = [np.zeros(0, np.int64)]
            for words in batch.column(0):
                at = words.values.to_numpy()
                total[-1] += max(1, -(-len(at) // PASSAGE))
                hit = np.flatnonzero(at >= 0)
                seen.append(np.unique(hit // PASSAGE * size + at[hit]) % max(1, size))
            total += np.bincount(np.concatenate(seen), minlength=size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(size), -1)), pa.array(total)], names=["term", "n"])

    counted = numbered.select("words").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counted.collect()}


def _halves(words: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of half a passage each, and the text of every row.

    ``terms`` maps word numbers to terms; -1 stands for all other words.  An
    empty row goes before each text and two follow it, so that passages and
    the words around them never reach into another text.
    """
    half = PASSAGE // 2
    lengths = np.diff(words.offsets.to_numpy())
    rows = -(-lengths // half) + 3
    starts = (np.cumsum(rows) - rows + 1) * half
    out = np.full(rows.sum() * half, -1, np.int32)
    out[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)] = terms[words.flatten().to_numpy()]
    return out.reshape(-1, half), np.repeat(np.arange(len(lengths)), rows)


def _sums(halves: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the terms' vectors for each row."""
    order = np.argsort(-np.count_nonzero(halves >= 0, axis=1), kind="stable")
    # Terms come first in each row, and rows with most terms first, so that other words take no time.
    columns = np.sort(halves[order], axis=1)[:, ::-1].T.copy()
    sums = np.zeros((len(halves), vectors.shape[1]), vectors.dtype)
    for column, held in zip(columns, np.count_nonzero(columns >= 0, axis=1)):
        sums[:held] += vectors[column[:held]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def latent_space(numbered: DataFrame, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, seed: int = 11) -> np.ndarray:
    """Orthonormal directions (terms by rank) of the benchmark's items and of most of the passages' TF-IDF matrix.

    Each power step multiplies by the matrix of all passages and its transpose;
    tasks add up their own passages, and only sums of fixed size reach the
    driver.  As the items lie in the space, none is farther from a passage there
    than it is by all terms.
    """
    size = len(weights)
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(size, DIRECTIONS))))[0]
    shape = "term long, image array<double>"
    for _ in range(POWER_STEPS):
        vectors = (weights[:, None] * space).astype(np.float32)

        def partial(batches, vectors=vectors):
            total = np.zeros((size, vectors.shape[1]))
            for batch in batches:
                halves, _ = _halves(batch.column(0), terms)
                for lo in range(0, len(halves), ROWS_AT_ONCE):
                    part = halves[max(0, lo - 1) : lo + ROWS_AT_ONCE + 1]
                    own = _sums(part, vectors)
                    # A row lies in the passage that starts with it and in the one before.
                    image = 2 * own
                    image[1:] += own[:-1]
                    image[:-1] += own[1:]
                    inside = slice(min(lo, 1), min(lo, 1) + ROWS_AT_ONCE)
                    row, column = np.nonzero(part[inside] >= 0)
                    term = part[inside][row, column].astype(np.uint16)
                    order = np.argsort(term, kind="stable")
                    seen, first = np.unique(term[order], return_index=True)
                    if len(seen):
                        total[seen] += np.add.reduceat(image[inside][row[order]], first)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["term", "image"])

        def add(batches):
            totals: dict = {}
            for batch in batches:
                for term, image in zip(batch.column(0).to_pylist(), batch.column(1)):
                    totals[term] = totals.get(term, 0) + image.values.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["term", "image"]
            )

        image = items.T @ (items @ space)
        for row in numbered.select("words").mapInArrow(partial, shape).repartition("term").mapInArrow(add, shape).collect():
            image[row["term"]] += weights[row["term"]] * np.array(row["image"])
        space = np.linalg.qr(image)[0]
    return np.linalg.qr(np.hstack([items.T, space]))[0]


def leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text", answer: str | None = None,
) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns the document id, the item id, ``share`` (the largest part of an
    item's passage found in order) and ``answer_found``.  Null texts and ids,
    and items without words, match nothing; repeated rows give one result.
    """
    pieces = benchmark_passages(benchmark, item_column, item_text, answer)
    source = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.col(text).cast("string").alias("text")
    )
    # Only words of the benchmark can match, so numbers for these stand for a whole text.
    every = {w: i for i, w in enumerate(sorted({w for _, words, reply in pieces for w in words + reply}))}
    numbered = stored(_numbered_texts(source, every), "numbered-texts")
    frequency = _passage_frequency(numbered, len(every))
    pieces = [(item, *(tuple(every[w] for w in part) for part in parts)) for item, *parts in pieces]
    result = None
    for lo in range(0, max(1, len(pieces)), ITEMS_AT_ONCE):
        found = _leaks_of(numbered, frequency, pieces[lo : lo + ITEMS_AT_ONCE])
        result = found if result is None else result.union(found)
    best = result.groupBy("doc", "item").agg(F.max("share").alias("share"), F.max("answer_found").alias("answer_found"))
    return best.select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "share", "answer_found")


def _least_product(words: tuple, weights: np.ndarray, held: np.ndarray) -> float:
    """The least TF-IDF product of an item and any text that holds VERBATIM of its words."""
    needed = next(n for n in range(len(words) + 1) if n / len(words) >= VERBATIM)
    squares = np.sort([weights[w] ** 2 for w in words if held[w]])
    return float(squares[:needed].sum()) if needed <= len(squares) else np.inf


def _leaks_of(numbered: DataFrame, frequency: dict, pieces: list[tuple]) -> DataFrame:
    """Matches of benchmark passages, given and searched as word numbers, among all passages of all texts."""
    shape = "doc long, item long, share double, answer_found boolean"
    chosen = sorted({w for _, words, reply in pieces for w in words + reply})
    if not chosen:
        return numbered.sparkSession.createDataFrame([], shape)
    terms = np.full(len(frequency), -1, np.int32)
    terms[chosen] = np.arange(len(chosen))
    pieces = [(item, *(tuple(terms[list(part)].tolist()) for part in parts)) for item, *parts in pieces]
    counts = np.array([frequency[w] for w in chosen])
    weights = np.log1p((1 + frequency[-1]) / (1 + counts))
    # Words that no document holds can't help to find an item.
    items = np.array([np.bincount(words, minlength=len(chosen)) for _, words, _ in pieces]) * weights * (counts > 0)
    space = latent_space(numbered, terms, items, weights)
    vectors = (weights[:, None] * space).astype(np.float32)
    latent = (items @ space).T.astype(np.float32)
    least_near = COSINE * np.linalg.norm(latent, axis=0)
    # A little less, for products are rounded.
    least_whole = np.array([0.999 * _least_product(words, weights, counts > 0) for _, words, _ in pieces], np.float32)

    def candidates(halves: np.ndarray):
        """Row, item and nearness of passages that are near an item or, with the words around, may hold it whole."""
        for lo in range(1, len(halves) - 2, ROWS_AT_ONCE):
            own = _sums(halves[lo - 1 : lo + ROWS_AT_ONCE + 2], vectors)
            product = own @ latent
            inside = product[1:-2] + product[2:-1]
            size = np.linalg.norm(own[1:-2] + own[2:-1], axis=1, keepdims=True)
            near = (inside >= size * least_near) & (inside > 0)
            inside += product[:-3]
            inside += product[3:]
            row, item = np.nonzero(near | (inside >= least_whole))
            yield from zip((row + lo).tolist(), item.tolist(), near[row, item].tolist())

    def check(batches):
        for batch in batches:
            rows = []
            halves, texts = _halves(batch.column(1), terms)
            for row, i, near in candidates(halves):
                item, words, reply = pieces[i]
                around = halves[row - 1 : row + 3][texts[row - 1 : row + 3] == texts[row]].ravel().tolist()
                share = common_words(words, around) / len(words)
                answered = bool(reply) and common_words(reply, around) >= ANSWER * len(reply)
                if share >= VERBATIM or near and share >= REWORDED and answered:
                    rows.append((batch.column(0)[int(texts[row])].as_py(), item, share, answered))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = pa.int64(), pa.int64(), pa.float64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "item", "share", "answer_found"])

    return numbered.mapInArrow(check, shape)


def without_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents that hold no benchmark item, with their own columns."""
    found = leaks(documents, benchmark, id_column).select(id_column).distinct()
    return documents.join(found, id_column, "left_anti").select(*documents.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items each document holds."""
    return leaks(read_parquet_table(spark, root, "documents"), read_parquet_table(spark, root, "benchmark"))
