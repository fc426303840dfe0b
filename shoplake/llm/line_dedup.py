"""Removal of repeated and nearly repeated lines across documents.

Two lines within ``t`` edits share at least one of ``t + 1`` segments, at a
place that differs by few characters.  Every line is cut into segments and
probes the places where a segment of a line of similar length could match.
Lines that meet are compared by a banded bit-parallel edit distance.  Where
very many lines share a segment, they are told apart by what is left of them
without it, which must again be within ``t`` edits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import components, read_parquet_table, stored

MAX_EDITS = 2
#: Shorter lines count as repeated only if equal, as a few edits make quite another
#: line of them.  At this length each segment still has four characters.
MIN_CHARS = 12
#: Up to so many lines with a common segment are compared pair by pair.
PAIRED = 1024
REMEMBERED = 300_000


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn ``a`` into ``b``.

    Only the 2 * limit + 1 diagonals around the main one are kept, as the bits
    of small integers (Hyyrö's form of Myers' algorithm).
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit or a == b:
        return a == b
    start = 0
    while start < len(b) and a[start] == b[start]:
        start += 1
    end = 0
    while end < len(b) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + limit
    width = (1 << 2 * limit + 1) - 1
    plus, minus = width >> limit << limit, 0
    distance = min(limit, len(a))
    most = limit + max(0, len(b) - max(0, len(a) - limit))
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & width
        diagonal = ((same & plus) + plus ^ plus | same | minus) & width
        up = (minus | ~(diagonal | plus)) & width
        down = diagonal & plus
        row = len(a) - 1 - j + limit
        if row >= 2 * limit:
            distance += not diagonal >> 2 * limit & 1
        else:
            distance += (up >> row & 1) - (down >> row & 1)
        if distance > most:
            return False
        plus = (down | ~(diagonal >> 1 | up)) & width
        minus = diagonal >> 1 & up
    return distance <= limit


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and size of each of ``parts`` nearly equal segments of a string."""
    ends = [length * i // parts for i in range(parts + 1)]
    return [(lo, hi - lo) for lo, hi in zip(ends, ends[1:])]


@lru_cache(maxsize=20_000)
def probes(length: int, limit: int) -> list[tuple[int, int, int, bool]]:
    """Where a string of ``length`` may hold a segment of one as long or up to ``limit`` shorter.

    Each place has a number for the other length and segment, start, size, and
    whether it is also a segment of the string itself.
    """
    found = []
    for other in range(max(limit + 1, length - limit), length + 1):
        gap = length - other
        for i, (at, size) in enumerate(segments(other, limit + 1)):
            lo = max(0, at - i, at + gap - (limit - i))
            hi = min(length - size, at + i, at + gap + (limit - i))
            found += [(other << 8 | i, start, size, not gap and start == at) for start in range(lo, hi + 1)]
    return found


def letter_counts(text: str) -> int:
    """How often letters of each of 16 kinds occur, four bits for each kind.

    One edit changes the counts by two at most, so lines far apart in them need
    no further comparison.
    """
    kinds = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) & 15
    counts = np.bincount(kinds, minlength=16).astype(np.uint64) & np.uint64(15)
    return int((counts << np.arange(0, 64, 4, dtype=np.uint64)).sum())


def counts_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the differences between two arrays of letter counts."""
    total = np.zeros(len(a), np.int64)
    for shift in range(0, 64, 4):
        gap = (a >> shift) - (b >> shift) & 15
        total += np.minimum(gap, 16 - gap)
    return total


def segment_keys(rows: DataFrame, limit: int) -> DataFrame:
    """``key``, ``id``, ``start``, ``size``, ``own`` and ``letters`` of every probe of ``rest`` within ``family``."""
    names = ["key", "id", "start", "size", "own", "letters"]
    digest, mask = xxhash.xxh64_intdigest, (1 << 64) - 1

    def run(batches):
        seen: set = set()
        for batch in batches:
            keys, ids, starts, sizes, owns, letters = [], [], [], [], [], []
            for family, line, rest in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, line) in seen:
                    continue
                if not family:  # the same line read again gives the same keys
                    seen.add((family, line))
                # What is left of a line may be so short that all are within the limit of each other.
                places = probes(len(rest), limit) if len(rest) > limit else [(0, 0, 0, True)]
                keys += [digest(rest[at : at + size], (family + number) & mask) for number, at, size, _ in places]
                ids += [line] * len(places)
                letters += [letter_counts(rest)] * len(places)
                starts += [p[1] for p in places]
                sizes += [p[2] for p in places]
                owns += [p[3] for p in places]
            if len(seen) > REMEMBERED:
                seen.clear()
            columns = pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64())
            small = pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(owns, pa.bool_())
            small += (pa.array(np.array(letters, np.uint64).view(np.int64)),)
            yield pa.RecordBatch.from_arrays([*columns, *small], names=names)

    return rows.select("family", "id", "rest").mapInArrow(run, "key long, id long, start int, size int, own boolean, letters long")


def meetings(keys: DataFrame, limit: int) -> DataFrame:
    """Pairs ``a``, ``b`` of lines with a common key; rows of crowded keys come back unpaired, with ``b`` null.

    Rows arrive sorted by key, so a task holds at most PAIRED rows of a key at
    a time, however many there are.
    """

    def run(batches):
        left, crowded = None, None
        for batch in batches:
            table = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if left is not None:
                table = [np.concatenate(x) for x in zip(left, table)]
            again = np.all([np.append(False, c[1:] == c[:-1]) for c in table[:3]], axis=0)
            table = [c[~again] for c in table]
            key, line, start, size, own, letters = table
            new = np.append(True, key[1:] != key[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(key)))
            group = np.cumsum(new) - 1
            crowd = (count > PAIRED) | (key[first] == crowded if crowded is not None else False)
            crowded = key[-1] if crowd[-1] else None
            at = np.flatnonzero(crowd[group] & (size > 0))
            yield _found(line[at], None, key[at], start[at], size[at])
            # Without any text left to compare, a chain links them all.
            at = np.flatnonzero(crowd[group][1:] & ~new[1:] & (size[1:] == 0))
            yield _found(line[at], line[at + 1])
            keep_from = len(key) - (size[-1] == 0) if crowd[-1] else first[-1]
            left = [c[keep_from:] for c in table]
            yield from _pairs(line, own, letters, limit, first, np.where(crowd | (first >= keep_from), 0, count))
        if left is not None and len(left[0]):
            yield from _pairs(left[1], left[4], left[5], limit, np.array([0]), np.array([len(left[0])]))

    sorted_keys = keys.repartition("key").sortWithinPartitions("key", "id", "start")
    return sorted_keys.mapInArrow(run, "a long, b long, key long, start int, size int")


def _found(a, b, key=None, start=None, size=None) -> pa.RecordBatch:
    kinds = (a, pa.int64()), (b, pa.int64()), (key, pa.int64()), (start, pa.int32()), (size, pa.int32())
    columns = [pa.nulls(len(a), kind) if x is None else pa.array(x, kind) for x, kind in kinds]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "key", "start", "size"])


def _pairs(line: np.ndarray, own: np.ndarray, letters: np.ndarray, limit: int, first: np.ndarray, count: np.ndarray):
    """Pairs with like letters within groups of at most PAIRED rows, of which one row is a segment of its line."""
    for n in np.unique(count[count > 1]):
        rows = first[count == n]
        i, j = np.triu_indices(n, 1)
        for lo in range(0, len(rows), 1 + 200_000 // len(i)):
            a = (rows[lo : lo + 1 + 200_000 // len(i), None] + i).ravel()
            b = (rows[lo : lo + 1 + 200_000 // len(i), None] + j).ravel()
            useful = (own[a] | own[b]) & (line[a] != line[b])
            a, b = a[useful], b[useful]
            like = counts_apart(letters[a], letters[b]) <= 2 * limit
            a, b = line[a[like]], line[b[like]]
            yield _found(np.minimum(a, b), np.maximum(a, b))


def similar_lines(lines: DataFrame, limit: int = MAX_EDITS) -> DataFrame:
    """Links ``a``, ``b`` between ids of different lines within ``limit`` edits.

    ``lines`` has ``id`` and ``line``; ids may repeat with the same line.
    """
    rows = lines.select(F.lit(0).cast("long").alias("family"), "id", F.col("line").alias("rest"))
    met = []
    while True:
        found = stored(meetings(segment_keys(rows, limit), limit), "meetings")
        met.append(found.where("b is not null").select("a", "b"))
        crowded = found.where("b is null").select("key", F.col("a").alias("id"), "start", "size").distinct()
        if crowded.isEmpty():
            break
        # Lines of a crowded key differ in what is left without the common segment.
        left = F.concat(F.expr("substring(rest, 1, start)"), F.expr("substring(rest, start + size + 1)"))
        if len(met) > 1:
            joined = crowded.join(rows.select("id", "rest", F.col("family")), "id")
        else:
            joined = crowded.join(_text_of(lines, crowded.select("id").distinct()).withColumnRenamed("line", "rest"), "id")
        rows = stored(joined.select(F.col("key").alias("family"), "id", left.alias("rest")).distinct(), "crowded")
    pairs = met[0]
    for more in met[1:]:
        pairs = pairs.union(more)
    pairs = stored(pairs.distinct(), "pairs")
    texts = stored(_text_of(lines, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "texts")
    a, b = (texts.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([within_edits(x, y, limit) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    return pairs.join(a, "a").join(b, "b").where(close("line_a", "line_b")).select("a", "b")


def _text_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lines.join(ids, "id", "left_semi").groupBy("id").agg(F.min("line").alias("line"))


def repeated_lines(df: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = MAX_EDITS) -> DataFrame:
    """Per document with lines to drop: their positions from 0 and the documents that hold them first.

    Lines are equal or linked by steps of at most ``limit`` edits.  Of linked
    lines the one in the smallest document id stays, and of several there the
    first.  Lines of under MIN_CHARS characters are only linked to equal ones,
    and empty lines always stay.  Rows with a null id or text have no lines
    here; rows with the same id count as one document.  Lines are told apart by
    a 64-bit hash.
    """
    split = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("position", "line")
    )
    split = split.where("line <> ''").withColumn("id", F.xxhash64("line"))
    long = split.where(F.length("line") >= MIN_CHARS)
    linked = stored(components(similar_lines(long.select("id", "line"), limit)), "families")
    places = split.select("doc", "position", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
    places = stored(places.select("doc", "position", F.coalesce("component", "id").alias("family")), "places")
    first = places.groupBy("family").agg(F.min("doc").alias("first_doc"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The line that stays is the first one of its family within the first document.
    again = places.join(first.drop("n"), "family")
    start = again.where("doc = first_doc").groupBy("family").agg(F.min("position").alias("first_position"))
    again = again.join(start, "family").where("doc <> first_doc or position <> first_position")
    return again.groupBy("doc").agg(
        F.sort_array(F.collect_set("position")).alias("dropped"), F.sort_array(F.collect_set("first_doc")).alias("first_docs")
    ).withColumnRenamed("doc", id_column)


def without_repeated_lines(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, with repeated lines taken out of the texts."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for whole, gone in zip(texts.to_pylist(), dropped.to_pylist()):
            gone = set(gone or ())
            out.append("\n".join(x for i, x in enumerate(whole.split("\n")) if i not in gone) if gone else whole)
        return pa.array(out, pa.string())

    drops = repeated_lines(df, id_column, text).select(F.col(id_column).alias("doc of drops"), F.col("dropped").alias("dropped lines"))
    joined = df.join(drops, F.col(id_column) == F.col("doc of drops"), "left")
    return joined.withColumn(text, rest(F.col(text), F.col("dropped lines"))).select(*df.columns)


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of lines, the repeated ones to drop, and the documents that hold them first."""
    documents = read_parquet_table(spark, root, "documents")
    drops = repeated_lines(documents)
    lines = documents.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    return lines.join(drops, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), "dropped", "first_docs"
    )
