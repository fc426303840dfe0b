"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints are compared exactly, tile by tile: fingerprints whose four
16-bit quarters have the same numbers of set bits lie in one cell, a tile is a
bounded part of a cell, and two tiles are compared only if their bit counts
differ by no more than the radius, since every differing bit changes one count
by one.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import components, map_texts, read_parquet_table, stored, without

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE_ROWS = 2048
HASH_SEED = 42
QUARTERS = 4
COUNTS = 17


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the shingle hashes; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
        n = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for lo in range(0, n, 65536):
        part = hashes[lo : lo + 65536]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", words_per_shingle: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint_bits`` (long, two's complement).  Null counts as empty."""

    def make():
        return lambda texts: [
            pa.array(np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))
        ]

    return map_texts(df, make, [T.StructField("fingerprint_bits", T.LongType())], text, keep)


def _tiles(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints packed into tiles of about TILE_ROWS within their cell."""
    quarter = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    cell = sum((c * COUNTS**q for q, c in enumerate(quarter)), F.lit(0)).cast("int")
    rows = prints.select("fp", cell.alias("cell"))
    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    return (
        rows.join(sizes, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fp"), "parts").alias("part"))
        .agg(F.sort_array(F.collect_list("fp")).alias("prints"))
    )


def _cell_steps(radius: int) -> list[int]:
    """Differences between cell numbers whose bit counts differ by at most ``radius`` in total, one per direction."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius]
    return sorted({n for s in steps if (n := sum(d * COUNTS**q for q, d in enumerate(s))) >= 0})


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint pairs that join all within the radius in two tiles, without every pair of a group."""
    i, j = [], []
    for lo in range(0, len(left), 512):
        a, b = np.nonzero(np.bitwise_count(left[lo : lo + 512, None] ^ right) <= radius)
        if len(a):
            i.append(left[lo + a])
            j.append(right[b])
    if not i:
        return left[:0], left[:0]
    nodes, at = np.unique(np.concatenate(i + j), return_inverse=True)
    a, b = at[: len(at) // 2], at[len(at) // 2 :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def near_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) within ``radius`` bits."""
    tiles = stored(_tiles(prints), "tiles")
    steps = F.explode(F.array(*map(F.lit, _cell_steps(radius))))
    left = tiles.select("part", F.col("prints").alias("left"), "cell", steps.alias("step")).select(
        "part", "left", (F.col("cell") + F.col("step")).alias("cell"), "step"
    )
    right = tiles.select("cell", F.col("part").alias("other"), F.col("prints").alias("right"))
    pairs = left.join(right, "cell").where("step > 0 or part <= other").select("left", "right")

    def compare(batches):
        for batch in batches:
            found = [
                _links(left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64), radius)
                for left, right in zip(batch.column(0), batch.column(1))
            ]
            if found:
                a, b = (pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    df: DataFrame, id_column: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """Per row: its id, ``fingerprint_bits`` and ``component_id``.

    Rows belong together if a chain of fingerprints, each within ``radius``
    bits of the next, connects them; ``component_id`` is the smallest id of
    the group (null ids are never chosen unless all are null).  Texts without
    words, null included, have fingerprint 0 and are compared like any other.
    """
    rows = stored(add_fingerprints(df, text, words_per_shingle, keep=[id_column]), "fingerprints")
    prints = rows.groupBy(F.col("fingerprint_bits").alias("fp")).agg(F.min(f"`{id_column}`").alias("first_id"))
    prints = stored(prints, "prints")
    linked = components(near_fingerprints(prints.select("fp"), radius))
    root = prints.join(linked, prints["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    root = stored(root, "roots")
    least = root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = root.join(least, "root").select("fp", "component_id")
    return rows.join(named, rows["fingerprint_bits"] == named["fp"]).select(id_column, "fingerprint_bits", "component_id")


def keep_one_per_group(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``df`` without near-duplicates: the smallest id of each group stays, with all its columns."""
    groups = near_duplicate_groups(df, id_column, text)
    gone = groups.where(F.col("component_id") < F.col(id_column)).select(id_column).distinct()
    return df.join(gone, id_column, "left_anti").select(*df.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest document of its near-duplicate group."""
    groups = near_duplicate_groups(read_parquet_table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint_bits"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
