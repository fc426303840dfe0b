"""Reproducible shuffle of a table into equally filled shards.

Rows are numbered in the order of their key.  A Feistel network permutes the
numbers; numbers that leave the range are permuted again until they are back
in it (cycle walking).  Shard and slot of a row follow from its permuted
number, so they can be computed for any row without a table of positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_parquet_table, stored

SHARDS = 24
ROUNDS = 6
SEED = 20240229


def permute(numbers: np.ndarray, size: int, seed: int = SEED) -> np.ndarray:
    """A one-to-one shuffle of 0 .. size-1, computed number by number."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mix(right, seed + turn) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of splitmix64)."""
    x = x + np.uint64((key * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number`` from 0, following ``order``; equal rows get neighbouring numbers.

    Rows are range-partitioned and sorted in parallel; only one count for each
    partition is added up.  Equal rows are told apart by where they were read,
    so that a key repeated very often still spreads over many tasks.
    """
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in order] + [F.col("read at")]
    placed = df.withColumn("read at", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("read at")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(starts), part == starts["part"])
        .withColumn("row_number", F.col("start") + within)
        .drop("place", "part", "start")
    )


def assign_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most.  The same rows give the same result
    whatever their partitioning; ``order`` should name the columns that tell
    rows apart.  Nulls sort first and an empty table stays empty.
    """
    numbered = number_rows(df, order)
    size = df.count()

    @F.arrow_udf("long")
    def shuffled(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), size, seed))

    return (
        numbered.withColumn("shuffled", shuffled("row_number"))
        .withColumn("shard", (F.col("shuffled") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("shuffled") / shards).cast("long"))
        .drop("row_number", "shuffled")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size with an 8-byte header, checksum of the text, shard and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_parquet_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
