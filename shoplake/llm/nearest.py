"""Exact nearest neighbours by largest inner product, as a block matrix join.

Vectors are packed into blocks and rounded to 8-bit integers.  The integer
product of a block of queries and a block of candidates gives every inner
product up to a known error.  Only pairs whose upper bound reaches the k-th
largest lower bound are computed again in double precision.  A task takes one
block of queries through a run of candidate blocks and carries the best of each
query along, so what it returns does not grow with the length of the run.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_parquet_table, stored

NEIGHBOURS = 20
QUERY_ROWS = 1024
BLOCK_ROWS = 2048
RUN_BLOCKS = 128
PAIRS_AT_ONCE = 100_000


def usable(column: str):
    """Vectors that take part: not null, not all zero, and every component finite."""
    vector = F.col(column).cast("array<double>")
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack(df: DataFrame, id_column: str, vector: str, block_rows: int, label: str) -> tuple[DataFrame, int]:
    """Blocks of about ``block_rows`` vectors of equal length (``ids`` and ``v`` side by side), and their number.

    Rows equal in id and vector fall into one block and count once.
    """
    rows = df.where(usable(vector) & F.col(f"`{id_column}`").isNotNull())
    rows = rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    blocks = max(1, -(-rows.count() // block_rows))
    part = F.pmod(F.xxhash64("id", "v"), F.lit(blocks))
    packed = rows.groupBy(part.alias("block"), F.size("v").alias("width")).agg(F.collect_set(F.struct("id", "v")).alias("rows"))
    return stored(packed.select("block", "width", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("v")), label), blocks


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k pairs of highest score for each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order][kept], score[order][kept]


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, lengths of the rounded vectors and lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    small = np.rint(vectors / scale).astype(np.int8)
    back = small * scale
    return small, scale[:, 0], np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def best_in_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best candidates of each query in one pair of blocks: query, candidate and inner product."""
    q8, q_scale, q_length, q_error = rounded(queries)
    c8, c_scale, c_length, c_error = rounded(vectors)
    found = []
    step = max(1, PAIRS_AT_ONCE * 20 // len(ids))
    for lo in range(0, len(queries), step):
        at = slice(lo, lo + step)
        # Products of 8-bit integers are exact in single precision up to 1,000 components, in double beyond.
        kind = np.float32 if queries.shape[1] <= 1000 else np.float64
        about = (q8[at].astype(kind) @ c8.T.astype(kind)).astype(np.float64) * q_scale[at, None] * c_scale
        slack = q_error[at, None] * (c_length + c_error) + q_length[at, None] * c_error
        slack += 1e-9 * (q_length + q_error)[at, None] * (c_length + c_error)
        own = query_ids[at, None] == ids
        low = np.where(own, -np.inf, about - slack)
        floor = np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(low), -np.inf)
        q, c = np.nonzero((about + slack >= floor[:, None]) & ~own)
        score = np.concatenate(
            [np.empty(0)]
            + [(queries[lo + q[i : i + PAIRS_AT_ONCE]] * vectors[c[i : i + PAIRS_AT_ONCE]]).sum(axis=1) for i in range(0, len(q), PAIRS_AT_ONCE)]
        )
        q, other, score = best(q, ids[c], score, k)
        found.append((query_ids[lo + q], other, score))
    return found


def nearest(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query its ``k`` candidates of largest inner product: ``query_id``, ``rank``, the id and ``score``.

    A candidate with the query's own id is left out, ties go to the smaller
    id, and a query with fewer candidates gets all of them.  Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do rows
    without an id; vectors of another length than the query's are no
    candidates.  Repeated rows count once, and empty tables have no neighbours.
    """
    left, query_blocks = pack(queries, id_column, vector, QUERY_ROWS, "queries")
    right, blocks = pack(candidates, id_column, vector, BLOCK_ROWS, "candidates")
    runs = -(-blocks // RUN_BLOCKS)
    content = ["width", "ids", "v"]
    left = left.select("block", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), F.lit(False).alias("candidate"), *content)
    every = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block")
    right = right.select(every, F.floor(F.col("block") / RUN_BLOCKS).cast("int").alias("run"), F.lit(True).alias("candidate"), *content)
    # The queries of a run come first, then its candidates one block after the other.
    place = ["block", "run"]
    dealt = left.unionByName(right).repartition(*place).sortWithinPartitions(*place, "candidate")

    def compare(batches):
        now, asked = None, {}

        def finished():
            for _, _, parts in asked.values():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts], names=["query_id", "id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                block, run, candidate, width, ids, v = (column[i] for column in batch.columns)
                if now != (block, run):
                    yield from finished()
                    now, asked = (block, run), {}
                width, ids = width.as_py(), ids.values.to_numpy()
                v = v.values.to_numpy().reshape(-1, width)
                if not candidate.as_py():
                    asked[width] = ids, v, (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
                elif width in asked:
                    query_ids, vectors, parts = asked[width]
                    parts = [parts, *best_in_block(query_ids, vectors, ids, v, k)]
                    asked[width] = query_ids, vectors, best(*map(np.concatenate, zip(*parts)), k)
        yield from finished()

    found = dealt.mapInArrow(compare, "query_id long, id long, score double")

    def merge(key, rows: pd.DataFrame) -> pd.DataFrame:
        first = heapq.nsmallest(k, zip(-rows["score"], rows["id"]))
        return pd.DataFrame(
            {"query_id": key[0], "rank": range(1, len(first) + 1), id_column: [i for _, i in first], "score": [-s for s, _ in first]}
        )

    return found.groupBy("query_id").applyInPandas(merge, f"query_id long, rank int, `{id_column}` long, score double")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    rows = read_parquet_table(spark, root, "embeddings")
    return nearest(rows.where("vec_id % 20 = 0"), rows)
