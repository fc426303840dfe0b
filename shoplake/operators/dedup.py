"""Keep the latest loaded copy of every record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_ORDER = ("_load_id", "_row_uid")


def latest_per_key(df: DataFrame, keys: list[str] | str, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """One row per raw key: the copy with the greatest load id, then row id.

    Keys are compared raw (untrimmed); NULL keys form one group.  The plan is
    a rank-1 window, which Spark executes with a partial group limit on the
    map side, so every key sends at most one row per input partition through
    the shuffle, however many copies a hot key holds.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def copies_per_key(df: DataFrame, key: Column | str, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Per raw key: the winning copy's load and row id, copies and distinct loads."""
    k = F.col(key) if isinstance(key, str) else key
    winner = F.max(F.struct(*[F.col(c) for c in order]))
    return (
        df.groupBy(k.alias("raw_key"))
        .agg(
            winner.alias("_winner"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.col(order[0])).alias("distinct_loads"),
        )
        .select(
            "raw_key",
            F.col(f"_winner.{order[0]}").alias("load_id"),
            F.col(f"_winner.{order[1]}").alias("row_uid"),
            "copies",
            "distinct_loads",
        )
    )
