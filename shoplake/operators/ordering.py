"""Growth over the previous row and ranked top-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import growth
from ..sources.tables import written_once


def previous_row_growth(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_by: list[str] | None = None,
    absolute_base: bool = False,
) -> DataFrame:
    """Growth of ``value_col`` over the previous row in ``order_col`` order.

    The previous row is the next earlier one present, not the previous
    calendar period; the first row and a zero base give NULL.  Without a
    partition the window runs in one task, which is only used on inputs of
    one row per period (bounded by the calendar).
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(F.col(order_col).asc_nulls_last())
    prev = F.lag(F.col(value_col)).over(w)
    return df.withColumn(out_col, growth(F.col(value_col), prev, absolute_base))


def order_keys(measure: str, tie_keys: list[str]) -> list[Column]:
    """Measure descending with NULLs last, then ties ascending."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in tie_keys]]


def top_k(df: DataFrame, measure: str, tie_keys: list[str], k: int) -> DataFrame:
    """The first k rows by ``measure`` descending, ties broken by ``tie_keys``.

    Planned as TakeOrderedAndProject: each partition keeps k rows, so no full
    sort happens.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    return df.orderBy(*order_keys(measure, tie_keys)).limit(k)


def rank_within(df: DataFrame, group_by: list[str], measure: str, tie_keys: list[str], k: int | None, rank_col: str = "rank_no") -> DataFrame:
    """Position 1.. per group by ``measure`` descending; keep the first k.

    The rank-k filter lets Spark insert a group limit before the shuffle, so
    each group sends at most k rows per partition.
    """
    if k is not None and k < 1:
        raise ValueError("k must be a positive integer")
    w = Window.partitionBy(*group_by).orderBy(*order_keys(measure, tie_keys))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def count_above(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add how many rows hold a strictly greater value; NULL for a NULL value.

    Rows are dealt by ranges of the value, ranked within each range, and
    shifted by the sizes of the ranges above, so no task ranks all rows.  The
    dealt rows are written first, which fixes each row's range.
    """
    value = F.col(value_col)
    dealt = df.repartitionByRange(value.desc_nulls_last()).withColumn("_range", F.spark_partition_id())
    dealt = written_once(dealt, "ranges")
    # One row per range.
    sizes = dealt.groupBy("_range").agg(F.count(value).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", before.alias("_before"))
    position = F.rank().over(Window.partitionBy("_range").orderBy(value.desc_nulls_last())) - 1 + F.col("_before")
    return dealt.join(offsets, "_range").withColumn(out_col, F.when(value.isNotNull(), position)).drop("_range", "_before")
