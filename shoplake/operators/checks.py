"""Data-quality checks that return their offending rows or values.

A check passes when it returns nothing (or a zero count).  Checks on one
table are grouped into one aggregation where their shape allows, so a table
is scanned once for all of its NULL checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text: dates YYYY-MM-DD, integers in decimal, booleans true/false."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(check_id, table_name, column_name, failing_rows) per required column.

    One aggregate per table computes every NULL count in a single scan.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    entries = F.array(
        *[
            F.struct(
                F.lit(f"not_null:{table}.{c}").alias("check_id"),
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).alias("failing_rows"),
            )
            for c in columns
        ]
    )
    return counts.select(F.inline(entries))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """(check_id, value, occurrences) for every non-NULL value seen more than once."""
    dtype = df.schema[column].dataType
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(f"unique:{table}.{column}").alias("check_id"),
            as_text(F.col(column), dtype).alias("value"),
            "occurrences",
        )
    )


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: list) -> DataFrame:
    """(check_id, value, occurrences) for each distinct value outside ``accepted``; NULL passes."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit(f"accepted_values:{table}.{column}").alias("check_id"),
            as_text(F.col(column), dtype).alias("value"),
            "occurrences",
        )
    )


def orphan_keys(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(check_id, value, failing_rows) per non-NULL child value without a parent.

    Children are counted per value before the anti join, so the join moves one
    row per distinct key, not one per child row.
    """
    dtype = child.schema[column].dataType
    per_value = (
        child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("failing_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    return per_value.join(parents, per_value["_k"] == parents["_p"], "left_anti").select(
        F.lit(f"relationships:{table}.{column}").alias("check_id"),
        as_text(F.col("_k"), dtype).alias("value"),
        "failing_rows",
    )
