"""Star-schema building blocks: key conformance, unknown members, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

UNKNOWN = "UNKNOWN"


def conform_key(fact: DataFrame, lookup: DataFrame, key: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Replace fact keys without a lookup row by the sentinel member.

    A left join against the lookup's key column: a key present k times in the
    lookup repeats the line k times (plain join semantics); unmatched and NULL
    keys become ``sentinel``.  The join strategy is left to the optimizer and
    the adaptive executor, which broadcasts the lookup only once its measured
    size is below the broadcast threshold and otherwise sort-merges, splitting
    skewed key partitions.
    """
    lk = lookup.select(F.col(key).alias("_conformed")).where(F.col("_conformed").isNotNull())
    joined = fact.join(lk, fact[key] == lk["_conformed"], "left")
    return joined.withColumn(key, F.coalesce(F.col("_conformed"), F.lit(sentinel))).drop("_conformed")


def add_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append exactly one sentinel row; columns not in ``values`` are NULL."""
    spark = dim.sparkSession
    row = spark.range(1).select(
        *[
            (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return dim.unionByName(row)


def date_spine(df: DataFrame, date_col: str, name: str = "date_day") -> DataFrame:
    """Every day from the least to the greatest non-NULL date, both included.

    No rows when there is no date.  The spine is bounded by the calendar span,
    not by the data volume.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")).where(F.col("_lo").isNotNull())
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias(name))


def calendar_columns(spine: DataFrame, day: str = "date_day") -> DataFrame:
    """Calendar attributes of a date spine."""
    d = F.col(day)
    return spine.select(
        d.alias("date_day"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month_number"),
        cal.month_name(d).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_number"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        cal.day_name(d).alias("day_name"),
        cal.is_weekend(d).alias("is_weekend"),
    )
