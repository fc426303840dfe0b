"""The daily sales mart kept by adding new lines and withdrawing superseded ones.

Sums by day can be subtracted from.  Distinct counts cannot, so a second table
counts the lines behind every order and customer of a day; a value counts for the
day while that number is above zero.  A change reads the buckets of the values
it touches, not whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..plans.core import fct_sales
from .store import BucketStore, Layout, silver_columns

VALUES = {"order_count": "order_id", "customer_count": "customer_id"}
# Summed amounts; how many lines have one tells an empty sum from zero.
AMOUNTS = {
    "units_sold": "cast(quantity as bigint)",
    "revenue": "revenue",
    "estimated_cost": "estimated_cost",
    "profit": "profit",
    "discounted": "discount * revenue",
}
COUNTS = ["sales_line_count", *VALUES, "unprofitable_line_count", *(f"{name}_lines" for name in AMOUNTS)]
SUM_TYPES = {"units_sold": "bigint", "discounted": "decimal(38,4)"}

DAILY_TABLES = {
    "daily_sums": Layout(
        ", ".join(
            ["order_date date", *(f"{c} bigint" for c in COUNTS), *(f"{c} {SUM_TYPES.get(c, m.MONEY)}" for c in AMOUNTS)]
        ),
        ("order_date",),
    ),
    "daily_values": Layout("order_date date, measure string, value string, lines bigint", ("order_date", "measure", "value")),
}


def replaced_lines(store: BucketStore, incoming: DataFrame, silver_product: DataFrame, silver_region: DataFrame) -> DataFrame:
    """Fact lines that ``incoming`` cleaned copies bring (``sign`` 1) and those that they supersede (-1)."""
    stored = store.read("silver_sales", store.touched("silver_sales", incoming))
    old = stored.select("row_id", F.struct(*stored.columns).alias("old"))
    newer = F.col("old").isNull() | (F.struct("load_id", "row_uid") > F.struct("old.load_id", "old.row_uid"))
    pairs = incoming.select("row_id", F.struct(*incoming.columns).alias("new"), "load_id", "row_uid")
    pairs = pairs.join(old, "row_id", "left").where(newer)

    def signed(lines: DataFrame, sign: int) -> DataFrame:
        return fct_sales(silver_columns(lines), silver_product, silver_region).withColumn("sign", F.lit(sign))

    return signed(pairs.select("new.*"), 1).union(signed(pairs.where("old is not null").select("old.*"), -1))


def _value_changes(store: BucketStore, changes: DataFrame) -> tuple[DataFrame, set[int]]:
    """Per touched bucket's value: its lines before and after ``changes``."""
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("measure"), F.col(c).alias("value")) for k, c in VALUES.items())))
    found = changes.select("order_date", "sign", kinds.alias("x")).where("x.value is not null").select("order_date", "x.*", "sign")
    sums = found.groupBy("order_date", "measure", "value").agg(F.sum("sign").alias("more")).where("more <> 0")
    touched = store.touched("daily_values", sums)
    stored = store.read("daily_values", touched).withColumn("more", F.lit(0).cast("bigint"))
    both = stored.unionByName(sums.withColumn("lines", F.lit(0).cast("bigint")))
    return both.groupBy("order_date", "measure", "value").agg(F.sum("lines").alias("before"), F.sum(F.col("lines") + F.col("more")).alias("lines")), touched


def daily_parts(store: BucketStore, changes: DataFrame) -> dict:
    """Write the buckets of the daily tables that ``changes`` touch; returns what to commit."""
    values, touched = _value_changes(store, changes)
    written = store.write("daily_values", values.where("lines > 0").drop("before"), touched)
    appeared = (F.col("lines") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")
    distinct = values.where(appeared != 0).groupBy("order_date").agg(
        *(F.sum(F.when(F.col("measure") == name, appeared).otherwise(0)).alias(name) for name in VALUES)
    )
    sign = F.col("sign")
    added = changes.groupBy("order_date").agg(
        F.sum(sign).alias("sales_line_count"),
        F.sum(F.when(F.col("profit") < 0, sign).otherwise(0)).alias("unprofitable_line_count"),
        *(F.sum(F.when(F.expr(amount).isNotNull(), sign).otherwise(0)).alias(f"{name}_lines") for name, amount in AMOUNTS.items()),
        *(F.sum(F.coalesce(F.expr(amount), F.lit(0)) * sign).cast(SUM_TYPES.get(name, m.MONEY)).alias(name) for name, amount in AMOUNTS.items()),
    )
    days = store.touched("daily_sums", added)
    stored = store.read("daily_sums", days)
    both = stored.unionByName(added, allowMissingColumns=True).unionByName(distinct, allowMissingColumns=True)
    sums = both.groupBy("order_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(stored.schema[c].dataType).alias(c) for c in stored.columns[1:]))
    return {"daily_values": written, "daily_sums": store.write("daily_sums", sums.where("sales_line_count > 0"), days)}


def daily_mart(store: BucketStore) -> DataFrame:
    """The mart's columns from the stored sums."""
    d = F.col("order_date")
    total = {name: F.when(F.col(f"{name}_lines") > 0, F.col(name)) for name in AMOUNTS}
    return store.read("daily_sums").select(
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        cal.day_of_week_sunday_zero(d).alias("day_of_week"),
        "sales_line_count",
        *VALUES,
        *(total[name].alias(name) for name in ("units_sold", "revenue", "estimated_cost", "profit")),
        m.ratio(total["profit"], total["revenue"], 4).alias("profit_margin"),
        m.ratio(total["discounted"], total["revenue"], 4).alias("weighted_average_discount"),
        "unprofitable_line_count",
    )
