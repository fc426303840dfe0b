"""How records and reported revenue changed from load to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.measures import MONEY
from ..operators.dedup import LOAD_ORDER
from ..sources.publish import TableStore, new_run_id
from ..sources.schemas import SOURCE_KEYS
from .audit import load_day
from .silver import clean_customer_columns, clean_product_columns, clean_region_columns
from .warehouse import Warehouse

CLEANED = {
    "ecom_customer": clean_customer_columns,
    "ecom_product": clean_product_columns,
    "ecom_region": clean_region_columns,
}


def record_versions(copies: DataFrame, table: str) -> DataFrame:
    """Every version of each record: its cleaned values, number, loads it was valid from and to, and what changed.

    A copy opens a version if a cleaned value differs from the copy just
    before it; changed padding and repeated deliveries open none.
    """
    raw = copies.withColumn("raw_key", F.col(SOURCE_KEYS[table]).cast("string"))
    cleaned = CLEANED[table](raw, keep=["raw_key", *LOAD_ORDER]).drop("load_id")
    values = [c for c in cleaned.columns if c not in ("raw_key", *LOAD_ORDER)]
    by_load = Window.partitionBy("raw_key").orderBy(*LOAD_ORDER)
    changes = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_load)), F.lit(c)) for c in sorted(values)]
    first = F.row_number().over(by_load) == 1
    compared = cleaned.withColumn("first", first).withColumn("changed_columns", F.array_compact(F.array(*changes)))
    opened = compared.where(F.col("first") | (F.size("changed_columns") > 0))
    return opened.select(
        "raw_key",
        F.row_number().over(by_load).alias("version_no"),
        F.col("_load_id").alias("valid_from_load_id"),
        F.lead("_load_id").over(by_load).alias("valid_to_load_id"),
        F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed_columns")).alias("changed_columns"),
        *values,
    )


def dimension_history(wh: Warehouse, root: str) -> DataFrame:
    """Publish one history table per dimension under ``root``; returns the versions of all, without their values."""
    store, run_id = TableStore(wh.spark, root), new_run_id()
    for table in CLEANED:
        store.write(record_versions(wh.table(table), table), f"{table}_history", run_id)
    store.publish([f"{table}_history" for table in CLEANED], run_id)
    columns = ["raw_key", "version_no", "valid_from_load_id", "valid_to_load_id", "changed_columns"]
    parts = [store.read(f"{t}_history").select(F.lit(t).alias("table_name"), *columns) for t in CLEANED]
    return reduce(DataFrame.unionByName, parts)


def revenue_restatements(wh: Warehouse) -> DataFrame:
    """Revenue by order month as it was known at the end of each month with loads.

    Each line adds its change to the month in which a new copy arrived: the
    new copy's amount in, the one before it out.  Only these sums by month of
    load and order, which the calendar bounds, are carried forward.
    """
    copies = wh.ecom_sales.withColumn("known_month", cal.month_start(load_day(F.col("_load_id"))))
    latest = copies.groupBy("row_id", "known_month").agg(F.max(F.struct(*LOAD_ORDER, "order_date", "sales")).alias("copy"))
    states = latest.select("row_id", "known_month", cal.month_start(F.col("copy.order_date")).alias("order_month"), F.col("copy.sales").alias("sales"))
    before = F.lag(F.struct("order_month", "sales")).over(Window.partitionBy("row_id").orderBy("known_month"))
    states = states.withColumn("before", before)

    def change(rows: DataFrame, prefix: str, sign: int) -> DataFrame:
        sales = F.col(f"{prefix}sales")
        return rows.select(
            "known_month", F.col(f"{prefix}order_month").alias("order_month"), F.lit(sign).alias("lines"),
            F.when(sales.isNotNull(), sign).otherwise(0).alias("priced"), (F.coalesce(sales, F.lit(0)) * sign).alias("sales"),
        )

    changes = change(states, "", 1).union(change(states.where("before is not null"), "before.", -1))
    sums = [F.sum(c).alias(c) for c in ("lines", "priced", "sales")]
    changes = changes.groupBy("known_month", "order_month").agg(*sums)
    # Order months without news still get a row in every later month with loads.
    months, first = copies.select("known_month").distinct(), changes.groupBy("order_month").agg(F.min("known_month").alias("first"))
    later = months.join(first, F.col("known_month") >= F.col("first")).select(
        "known_month", "order_month", *(F.lit(0).alias(c) for c in ("lines", "priced", "sales"))
    )
    by_load = Window.partitionBy("order_month").orderBy("known_month")
    known = changes.unionByName(later).groupBy("known_month", "order_month").agg(*sums)
    known = known.select("known_month", "order_month", *(F.sum(c).over(by_load).alias(c) for c in ("lines", "priced", "sales")))
    known = known.withColumn("change", F.col("sales") - F.coalesce(F.lag("sales").over(by_load), F.lit(0)))
    return known.where("lines > 0").select(
        "known_month",
        "order_month",
        F.col("lines").cast("bigint").alias("sales_line_count"),
        F.when(F.col("priced") > 0, F.col("sales")).cast(MONEY).alias("revenue"),
        F.col("change").cast(MONEY).alias("revenue_change"),
    )
