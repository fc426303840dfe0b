"""Load audits, deduplication summaries, reconciliation and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as m
from ..operators.dedup import copies_per_key
from ..operators.sketches import estimated_distinct
from ..sources.schemas import SOURCE_KEYS
from .warehouse import Warehouse

SOURCE_ORDER = ["ecom_sales", "ecom_customer", "ecom_product", "ecom_region"]


def _raw_key(df: DataFrame, table: str) -> F.Column:
    """The raw key as text (row_id in decimal), untrimmed."""
    return F.col(SOURCE_KEYS[table]).cast("string")


def latest_per_key(wh: Warehouse) -> DataFrame:
    """Per source table and raw key: the winning copy, copies and distinct loads."""
    parts = []
    for t in SOURCE_ORDER:
        df = wh.table(t)
        per_key = copies_per_key(df, _raw_key(df, t))
        parts.append(per_key.select(F.lit(t).alias("table_name"), "*"))
    return _union(parts)


def dedup_summary(wh: Warehouse) -> DataFrame:
    """Per source table: copies, surviving keys, superseded and re-delivered copies.

    Copies sharing a ``_row_uid`` are identical (the loader guarantees it), so
    distinct whole rows are counted as distinct ``_row_uid`` values, a
    one-column distinct instead of a shuffle of every column.
    """
    parts = []
    for t in SOURCE_ORDER:
        df = wh.table(t)
        key = _raw_key(df, t)
        summary = df.agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(key) + F.max(F.when(key.isNull(), 1).otherwise(0))).cast("bigint").alias("kept_rows"),
            F.count_distinct("_row_uid").alias("_distinct_rows"),
            F.count_distinct("_load_id").alias("distinct_loads"),
        )
        parts.append(
            summary.select(
                F.lit(t).alias("table_name"),
                "copies",
                "kept_rows",
                (F.col("copies") - F.col("kept_rows")).alias("superseded_copies"),
                (F.col("copies") - F.col("_distinct_rows")).alias("redelivered_copies"),
                "distinct_loads",
            )
        )
    return _union(parts)


def load_audit(wh: Warehouse) -> DataFrame:
    """Per source table and load: rows, distinct raw keys and keys first seen in it."""
    parts = []
    for t in SOURCE_ORDER:
        df = wh.table(t).select(_raw_key(wh.table(t), t).alias("_k"), "_load_id")
        per_key_load = df.groupBy("_k", "_load_id").agg(F.count(F.lit(1)).alias("_rows"))
        first = per_key_load.groupBy("_k").agg(F.min("_load_id").alias("_first"))
        new_keys = first.groupBy(F.col("_first").alias("_load_id")).agg(F.count(F.lit(1)).alias("new_keys"))
        per_load = per_key_load.groupBy("_load_id").agg(
            F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("key_count")
        )
        parts.append(
            per_load.join(new_keys, "_load_id", "left").select(
                F.lit(t).alias("table_name"),
                F.col("_load_id").alias("load_id"),
                "row_count",
                "key_count",
                F.coalesce(F.col("new_keys"), F.lit(0)).cast("bigint").alias("new_keys"),
            )
        )
    return _union(parts)


def revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """Revenue and line totals of the fact and of every mart built from it."""
    wh = wh.with_stored("fct_sales")
    fact = wh.fct_sales.agg(m.money_sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("total_lines"))
    parts = [fact.select(F.lit("fct_sales").alias("source_name"), "*")]
    for name, revenue in [
        ("mart_sales_daily", "revenue"),
        ("mart_sales_monthly", "revenue"),
        ("mart_customer_360", "lifetime_revenue"),
        ("mart_product_performance", "revenue"),
        ("mart_region_performance", "revenue"),
    ]:
        totals = wh.table(name).agg(
            m.money_sum(revenue).alias("total_revenue"), F.sum("sales_line_count").cast("bigint").alias("total_lines")
        )
        parts.append(totals.select(F.lit(name).alias("source_name"), "*"))
    sources = _union(parts)
    # Six rows: attach the fact's totals with a window over all of them.
    everything = Window.partitionBy()
    fact_revenue = F.max(F.when(F.col("source_name") == "fct_sales", F.col("total_revenue"))).over(everything)
    fact_lines = F.max(F.when(F.col("source_name") == "fct_sales", F.col("total_lines"))).over(everything)
    matches = F.coalesce(
        F.col("total_revenue").eqNullSafe(fact_revenue) & (F.col("total_lines") == fact_lines), F.lit(False)
    )
    return sources.select("source_name", "total_revenue", "total_lines", matches.alias("matches_fact"))


def approx_daily_counts(wh: Warehouse) -> DataFrame:
    """Per day: exact lines and revenue, estimated distinct orders and customers."""
    lines = wh.fct_sales.where(F.col("order_date").isNotNull())
    return estimated_distinct(
        lines,
        ["order_date"],
        {"approx_order_count": "order_id", "approx_customer_count": "customer_id"},
        extra=[m.line_count().alias("sales_line_count"), m.money_sum("revenue").alias("revenue")],
    )


def approx_market_reach(wh: Warehouse) -> DataFrame:
    """Per market and year: exact lines, estimated distinct customers and products."""
    lines = (
        wh.fct_sales.join(wh.dim_region.select("region_code", "market"), "region_code", "left")
        .where(F.col("order_date").isNotNull())
        .withColumn("order_year", F.year("order_date").cast("int"))
    )
    return estimated_distinct(
        lines,
        ["market", "order_year"],
        {"approx_customers": "customer_id", "approx_products": "product_code"},
        extra=[m.line_count().alias("sales_line_count")],
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_day(load_id: F.Column) -> F.Column:
    """The UTC day of a load id, from its epoch seconds (before the dot), in any session time zone."""
    seconds = F.split(load_id, r"\.").getItem(0).cast("bigint")
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def late_arrivals(wh: Warehouse, late_after_days: int = 7) -> DataFrame:
    """Per order month, lines whose first copy was loaded long after the order date.

    A line's delay is the number of days from its order date (latest copy) to
    the day its first copy was loaded.  Lines without an order date are left
    out.  Columns: month_start, sales_line_count, late_line_count, late_share
    (4 places) and max_delay_days.
    """
    first_load = wh.ecom_sales.groupBy("row_id").agg(F.min("_load_id").alias("_first_load"))
    lines = wh.silver_sales.where(F.col("order_date").isNotNull()).select("row_id", "order_date", "order_month")
    delays = lines.join(first_load, "row_id", "inner").withColumn(
        "_delay", F.datediff(load_day(F.col("_first_load")), F.col("order_date"))
    )
    return delays.groupBy(F.col("order_month").alias("month_start")).agg(
        m.line_count().alias("sales_line_count"),
        F.count_if(F.col("_delay") > late_after_days).cast("bigint").alias("late_line_count"),
        m.ratio(F.count_if(F.col("_delay") > late_after_days), F.count(F.lit(1)), 4).alias("late_share"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )
