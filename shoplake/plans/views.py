"""Dashboard panels for every logged filter set, to prefill the dashboard cache.

Views sharing a filter set share one evaluation: the distinct sets are
evaluated together over day cells (see ``operators.filter_sets``), then the
results are attached to every view of the set.  A view whose range is
reversed or misses a date selects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..functions.classes import band_order, discount_band, sale_quality
from ..operators import filter_sets as fs
from ..operators.ordering import order_keys
from ..sources.tables import read_table, written_once
from .dashboard import TOP_PRODUCTS, TOP_REGIONS, enriched_sales
from .warehouse import Warehouse

MONEY_SUMS = {
    "revenue": F.col("revenue"),
    "profit": F.col("profit"),
}


def _lines(wh: Warehouse) -> DataFrame:
    """Fact lines with the columns the panels read, stored because each panel reads them several times."""
    lines = enriched_sales(wh).select(
        "order_date",
        "order_id",
        "customer_id",
        "product_code",
        "product_name",
        F.col("category"),
        F.col("category").alias("product_category"),
        F.col("market"),
        F.col("market").alias("region_market"),
        "country",
        "segment",
        "quantity",
        "revenue",
        "discount",
        "profit",
        "profit_margin",
    )
    return written_once(lines, "view-lines")


def _money(c: str) -> F.Column:
    return F.col(c).cast(m.MONEY)


def view_kpis(wh: Warehouse, views: DataFrame) -> DataFrame:
    """Headline figures per view; one row per view even when nothing is selected."""
    lines = _lines(wh)
    sets = fs.distinct_sets(views)
    sums = {
        **MONEY_SUMS,
        "lines": F.lit(1),
        "profitable": F.when(F.col("profit") > 0, F.lit(1)).otherwise(F.lit(0)),
    }
    totals = fs.totals_by_set(lines, sets, [], sums, "order_id", "orders")
    customers = fs.distinct_by_set(lines, sets, [], "customer_id", "customers")
    per_set = fs.join_sets(totals, customers, how="left")
    joined = fs.views_with(views, per_set, "left")
    return joined.select(
        "view_id",
        _money("revenue").alias("revenue"),
        _money("profit").alias("profit"),
        m.ratio("profit", "revenue", 4).alias("margin"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        m.ratio(F.col("profitable") * F.lit(100.0), F.col("lines"), 2).alias("profitable_sales_percentage"),
    )


def view_monthly(wh: Warehouse, views: DataFrame) -> DataFrame:
    """Monthly revenue, profit and margin per view."""
    lines = _lines(wh).withColumn("month", cal.month_start(F.col("order_date")))
    per_set = fs.additive_by_set(lines, fs.distinct_sets(views), ["month"], MONEY_SUMS)
    return fs.views_with(views, per_set).select(
        "view_id",
        "month",
        _money("revenue").alias("revenue"),
        _money("profit").alias("profit"),
        m.ratio("profit", "revenue", 4).alias("margin"),
    )


def view_sale_quality(wh: Warehouse, views: DataFrame) -> DataFrame:
    """Sale-quality classes per view."""
    lines = _lines(wh).withColumn("sale_quality", sale_quality())
    per_set = fs.additive_by_set(
        lines, fs.distinct_sets(views), ["sale_quality"], {"sales_count": F.lit(1), **MONEY_SUMS}
    )
    return fs.views_with(views, per_set).select(
        "view_id",
        "sale_quality",
        F.col("sales_count").cast("bigint").alias("sales_count"),
        _money("revenue").alias("revenue"),
        _money("profit").alias("profit"),
    )


def view_discount_bands(wh: Warehouse, views: DataFrame) -> DataFrame:
    """Discount-band performance per view."""
    lines = _lines(wh).withColumns({"discount_band": discount_band(), "band_order": band_order()})
    per_set = fs.additive_by_set(
        lines, fs.distinct_sets(views), ["discount_band", "band_order"], {"sales_count": F.lit(1), **MONEY_SUMS}
    )
    return fs.views_with(views, per_set).select(
        "view_id",
        "discount_band",
        "band_order",
        F.col("sales_count").cast("bigint").alias("sales_count"),
        _money("revenue").alias("revenue"),
        _money("profit").alias("profit"),
        m.ratio("profit", "revenue", 4).alias("margin"),
    )


def _ranked(per_set: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first k rows per set by revenue descending, ties by ``keys``."""
    w = Window.partitionBy(*fs.SET_COLUMNS).orderBy(*order_keys("revenue", keys))
    return per_set.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= k)


def view_top_products(wh: Warehouse, views: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k best-selling products per view."""
    keys = ["product_code", "product_name", "product_category"]
    sums = {**MONEY_SUMS, "units_sold": F.col("quantity")}
    per_set = fs.leading_by_set(_lines(wh), fs.distinct_sets(views), keys, sums, k)
    per_set = per_set.withColumn("revenue", _money("revenue"))
    top = _ranked(per_set, keys, k)
    return fs.views_with(views, top).select(
        "view_id",
        "rank_no",
        "product_code",
        "product_name",
        F.col("product_category").alias("category"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        "revenue",
        _money("profit").alias("profit"),
        m.ratio("profit", "revenue", 4).alias("margin"),
    )


def view_top_regions(wh: Warehouse, views: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """The k highest-revenue market and country pairs per view."""
    keys = ["region_market", "country"]
    per_set = fs.totals_by_set(_lines(wh), fs.distinct_sets(views), keys, MONEY_SUMS, "order_id", "orders")
    per_set = per_set.withColumn("revenue", _money("revenue"))
    top = _ranked(per_set, keys, k)
    return fs.views_with(views, top).select(
        "view_id",
        "rank_no",
        F.col("region_market").alias("market"),
        "country",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        _money("profit").alias("profit"),
        m.ratio("profit", "revenue", 4).alias("margin"),
    )


def popular_filter_sets(views: DataFrame) -> DataFrame:
    """Distinct normalized filter sets with their use count and first/last use."""
    return fs.normalized_sets(views).groupBy(*fs.SET_COLUMNS).agg(
        F.count(F.lit(1)).alias("views"),
        F.min("viewed_at").alias("first_viewed_at"),
        F.max("viewed_at").alias("last_viewed_at"),
    )


def read_views(wh: Warehouse) -> DataFrame:
    return read_table(wh.spark, wh.source_root, "dashboard_views")
