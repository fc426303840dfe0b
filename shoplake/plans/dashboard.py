"""Dashboard queries for one filter set.

A filter set is an inclusive order-date range plus optional equality filters
on product category, delivery market and customer segment.  Every panel reads
the same selection: fact lines enriched with product and region attributes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..functions.classes import band_order, discount_band, sale_quality
from ..operators.dimensional import UNKNOWN
from ..operators.ordering import top_k
from ..sources.tables import written_once
from .core import FACT_COLUMNS
from .warehouse import Warehouse

TOP_PRODUCTS = 30
TOP_REGIONS = 25

PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory"]
REGION_ATTRIBUTES = ["city", "country", "region", "market", "country_latitude", "country_longitude"]
ENRICHED_COLUMNS = FACT_COLUMNS + PRODUCT_ATTRIBUTES + REGION_ATTRIBUTES


@dataclass(frozen=True)
class DashboardFilters:
    """Inclusive date range, open at a side without a date; NULL or '' disables another filter.

    Lines without an order date are never selected.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    category: str | None = None
    market: str | None = None
    segment: str | None = None

    def predicate(self) -> Column:
        cond = F.col("order_date").isNotNull()
        if self.start_date:
            cond = cond & (F.col("order_date") >= F.lit(self.start_date))
        if self.end_date:
            cond = cond & (F.col("order_date") <= F.lit(self.end_date))
        for name in ("category", "market", "segment"):
            value = getattr(self, name)
            if value:
                cond = cond & (F.col(name) == F.lit(value))
        return cond


def enriched_sales(wh: Warehouse) -> DataFrame:
    """Fact lines left-joined to product and region attributes."""
    product = wh.dim_product.select("product_code", *PRODUCT_ATTRIBUTES)
    region = wh.dim_region.select("region_code", *[c for c in REGION_ATTRIBUTES])
    return (
        wh.fct_sales.join(product, "product_code", "left")
        .join(region, "region_code", "left")
        .select(*ENRICHED_COLUMNS)
    )


def filtered_sales(wh: Warehouse, filters: DashboardFilters) -> DataFrame:
    """Lines of one filter set; the date filter reaches the fact scan."""
    return enriched_sales(wh).where(filters.predicate())


def date_bounds(wh: Warehouse) -> DataFrame:
    """First and last order date of the fact (one row, NULLs when empty)."""
    return wh.fct_sales.agg(F.min("order_date").alias("minimum_date"), F.max("order_date").alias("maximum_date"))


def filter_options(wh: Warehouse) -> DataFrame:
    """Values of the category, market and segment filters with their sort position."""
    categories = (
        wh.dim_product.where((F.col("product_code") != UNKNOWN) & F.col("category").isNotNull())
        .select(F.lit("category").alias("filter_name"), F.col("category").alias("value"))
        .distinct()
    )
    markets = (
        wh.dim_region.where((F.col("region_code") != UNKNOWN) & F.col("market").isNotNull())
        .select(F.lit("market").alias("filter_name"), F.col("market").alias("value"))
        .distinct()
    )
    segments = (
        wh.fct_sales.where(F.col("segment").isNotNull())
        .select(F.lit("segment").alias("filter_name"), F.col("segment").alias("value"))
        .distinct()
    )
    options = categories.unionByName(markets).unionByName(segments)
    # Binary (code point) order of the value within its filter.
    w = Window.partitionBy("filter_name").orderBy(F.col("value").cast("binary"))
    return options.withColumn("sort_order", F.row_number().over(w).cast("int"))


# Panels over an already filtered selection.

def kpis_of(lines: DataFrame) -> DataFrame:
    return lines.agg(
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("margin"),
        m.distinct_count("order_id").alias("orders"),
        m.distinct_count("customer_id").alias("customers"),
        m.profitable_percentage().alias("profitable_sales_percentage"),
    )


def monthly_of(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(cal.month_start(F.col("order_date")).alias("month"))
        .agg(m.money_sum("revenue").alias("revenue"), m.money_sum("profit").alias("profit"), m.margin().alias("margin"))
        .orderBy("month")
    )


def sale_quality_of(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(sale_quality().alias("sale_quality"))
        .agg(
            m.line_count().alias("sales_count"),
            m.money_sum("revenue").alias("revenue"),
            m.money_sum("profit").alias("profit"),
        )
        .orderBy(F.col("sales_count").desc(), "sale_quality")
    )


def top_products_of(lines: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    keys = ["product_code", "product_name", "category"]
    grouped = lines.groupBy(*keys).agg(
        m.units_sum("quantity").alias("units_sold"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("margin"),
    )
    return top_k(grouped, "revenue", keys, k)


def top_regions_of(lines: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    keys = ["market", "country"]
    grouped = lines.groupBy(*keys).agg(
        m.distinct_count("order_id").alias("orders"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("margin"),
    )
    return top_k(grouped, "revenue", keys, k)


def discount_performance_of(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(discount_band().alias("discount_band"), band_order().alias("band_order"))
        .agg(
            m.line_count().alias("sales_count"),
            m.money_sum("revenue").alias("revenue"),
            m.money_sum("profit").alias("profit"),
            m.margin().alias("margin"),
        )
        .orderBy("band_order")
    )


PANELS = {
    "kpis": kpis_of,
    "monthly_performance": monthly_of,
    "sale_quality": sale_quality_of,
    "top_products": top_products_of,
    "top_regions": top_regions_of,
    "discount_performance": discount_performance_of,
}

# Columns every panel needs from the selection.
PANEL_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_code",
    "quantity",
    "revenue",
    "discount",
    "profit",
    "profit_margin",
    "product_name",
    "category",
    "market",
    "country",
]


def _panel_order(name: str) -> list[Column]:
    """Display order of a panel's rows."""
    orders = {
        "kpis": [F.lit(1)],
        "monthly_performance": [F.col("month").asc()],
        "sale_quality": [F.col("sales_count").desc(), F.col("sale_quality").asc()],
        "top_products": [F.col("revenue").desc_nulls_last(), F.col("product_code"), F.col("product_name"), F.col("category")],
        "top_regions": [F.col("revenue").desc_nulls_last(), F.col("market"), F.col("country")],
        "discount_performance": [F.col("band_order").asc()],
    }
    return orders[name]


def dashboard_page(wh: Warehouse, filters: DashboardFilters) -> DataFrame:
    """All six panels over one stored selection, as (panel, row_no, row_json).

    The selection is narrowed to the columns the panels read and written once,
    so the fact is built and joined once for the six aggregates.  Each panel has at
    most a few hundred rows, so numbering them needs no partitioning.
    """
    selection = written_once(filtered_sales(wh, filters).select(*PANEL_COLUMNS), "dashboard-page")
    out = None
    for name, panel in PANELS.items():
        df = panel(selection)
        order = _panel_order(name)
        part = df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
        )
        out = part if out is None else out.unionByName(part)
    return out
