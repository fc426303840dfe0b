"""Analyses over the fact and marts beyond the fixed dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..functions.classes import band_order, discount_band, sale_quality
from ..operators.dimensional import UNKNOWN
from ..operators.ordering import order_keys, previous_row_growth, rank_within
from .warehouse import Warehouse


def _with_region(wh: Warehouse, *cols: str) -> DataFrame:
    """Fact lines with attributes of their conformed delivery region."""
    return wh.fct_sales.join(wh.dim_region.select("region_code", *cols), "region_code", "left")


def _with_product(wh: Warehouse, *cols: str) -> DataFrame:
    """Fact lines with attributes of their conformed product."""
    return wh.fct_sales.join(wh.dim_product.select("product_code", *cols), "product_code", "left")


def segment_performance(wh: Warehouse) -> DataFrame:
    """Lifetime sales metrics per customer segment (NULL is its own group)."""
    return wh.fct_sales.groupBy("segment").agg(
        m.line_count().alias("sales_line_count"),
        m.distinct_count("order_id").alias("order_count"),
        m.distinct_count("customer_id").alias("customer_count"),
        m.units_sum().alias("units_sold"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("profit_margin"),
        m.weighted_discount().alias("weighted_average_discount"),
    )


def country_performance(wh: Warehouse) -> DataFrame:
    """Every market and country pair ranked by revenue, with its revenue share.

    The ranking window and the total run over one row per pair, a set bounded
    by the number of countries.
    """
    pairs = _with_region(wh, "market", "country").groupBy("market", "country").agg(
        m.distinct_count("order_id").alias("orders"),
        m.distinct_count("customer_id").alias("customers"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("profit_margin"),
    )
    everything = Window.partitionBy()
    ranked = pairs.select(
        "market",
        "country",
        F.row_number().over(Window.orderBy(*order_keys("revenue", ["market", "country"]))).cast("int").alias("rank_no"),
        "orders",
        "customers",
        "revenue",
        "profit",
        "profit_margin",
        m.ratio(F.col("revenue"), F.sum("revenue").over(everything), 4).alias("revenue_share"),
    )
    return ranked


def market_monthly_growth(wh: Warehouse) -> DataFrame:
    """Monthly revenue per market with growth over that market's previous month present."""
    monthly = (
        _with_region(wh, "market")
        .where(F.col("order_date").isNotNull())
        .groupBy("market", cal.month_start(F.col("order_date")).alias("month_start"))
        .agg(m.money_sum("revenue").alias("revenue"), m.distinct_count("order_id").alias("orders"))
    )
    return previous_row_growth(monthly, "month_start", "revenue", "revenue_growth", partition_by=["market"])


def discount_band_by_category(wh: Warehouse) -> DataFrame:
    """Discount-band performance per product category over all sales."""
    return _with_product(wh, "category").groupBy(
        "category", discount_band().alias("discount_band"), band_order().alias("band_order")
    ).agg(
        m.line_count().alias("sales_count"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("profit_margin"),
    )


def sale_quality_by_market(wh: Warehouse) -> DataFrame:
    """Sale-quality classes per delivery market over all sales."""
    return _with_region(wh, "market").groupBy("market", sale_quality().alias("sale_quality")).agg(
        m.line_count().alias("sales_count"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("profit").alias("profit"),
    )


def top_products_per_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k products with the highest lifetime revenue within each category."""
    ranked = rank_within(wh.mart_product_performance, ["category"], "revenue", ["product_code"], k)
    return ranked.select(
        "category", "rank_no", "product_code", "product_name", "units_sold", "revenue", "profit", "profit_margin"
    )


def unprofitable_products(wh: Warehouse) -> DataFrame:
    """Products whose lifetime profit is negative."""
    return wh.mart_product_performance.where(F.col("profit") < 0).select(
        "product_code",
        "product_name",
        "category",
        "sales_line_count",
        "revenue",
        "profit",
        "profit_margin",
        "weighted_average_discount",
    )


def unknown_key_share(wh: Warehouse) -> DataFrame:
    """Per month, lines and revenue whose product or region fell to the unknown member."""
    unknown_product = F.col("product_code") == UNKNOWN
    unknown_region = F.col("region_code") == UNKNOWN
    zero = F.lit(0).cast(m.MONEY)
    monthly = (
        wh.fct_sales.where(F.col("order_date").isNotNull())
        .groupBy(cal.month_start(F.col("order_date")).alias("month_start"))
        .agg(
            m.line_count().alias("sales_line_count"),
            m.money_sum("revenue").alias("revenue"),
            F.count_if(unknown_product).cast("bigint").alias("unknown_product_lines"),
            F.count_if(unknown_region).cast("bigint").alias("unknown_region_lines"),
            F.coalesce(m.money_sum(F.when(unknown_product, F.col("revenue"))), zero).alias("unknown_product_revenue"),
            F.coalesce(m.money_sum(F.when(unknown_region, F.col("revenue"))), zero).alias("unknown_region_revenue"),
            F.coalesce(F.sum(F.when(unknown_product | unknown_region, F.col("revenue"))), zero).alias("_unknown"),
            F.sum("revenue").alias("_all"),
        )
    )
    return monthly.withColumn("unknown_revenue_share", m.ratio("_unknown", "_all", 4)).drop("_unknown", "_all")


def yearly_performance(wh: Warehouse) -> DataFrame:
    """Sales metrics per order year with growth over the previous year present."""
    yearly = (
        wh.fct_sales.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(
            m.line_count().alias("sales_line_count"),
            m.distinct_count("order_id").alias("order_count"),
            m.distinct_count("customer_id").alias("customer_count"),
            m.units_sum().alias("units_sold"),
            m.money_sum("revenue").alias("revenue"),
            m.money_sum("profit").alias("profit"),
            m.margin().alias("profit_margin"),
        )
    )
    return previous_row_growth(yearly, "order_year", "revenue", "year_over_year_revenue_growth")


def category_monthly_performance(wh: Warehouse) -> DataFrame:
    """Revenue, profit and margin per order month and product category."""
    return (
        _with_product(wh, "category")
        .where(F.col("order_date").isNotNull())
        .groupBy(cal.month_start(F.col("order_date")).alias("month_start"), "category")
        .agg(
            m.line_count().alias("sales_line_count"),
            m.distinct_count("order_id").alias("order_count"),
            m.units_sum().alias("units_sold"),
            m.money_sum("revenue").alias("revenue"),
            m.money_sum("profit").alias("profit"),
            m.margin().alias("profit_margin"),
        )
    )


def weekday_performance(wh: Warehouse) -> DataFrame:
    """Sales per day of week through the calendar, with calendar-day counts.

    Lines are first reduced to one row per day, so the calendar join and the
    weekday grouping run over at most one row per calendar day.
    """
    daily = wh.fct_sales.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        m.line_count().alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    days = wh.dim_date.select("date_day", "day_name", "is_weekend")
    joined = days.join(daily, days["date_day"] == daily["order_date"], "left")
    return (
        joined.groupBy(cal.day_of_week_sunday_zero(F.col("date_day")).alias("day_of_week"), "day_name", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("calendar_days"),
            F.count("order_date").alias("days_with_sales"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("sales_line_count"),
            m.money_sum("revenue").alias("revenue"),
            m.money_sum("profit").alias("profit"),
            m.margin().alias("profit_margin"),
            m.ratio(F.sum("revenue"), F.count(F.lit(1)), 2).alias("revenue_per_calendar_day"),
        )
    )


def new_customers_by_month(wh: Warehouse) -> DataFrame:
    """Customers per month of first purchase, with what they bought since."""
    return (
        wh.mart_customer_360.where(F.col("first_order_date").isNotNull())
        .groupBy(cal.month_start(F.col("first_order_date")).alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            m.money_sum("lifetime_revenue").alias("cohort_lifetime_revenue"),
            F.sum("order_count").cast("bigint").alias("cohort_orders"),
        )
    )


def top_customers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime revenue (personal data)."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    top = wh.mart_customer_360.orderBy(*order_keys("lifetime_revenue", ["customer_id"])).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order_keys("lifetime_revenue", ["customer_id"]))).cast("int").alias("rank_no"),
        "customer_id",
        "full_name",
        "order_count",
        "lifetime_revenue",
        "lifetime_profit",
        "lifetime_profit_margin",
    )
