"""Gold marts: stored aggregates of the sales fact with a declared grain.

Every mart groups the fact by its own key before touching a dimension, so the
wide attribute columns never enter the aggregation shuffle; the dimension is
joined to the (much smaller) aggregate afterwards.  A dimension key present k
times therefore yields k rows, one per dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..operators.ordering import previous_row_growth


def _core_measures(extra_distinct: dict[str, str] | None = None) -> list:
    aggs = [
        m.line_count().alias("sales_line_count"),
        m.distinct_count("order_id").alias("order_count"),
        m.distinct_count("customer_id").alias("customer_count"),
    ]
    for name, col in (extra_distinct or {}).items():
        aggs.append(m.distinct_count(col).alias(name))
    aggs += [
        m.units_sum("quantity").alias("units_sold"),
        m.money_sum("revenue").alias("revenue"),
        m.money_sum("estimated_cost").alias("estimated_cost"),
        m.money_sum("profit").alias("profit"),
        m.margin().alias("profit_margin"),
        m.weighted_discount().alias("weighted_average_discount"),
    ]
    return aggs


def mart_sales_daily(fct: DataFrame) -> DataFrame:
    """Metrics per order day with at least one line (a NULL date is one row)."""
    daily = fct.groupBy("order_date").agg(
        *_core_measures(), F.count_if(F.col("profit") < 0).cast("bigint").alias("unprofitable_line_count")
    )
    d = F.col("order_date")
    return daily.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        cal.day_of_week_sunday_zero(d).alias("day_of_week"),
        "sales_line_count",
        "order_count",
        "customer_count",
        "units_sold",
        "revenue",
        "estimated_cost",
        "profit",
        "profit_margin",
        "weighted_average_discount",
        "unprofitable_line_count",
    )


def mart_sales_monthly(fct: DataFrame) -> DataFrame:
    """Metrics per month with sales, with growth over the previous month present.

    Reads the fact, not the daily mart, because distinct counts do not add up.
    The growth window runs over one row per month.
    """
    monthly = fct.groupBy(cal.month_start(F.col("order_date")).alias("month_start")).agg(*_core_measures())
    monthly = previous_row_growth(monthly, "month_start", "revenue", "month_over_month_revenue_growth")
    monthly = previous_row_growth(
        monthly, "month_start", "profit", "month_over_month_profit_growth", absolute_base=True
    )
    ms = F.col("month_start")
    return monthly.select(
        ms,
        F.year(ms).cast("int").alias("order_year"),
        F.month(ms).cast("int").alias("order_month"),
        "sales_line_count",
        "order_count",
        "customer_count",
        "units_sold",
        "revenue",
        "estimated_cost",
        "profit",
        "profit_margin",
        "weighted_average_discount",
        "month_over_month_revenue_growth",
        "month_over_month_profit_growth",
    )


def mart_customer_360(fct: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lifetime metrics per customer with lines and a dimension row."""
    per_customer = fct.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        m.line_count().alias("sales_line_count"),
        m.distinct_count("order_id").alias("order_count"),
        m.distinct_count("product_code").alias("distinct_products_purchased"),
        m.distinct_count("region_code").alias("distinct_regions"),
        m.units_sum("quantity").alias("lifetime_units"),
        m.money_sum("revenue").alias("lifetime_revenue"),
        m.money_sum("estimated_cost").alias("lifetime_estimated_cost"),
        m.money_sum("profit").alias("lifetime_profit"),
        m.margin().alias("lifetime_profit_margin"),
        m.average_order_value().alias("average_order_value"),
        m.revenue_per_unit().alias("average_revenue_per_unit"),
    )
    dim = dim_customer.select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "gender",
        "marital_status",
        "email_address",
        "annual_income",
        "education_level",
        "occupation",
        "is_home_owner",
    )
    return dim.join(per_customer, "customer_id", "inner")


def mart_product_performance(fct: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lifetime metrics per sold product, the unknown product included."""
    per_product = fct.groupBy("product_code").agg(
        *_core_measures(),
        m.revenue_per_unit().alias("average_revenue_per_unit"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    joined = dim_product.join(per_product, "product_code", "inner")
    return joined.select(
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "sales_line_count",
        "order_count",
        "customer_count",
        "units_sold",
        "revenue",
        "estimated_cost",
        "profit",
        "profit_margin",
        "average_revenue_per_unit",
        "weighted_average_discount",
        "first_sale_date",
        "last_sale_date",
    )


def mart_region_performance(fct: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Lifetime metrics per delivery region with sales, the unknown region included."""
    per_region = fct.groupBy("region_code").agg(
        *_core_measures({"distinct_products_sold": "product_code"}),
        m.average_order_value().alias("average_order_value"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    joined = dim_region.join(per_region, "region_code", "inner")
    return joined.select(
        "region_code",
        "city",
        "state",
        "country",
        "region",
        "market",
        "country_latitude",
        "country_longitude",
        "sales_line_count",
        "order_count",
        "customer_count",
        "distinct_products_sold",
        "units_sold",
        "revenue",
        "estimated_cost",
        "profit",
        "profit_margin",
        "average_order_value",
        "weighted_average_discount",
        "first_sale_date",
        "last_sale_date",
    )
