"""Gold core: conformed dimensions, calendar and the line-grain sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensional import (
    UNKNOWN,
    add_unknown_member,
    calendar_columns,
    conform_key,
    date_spine,
)


def dim_customer(silver_customer: DataFrame) -> DataFrame:
    """Cleaned customers with a full name, plus one unknown member."""
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    dim = silver_customer.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name.alias("full_name"),
        "birth_date",
        "marital_status",
        "gender",
        "email_address",
        "annual_income",
        "education_level",
        "occupation",
        "is_home_owner",
    )
    return add_unknown_member(
        dim, {"customer_id": UNKNOWN, "first_name": "Unknown", "last_name": "Unknown", "full_name": "Unknown"}
    )


def dim_product(silver_product: DataFrame) -> DataFrame:
    """Cleaned products plus one unknown member."""
    dim = silver_product.drop("load_id")
    return add_unknown_member(
        dim,
        {"product_code": UNKNOWN, "product_name": "Unknown product", "category": "Unknown", "subcategory": "Unknown"},
    )


def dim_region(silver_region: DataFrame) -> DataFrame:
    """Cleaned delivery regions plus one unknown member."""
    dim = silver_region.drop("load_id")
    labels = ["city", "state", "country", "region", "market"]
    return add_unknown_member(dim, {"region_code": UNKNOWN, **{c: "Unknown" for c in labels}})


def dim_date(silver_sales: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last order date."""
    return calendar_columns(date_spine(silver_sales, "order_date"))


FACT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_code",
    "region_code",
    "segment",
    "quantity",
    "revenue",
    "discount",
    "profit",
    "estimated_cost",
    "profit_margin",
]


def fct_sales(silver_sales: DataFrame, silver_product: DataFrame, silver_region: DataFrame) -> DataFrame:
    """One row per cleaned sales line with product and region keys conformed.

    Customers are passed through unconformed; revenue is the loaded sales
    amount unchanged.
    """
    lines = silver_sales.select(
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_code",
        "region_code",
        "segment",
        "quantity",
        F.col("sales").alias("revenue"),
        "discount",
        "profit",
        "estimated_cost",
        "profit_margin",
    )
    lines = conform_key(lines, silver_product, "product_code")
    lines = conform_key(lines, silver_region, "region_code")
    return lines.select(*FACT_COLUMNS)
