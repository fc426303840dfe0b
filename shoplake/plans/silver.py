"""Silver models: one cleaned row per raw source key, from its latest copy.

Deduplication ranks on the raw (untrimmed) key first and cleans second, so
keys differing only in padding stay apart and all NULL keys form one group.
Silver is not stored; it is a lazy plan read by the core models and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.cleaning import (
    GENDER_CODES,
    HOME_OWNER_CODES,
    MARITAL_STATUS_CODES,
    clean,
    clean_lower,
    decode,
)
from ..functions.measures import ratio
from ..operators.dedup import latest_per_key


def clean_customer_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned customer columns of any copies; ``keep`` passes extra source columns through."""
    return df.select(
        clean("customer_id").alias("customer_id"),
        clean("first_name").alias("first_name"),
        clean("last_name").alias("last_name"),
        F.col("birth_date"),
        decode("marital_status", MARITAL_STATUS_CODES).alias("marital_status"),
        decode("gender", GENDER_CODES).alias("gender"),
        clean_lower("email_address").alias("email_address"),
        F.col("annual_income"),
        clean("education_level").alias("education_level"),
        clean("occupation").alias("occupation"),
        decode("home_owner", HOME_OWNER_CODES).alias("is_home_owner"),
        F.col("_load_id").alias("load_id"),
        *(keep or []),
    )


def silver_customer(bronze: DataFrame) -> DataFrame:
    return clean_customer_columns(latest_per_key(bronze, "customer_id"))


def clean_product_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned product columns of any copies; ``keep`` passes extra source columns through."""
    return df.select(
        clean("product_code").alias("product_code"),
        clean("product").alias("product_name"),
        clean("category").alias("category"),
        clean("subcategory").alias("subcategory"),
        F.col("_load_id").alias("load_id"),
        *(keep or []),
    )


def silver_product(bronze: DataFrame) -> DataFrame:
    return clean_product_columns(latest_per_key(bronze, "product_code"))


def clean_region_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned region columns of any copies; ``keep`` passes extra source columns through."""
    return df.select(
        clean("region_code").alias("region_code"),
        clean("city").alias("city"),
        clean("state").alias("state"),
        clean("country").alias("country"),
        F.col("country_latitude"),
        F.col("country_longitude"),
        clean("region").alias("region"),
        clean("market").alias("market"),
        F.col("_load_id").alias("load_id"),
        *(keep or []),
    )


def silver_region(bronze: DataFrame) -> DataFrame:
    return clean_region_columns(latest_per_key(bronze, "region_code"))


def clean_sales_columns(df: DataFrame, keep: dict[str, str] | None = None) -> DataFrame:
    """Cleaned sales columns of already-selected copies (invalid values kept).

    ``keep`` passes extra source columns through under new names.
    """
    d = F.col("order_date")
    return df.select(
        F.col("row_id"),
        clean("order_id").alias("order_id"),
        d.alias("order_date"),
        cal.month_start(d).alias("order_month"),
        F.year(d).cast("int").alias("order_year"),
        clean("customer_id").alias("customer_id"),
        clean("segment").alias("segment"),
        clean("region_code").alias("region_code"),
        clean("product_code").alias("product_code"),
        F.col("quantity"),
        F.col("sales"),
        F.col("discount"),
        F.col("profit"),
        (F.col("sales") - F.col("profit")).cast("decimal(18,2)").alias("estimated_cost"),
        ratio("profit", "sales", 4).alias("profit_margin"),
        F.col("_load_id").alias("load_id"),
        *[F.col(src).alias(dst) for src, dst in (keep or {}).items()],
    )


def silver_sales(bronze: DataFrame) -> DataFrame:
    return clean_sales_columns(latest_per_key(bronze, "row_id"))
