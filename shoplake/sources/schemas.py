"""Declared schemas of the source tables as the loader lands them.

Every source row is one loaded copy of a record: ``_load_id`` is the load's
fixed-width id (string order is load order) and ``_row_uid`` the loader's id
of the copy.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_COLUMNS = [
    T.StructField("_load_id", T.StringType()),
    T.StructField("_row_uid", T.StringType()),
]

ECOM_SALES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales", T.DecimalType(18, 2)),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("profit", T.DecimalType(18, 2)),
        *LOAD_COLUMNS,
    ]
)

ECOM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("annual_income", T.DecimalType(18, 2)),
        T.StructField("education_level", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("home_owner", T.StringType()),
        *LOAD_COLUMNS,
    ]
)

ECOM_PRODUCT = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        *LOAD_COLUMNS,
    ]
)

ECOM_REGION = T.StructType(
    [
        T.StructField("region_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_latitude", T.DoubleType()),
        T.StructField("country_longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("market", T.StringType()),
        *LOAD_COLUMNS,
    ]
)

DASHBOARD_VIEWS = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

METRIC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("metrics", T.ArrayType(T.StringType())),
        T.StructField("dimensions", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "ecom_sales": ECOM_SALES,
    "ecom_customer": ECOM_CUSTOMER,
    "ecom_product": ECOM_PRODUCT,
    "ecom_region": ECOM_REGION,
}

LOG_SCHEMAS = {
    "dashboard_views": DASHBOARD_VIEWS,
    "metric_requests": METRIC_REQUESTS,
}

# Raw key of each source table, as delivered (untrimmed).
SOURCE_KEYS = {
    "ecom_sales": "row_id",
    "ecom_customer": "customer_id",
    "ecom_product": "product_code",
    "ecom_region": "region_code",
}
