"""The four silver tables by name, worked out from the source tables at every reading.

The views are stored as SQL text, which Spark resolves anew each time a name is
read; a view of a DataFrame would keep the list of files it was made with.
Names hold in the session that offers them, so analysts' sessions do not see them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import GENDER_CODES, HOME_OWNER_CODES, MARITAL_STATUS_CODES, TRIM_CHARACTERS
from ..operators.dedup import LOAD_ORDER
from ..sources.schemas import SOURCE_KEYS
from ..sources.tables import table_path


def _clean(column: str) -> str:
    return f"nullif(btrim({column}, '{TRIM_CHARACTERS}'), '')"


def _decode(column: str, codes: dict) -> str:
    cases = " ".join(f"when '{code}' then {value if isinstance(value, bool) else repr(value)}" for code, value in codes.items())
    return f"case upper({_clean(column)}) {cases} end"


def _cleaned(*columns: str) -> dict[str, str]:
    return {c: _clean(c) for c in columns}


# Columns of each view and their SQL, as in the silver models.
COLUMNS = {
    "ecom_customer": {
        **_cleaned("customer_id", "first_name", "last_name"),
        "birth_date": "birth_date",
        "marital_status": _decode("marital_status", MARITAL_STATUS_CODES),
        "gender": _decode("gender", GENDER_CODES),
        "email_address": f"lower({_clean('email_address')})",
        "annual_income": "annual_income",
        **_cleaned("education_level", "occupation"),
        "is_home_owner": _decode("home_owner", HOME_OWNER_CODES),
    },
    "ecom_product": {
        "product_code": _clean("product_code"),
        "product_name": _clean("product"),
        **_cleaned("category", "subcategory"),
    },
    "ecom_region": {
        **_cleaned("region_code", "city", "state", "country"),
        "country_latitude": "country_latitude",
        "country_longitude": "country_longitude",
        **_cleaned("region", "market"),
    },
    "ecom_sales": {
        "row_id": "row_id",
        "order_id": _clean("order_id"),
        "order_date": "order_date",
        "order_month": "trunc(order_date, 'month')",
        "order_year": "year(order_date)",
        **_cleaned("customer_id", "segment", "region_code", "product_code"),
        **{c: c for c in ("quantity", "sales", "discount", "profit")},
        "estimated_cost": "cast(sales - profit as decimal(18,2))",
        "profit_margin": "round(try_divide(double(profit), double(sales)) * 10000d, 0) / 10000d",
    },
}


def offer_silver(spark: SparkSession, root: str) -> list[str]:
    """Name the silver tables over the sources under ``root`` in this session; returns the names."""
    names = []
    for table, columns in COLUMNS.items():
        path = table_path(root, table).replace("`", "``")
        latest = ", ".join(f"{c} desc" for c in LOAD_ORDER)
        ranked = f"select *, row_number() over (partition by {SOURCE_KEYS[table]} order by {latest}) as copy_rank from parquet.`{path}`"
        listed = ", ".join(f"{sql} as {name}" for name, sql in columns.items())
        names.append(table.replace("ecom_", "silver_"))
        spark.sql(f"create or replace temporary view {names[-1]} as select {listed}, _load_id as load_id from ({ranked}) where copy_rank = 1")
    return names


def silver_views(spark: SparkSession, root: str) -> DataFrame:
    """Offer the silver tables; per name the rows and the latest load read through it."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), F.max("load_id").alias("latest_load_id")).select(F.lit(name).alias("table_name"), "*")
        for name in offer_silver(spark, root)
    ]
    return reduce(DataFrame.union, counts)
