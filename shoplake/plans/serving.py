"""Analyst-facing serving: approved gold tables and capped ad-hoc SQL.

Eight gold tables are open to analysts; the customer dimension and the
customer mart are withheld as personal data (the fact still carries the
pseudonymous customer key).  Ad-hoc SQL runs in a separate Spark session
whose catalog holds only views of the approved tables, so a withheld table
does not resolve.  This is not a sandbox: Spark SQL can read files or call
JVM methods, so isolation has to come from storage permissions on the
approved location.  Only trusted analysts should reach ``run_query``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.publish import TableStore, new_run_id

APPROVED_TABLES = [
    "dim_date",
    "dim_product",
    "dim_region",
    "fct_sales",
    "mart_sales_daily",
    "mart_sales_monthly",
    "mart_product_performance",
    "mart_region_performance",
]
WITHHELD_TABLES = ["dim_customer", "mart_customer_360"]
MAX_ROWS = 100


def publish_approved(spark: SparkSession, gold: dict[str, DataFrame], approved_root: str) -> DataFrame:
    """Write the approved tables to their own location; one row per table with its row count."""
    store = TableStore(spark, approved_root)
    run_id = new_run_id()
    for name in APPROVED_TABLES:
        store.write(gold[name], name, run_id)
    store.publish([*APPROVED_TABLES], run_id)
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in APPROVED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analyst_session(spark: SparkSession, approved_root: str) -> SparkSession:
    """A session sharing the cluster whose catalog names only the approved tables."""
    session = spark.newSession()
    store = TableStore(session, approved_root)
    for name in APPROVED_TABLES:
        store.read(name).createOrReplaceTempView(name)
    return session


def cap_rows(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` rows; a smaller limit in the query itself wins."""
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    return df.limit(max_rows)


def run_query(session: SparkSession, sql: str, args: dict | None = None, max_rows: int = MAX_ROWS) -> DataFrame:
    """Run one read query with named parameters and cap its rows."""
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    return cap_rows(session.sql(sql, args=args or {}), max_rows)
