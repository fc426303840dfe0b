"""The warehouse's 58 data-quality checks and their report.

Checks are declared per table; ``layer_report`` runs those of one layer and
returns one row per check with its failure count, severity and status.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import null_counts, orphan_keys, repeated_values, unaccepted_values
from .warehouse import CORE_TABLES, MART_TABLES, SILVER_TABLES, Warehouse

NOT_NULL = {
    "silver_customer": ["customer_id"],
    "silver_product": ["product_code"],
    "silver_region": ["region_code"],
    "silver_sales": ["row_id", "order_id", "order_date", "customer_id"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_code"],
    "dim_region": ["region_code"],
    "dim_date": ["date_day"],
    "fct_sales": ["row_id", "order_id", "order_date"],
    "mart_sales_daily": ["order_date", "order_count", "revenue"],
    "mart_sales_monthly": ["month_start", "revenue", "profit"],
    "mart_customer_360": ["customer_id", "lifetime_revenue", "order_count"],
    "mart_product_performance": ["product_code", "revenue", "units_sold"],
    "mart_region_performance": ["region_code", "revenue", "order_count"],
}

UNIQUE = {
    "silver_customer": "customer_id",
    "silver_product": "product_code",
    "silver_region": "region_code",
    "silver_sales": "row_id",
    "dim_customer": "customer_id",
    "dim_product": "product_code",
    "dim_region": "region_code",
    "dim_date": "date_day",
    "fct_sales": "row_id",
    "mart_sales_daily": "order_date",
    "mart_sales_monthly": "month_start",
    "mart_customer_360": "customer_id",
    "mart_product_performance": "product_code",
    "mart_region_performance": "region_code",
}

ACCEPTED = [
    ("silver_customer", "marital_status", ["Married", "Single"]),
    ("silver_customer", "gender", ["Male", "Female"]),
    ("silver_customer", "is_home_owner", [True, False]),
    ("silver_sales", "segment", ["Consumer", "Corporate", "Self-Employed"]),
]

# (child table, column, parent table, parent column, severity)
RELATIONSHIPS = [
    ("silver_sales", "customer_id", "silver_customer", "customer_id", "error"),
    ("silver_sales", "product_code", "silver_product", "product_code", "warn"),
    ("silver_sales", "region_code", "silver_region", "region_code", "warn"),
    ("fct_sales", "order_date", "dim_date", "date_day", "error"),
    ("fct_sales", "customer_id", "dim_customer", "customer_id", "error"),
    ("fct_sales", "product_code", "dim_product", "product_code", "error"),
    ("fct_sales", "region_code", "dim_region", "region_code", "error"),
    ("mart_customer_360", "customer_id", "dim_customer", "customer_id", "error"),
    ("mart_product_performance", "product_code", "dim_product", "product_code", "error"),
    ("mart_region_performance", "region_code", "dim_region", "region_code", "error"),
]

SALES_VALUES_ID = "sales_values:silver_sales"

LAYERS = {"silver": SILVER_TABLES, "core": CORE_TABLES, "marts": MART_TABLES}


@dataclass(frozen=True)
class CheckScope:
    tables: tuple[str, ...]

    def has(self, table: str) -> bool:
        return table in self.tables


ALL = CheckScope(tuple(SILVER_TABLES + CORE_TABLES + MART_TABLES))


def check_not_null(wh: Warehouse, scope: CheckScope = ALL) -> DataFrame:
    parts = [null_counts(wh.table(t), t, cols) for t, cols in NOT_NULL.items() if scope.has(t)]
    return _union(parts)


def check_unique(wh: Warehouse, scope: CheckScope = ALL) -> DataFrame:
    parts = [repeated_values(wh.table(t), t, c) for t, c in UNIQUE.items() if scope.has(t)]
    return _union(parts)


def check_accepted_values(wh: Warehouse, scope: CheckScope = ALL) -> DataFrame:
    parts = [unaccepted_values(wh.table(t), t, c, vals) for t, c, vals in ACCEPTED if scope.has(t)]
    return _union(parts)


def check_relationships(wh: Warehouse, scope: CheckScope = ALL) -> DataFrame:
    parts = [
        orphan_keys(wh.table(t), t, c, wh.table(p), pc) for t, c, p, pc, _ in RELATIONSHIPS if scope.has(t)
    ]
    return _union(parts)


def invalid_sales(silver_sales: DataFrame) -> DataFrame:
    """Latest sales lines with quantity <= 0, sales < 0 or discount outside [0, 1]."""
    bad = (
        (F.col("quantity") <= 0)
        | (F.col("sales") < 0)
        | (F.col("discount") < 0)
        | (F.col("discount") > 1)
    )
    return silver_sales.where(F.coalesce(bad, F.lit(False))).select("row_id", "quantity", "sales", "discount")


def check_sales_values(wh: Warehouse) -> DataFrame:
    return invalid_sales(wh.silver_sales)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _catalog(scope: CheckScope) -> DataFrame | None:
    """Every check instance in scope: check_id, table_name, kind, severity."""
    rows = []
    for t, cols in NOT_NULL.items():
        rows += [(f"not_null:{t}.{c}", t, "not_null", "error") for c in cols if scope.has(t)]
    rows += [(f"unique:{t}.{c}", t, "unique", "error") for t, c in UNIQUE.items() if scope.has(t)]
    rows += [(f"accepted_values:{t}.{c}", t, "accepted_values", "error") for t, c, _ in ACCEPTED if scope.has(t)]
    rows += [(f"relationships:{t}.{c}", t, "relationships", sev) for t, c, _, _, sev in RELATIONSHIPS if scope.has(t)]
    if scope.has("silver_sales"):
        rows.append((SALES_VALUES_ID, "silver_sales", "sales_values", "error"))
    return rows


def quality_report(wh: Warehouse, scope: CheckScope = ALL) -> DataFrame:
    """One row per check instance with failures, severity and status.

    Failures are rows for not_null, relationships and sales_values checks and
    distinct offending values for unique and accepted_values checks.
    """
    spark = wh.spark
    catalog = spark.createDataFrame(
        _catalog(scope), "check_id string, table_name string, kind string, severity string"
    )
    failures = [
        check_not_null(wh, scope).select("check_id", F.col("failing_rows").alias("failures")),
        check_unique(wh, scope).groupBy("check_id").agg(F.count(F.lit(1)).alias("failures")),
        check_relationships(wh, scope).groupBy("check_id").agg(F.sum("failing_rows").cast("bigint").alias("failures")),
    ]
    if any(scope.has(t) for t, _, _ in ACCEPTED):
        failures.append(
            check_accepted_values(wh, scope).groupBy("check_id").agg(F.count(F.lit(1)).alias("failures"))
        )
    if scope.has("silver_sales"):
        failures.append(
            check_sales_values(wh).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(SALES_VALUES_ID).alias("check_id"), "failures"
            )
        )
    found = _union(failures)
    report = catalog.join(found, "check_id", "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return report.select("check_id", "table_name", "kind", "severity", "failures", status.alias("status"))


def layer_scope(layer: str) -> CheckScope:
    return CheckScope(tuple(LAYERS[layer]))
