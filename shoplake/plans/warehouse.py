"""The warehouse as lazily built DataFrames over one set of source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table, written_once
from . import core, marts, silver


class Warehouse:
    """Silver, core and mart models built from the four source tables.

    Each attribute is a lazy plan; nothing runs until an action.  ``tables``
    may replace any model by an already materialized DataFrame (for example a
    stored fact), so downstream queries read it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, source_root: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_root = source_root
        self._given = dict(tables or {})

    def _source(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self.source_root is None:
            raise KeyError(f"no source table {name}")
        return read_table(self.spark, self.source_root, name)

    def _model(self, name: str, build) -> DataFrame:
        return self._given[name] if name in self._given else build()

    # sources
    @cached_property
    def ecom_sales(self) -> DataFrame:
        return self._source("ecom_sales")

    @cached_property
    def ecom_customer(self) -> DataFrame:
        return self._source("ecom_customer")

    @cached_property
    def ecom_product(self) -> DataFrame:
        return self._source("ecom_product")

    @cached_property
    def ecom_region(self) -> DataFrame:
        return self._source("ecom_region")

    # silver
    @cached_property
    def silver_customer(self) -> DataFrame:
        return self._model("silver_customer", lambda: silver.silver_customer(self.ecom_customer))

    @cached_property
    def silver_product(self) -> DataFrame:
        return self._model("silver_product", lambda: silver.silver_product(self.ecom_product))

    @cached_property
    def silver_region(self) -> DataFrame:
        return self._model("silver_region", lambda: silver.silver_region(self.ecom_region))

    @cached_property
    def silver_sales(self) -> DataFrame:
        return self._model("silver_sales", lambda: silver.silver_sales(self.ecom_sales))

    # core
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._model("dim_customer", lambda: core.dim_customer(self.silver_customer))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._model("dim_product", lambda: core.dim_product(self.silver_product))

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._model("dim_region", lambda: core.dim_region(self.silver_region))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._model("dim_date", lambda: core.dim_date(self.silver_sales))

    @cached_property
    def fct_sales(self) -> DataFrame:
        return self._model(
            "fct_sales", lambda: core.fct_sales(self.silver_sales, self.silver_product, self.silver_region)
        )

    # marts
    @cached_property
    def mart_sales_daily(self) -> DataFrame:
        return self._model("mart_sales_daily", lambda: marts.mart_sales_daily(self.fct_sales))

    @cached_property
    def mart_sales_monthly(self) -> DataFrame:
        return self._model("mart_sales_monthly", lambda: marts.mart_sales_monthly(self.fct_sales))

    @cached_property
    def mart_customer_360(self) -> DataFrame:
        return self._model(
            "mart_customer_360", lambda: marts.mart_customer_360(self.fct_sales, self.dim_customer)
        )

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return self._model(
            "mart_product_performance", lambda: marts.mart_product_performance(self.fct_sales, self.dim_product)
        )

    @cached_property
    def mart_region_performance(self) -> DataFrame:
        return self._model(
            "mart_region_performance", lambda: marts.mart_region_performance(self.fct_sales, self.dim_region)
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_stored(self, *names: str) -> Warehouse:
        """The same models, with the named ones computed once, in this order, and read from files."""
        warehouse = self
        for name in names:
            tables = {**warehouse._given, name: written_once(warehouse.table(name), name)}
            warehouse = Warehouse(self.spark, self.source_root, tables)
        return warehouse


SILVER_TABLES = ["silver_customer", "silver_product", "silver_region", "silver_sales"]
CORE_TABLES = ["dim_customer", "dim_product", "dim_region", "dim_date", "fct_sales"]
MART_TABLES = [
    "mart_sales_daily",
    "mart_sales_monthly",
    "mart_customer_360",
    "mart_product_performance",
    "mart_region_performance",
]
