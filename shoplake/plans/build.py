"""The checked warehouse build: silver, core and marts in order.

After each layer is built its quality checks run; an error-level failure
stops the build before the next layer, warnings do not.  Core and mart
tables are written as a new run next to the published one and the pointers
move only when every layer passed, so a stopped build leaves the published
tables untouched and a rerun rebuilds from bronze with the same result.
Silver is not stored; silver sales is persisted for the duration of the
build because the calendar, the fact and several checks all read it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.publish import TableStore, new_run_id
from .quality import layer_scope, quality_report
from .warehouse import CORE_TABLES, MART_TABLES, Warehouse

REPORT_SCHEMA = "layer string, check_id string, table_name string, kind string, severity string, failures bigint, status string"

# Fact files are partitioned by order month so date filters prune whole folders.
PARTITIONING = {"fct_sales": ["order_month"]}


def write_gold(store: TableStore, name: str, df: DataFrame, run_id: str) -> DataFrame:
    """Write a gold table as run ``run_id``, not yet published, and read it back."""
    parts = PARTITIONING.get(name)
    if parts:
        df = df.withColumn("order_month", F.trunc("order_date", "month"))
    store.write(df, name, run_id, parts)
    stored = store.read_run(name, run_id)
    return stored.drop("order_month") if parts else stored


def read_gold(store: TableStore, name: str) -> DataFrame:
    """A published gold table, without storage-only columns."""
    df = store.read(name)
    return df.drop("order_month") if name in PARTITIONING else df


def build_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], gold_root: str) -> tuple[DataFrame, bool]:
    """Build and check every layer; returns (report of the checks that ran, published)."""
    store = TableStore(spark, gold_root)
    run_id = new_run_id()
    rows: list = []
    wh = Warehouse(spark, tables=dict(bronze))
    silver_sales = wh.silver_sales.persist(StorageLevel.MEMORY_AND_DISK)
    wh = Warehouse(spark, tables={**bronze, "silver_sales": silver_sales})
    try:
        ok = _run_checks(wh, "silver", rows)
        stored: dict[str, DataFrame] = {}
        if ok:
            for name in CORE_TABLES:
                stored[name] = write_gold(store, name, wh.table(name), run_id)
            wh = Warehouse(spark, tables={**bronze, "silver_sales": silver_sales, **stored})
            ok = _run_checks(wh, "core", rows)
        if ok:
            for name in MART_TABLES:
                stored[name] = write_gold(store, name, wh.table(name), run_id)
            wh = Warehouse(spark, tables={**bronze, "silver_sales": silver_sales, **stored})
            ok = _run_checks(wh, "marts", rows)
        if ok:
            store.publish([*CORE_TABLES, *MART_TABLES], run_id)
    finally:
        silver_sales.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA), ok


def _run_checks(wh: Warehouse, layer: str, rows: list) -> bool:
    """Run one layer's checks; the report has one row per check (bounded)."""
    report = quality_report(wh, layer_scope(layer)).collect()
    rows.extend((layer, r["check_id"], r["table_name"], r["kind"], r["severity"], r["failures"], r["status"]) for r in report)
    return not any(r["status"] == "fail" for r in report)
