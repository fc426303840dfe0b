"""The dashboard's panels over stored gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import MONEY
from ..sources.publish import TableStore, new_run_id
from ..sources.tables import written_once
from .build import read_gold, write_gold
from .dashboard import PANEL_COLUMNS, PANELS, DashboardFilters, filtered_sales
from .warehouse import Warehouse

TABLES = ["dim_product", "dim_region", "fct_sales"]
#: The columns that tell a panel's rows apart.
PANEL_KEYS = {
    "kpis": [],
    "monthly_performance": ["month"],
    "sale_quality": ["sale_quality"],
    "top_products": ["product_code", "product_name", "category"],
    "top_regions": ["market", "country"],
    "discount_performance": ["band_order"],
}


def publish_dashboard_tables(wh: Warehouse, root: str) -> None:
    """Write the tables the dashboard reads and publish them together."""
    store, run_id = TableStore(wh.spark, root), new_run_id()
    for name in TABLES:
        write_gold(store, name, wh.table(name), run_id)
    store.publish(TABLES, run_id)


def published_panels(spark: SparkSession, root: str, filters: DashboardFilters) -> DataFrame:
    """All six panels from the published tables alone: panel, item (its key values as text), revenue, profit, margin."""
    store = TableStore(spark, root)
    wh = Warehouse(spark, tables={name: read_gold(store, name) for name in TABLES})
    selection = written_once(filtered_sales(wh, filters).select(*PANEL_COLUMNS), "dashboard-selection")
    parts = []
    for name, panel in PANELS.items():
        rows = panel(selection)
        margin = F.col("margin") if "margin" in rows.columns else F.lit(None)
        item = F.array(*(F.col(c).cast("string") for c in PANEL_KEYS[name])).cast("array<string>")
        money = (F.col(c).cast(MONEY).alias(c) for c in ("revenue", "profit"))
        parts.append(rows.select(F.lit(name).alias("panel"), item.alias("item"), *money, margin.cast("double").alias("margin")))
    return reduce(DataFrame.unionByName, parts)
