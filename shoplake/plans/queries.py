"""Named queries over a folder of source tables.

Each function takes a Spark session and the folder holding the source tables
(one Parquet dataset per table) and returns the query's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .warehouse import CORE_TABLES, MART_TABLES, SILVER_TABLES, Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).silver_customer


def silver_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).silver_product


def silver_region(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).silver_region


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).silver_sales


def silver_views(spark: SparkSession, root: str) -> DataFrame:
    from .silver_views import silver_views as run

    return run(spark, root)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_product


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_region


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_date


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_sales


def mart_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mart_sales_daily


def mart_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mart_sales_monthly


def mart_customer_360(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mart_customer_360


def mart_product_performance(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mart_product_performance


def mart_region_performance(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).mart_region_performance


# Dashboard, for the opening filter set (whole date range, no filters).

def _dash(spark: SparkSession, root: str):
    from . import dashboard

    wh = _wh(spark, root)
    return dashboard, wh, dashboard.DashboardFilters()


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    from .dashboard import date_bounds as run

    return run(_wh(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    from .dashboard import filter_options as run

    return run(_wh(spark, root))


def filtered_sales(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.filtered_sales(wh, f)


def kpis(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.kpis_of(d.filtered_sales(wh, f))


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.monthly_of(d.filtered_sales(wh, f))


def sale_quality(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.sale_quality_of(d.filtered_sales(wh, f))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.top_products_of(d.filtered_sales(wh, f))


def top_regions(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.top_regions_of(d.filtered_sales(wh, f))


def discount_performance(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.discount_performance_of(d.filtered_sales(wh, f))


def dashboard_page(spark: SparkSession, root: str) -> DataFrame:
    d, wh, f = _dash(spark, root)
    return d.dashboard_page(wh, f)


def published_dashboard(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from .published_dashboard import publish_dashboard_tables, published_panels

    _, wh, f = _dash(spark, root)
    gold_root = work_dir(spark, "dashboard")
    publish_dashboard_tables(wh, gold_root)
    return published_panels(spark, gold_root, f)


# Analyses.

def _analysis(name: str, **kwargs):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from . import analyses

        return getattr(analyses, name)(_wh(spark, root), **kwargs)

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} analysis over the source tables under ``root``."
    return run


segment_performance = _analysis("segment_performance")
country_performance = _analysis("country_performance")
market_monthly_growth = _analysis("market_monthly_growth")
discount_band_by_category = _analysis("discount_band_by_category")
sale_quality_by_market = _analysis("sale_quality_by_market")
top_products_per_category = _analysis("top_products_per_category", k=5)
unprofitable_products = _analysis("unprofitable_products")
unknown_key_share = _analysis("unknown_key_share")
yearly_performance = _analysis("yearly_performance")
category_monthly_performance = _analysis("category_monthly_performance")
weekday_performance = _analysis("weekday_performance")
new_customers_by_month = _analysis("new_customers_by_month")
top_customers = _analysis("top_customers", k=10)


# Data quality.

def _quality(name: str, stored: list[str]):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from . import quality

        return getattr(quality, name)(_wh(spark, root).with_stored(*stored))

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} result over the warehouse built from ``root``."
    return run


check_not_null = _quality("check_not_null", ["silver_sales", "fct_sales"])
check_unique = _quality("check_unique", ["silver_sales", "fct_sales"])
check_accepted_values = _quality("check_accepted_values", [])
check_relationships = _quality("check_relationships", ["silver_sales", "fct_sales"])
check_sales_values = _quality("check_sales_values", [])
quality_report = _quality("quality_report", [*SILVER_TABLES, *CORE_TABLES, *MART_TABLES])


# Dashboard panels for every logged filter set.

def _views(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from . import views

        wh = _wh(spark, root)
        return getattr(views, name)(wh, views.read_views(wh))

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} panel for every logged dashboard filter set under ``root``."
    return run


dashboard_view_kpis = _views("view_kpis")
dashboard_view_monthly = _views("view_monthly")
dashboard_view_sale_quality = _views("view_sale_quality")
dashboard_view_discount_bands = _views("view_discount_bands")
dashboard_view_top_products = _views("view_top_products")
dashboard_view_top_regions = _views("view_top_regions")


def dashboard_view_filter_options(spark: SparkSession, root: str) -> DataFrame:
    from .filter_history import view_filter_options
    from .views import read_views

    wh = _wh(spark, root)
    return view_filter_options(wh, read_views(wh))


def popular_filter_sets(spark: SparkSession, root: str) -> DataFrame:
    from .views import popular_filter_sets as run

    return run(read_table(spark, root, "dashboard_views"))


# Audits and approximate counts.

def _audit(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from . import audit

        return getattr(audit, name)(_wh(spark, root))

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} result over the source tables under ``root``."
    return run


latest_per_key = _audit("latest_per_key")
dedup_summary = _audit("dedup_summary")
load_audit = _audit("load_audit")
revenue_reconciliation = _audit("revenue_reconciliation")
approx_daily_counts = _audit("approx_daily_counts")
approx_market_reach = _audit("approx_market_reach")
late_arrivals = _audit("late_arrivals")


# Changes from load to load, customer segments and baskets.

def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from .history import dimension_history as run

    return run(_wh(spark, root), work_dir(spark, "history"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    from .history import revenue_restatements as run

    return run(_wh(spark, root))


def customer_recency_frequency(spark: SparkSession, root: str) -> DataFrame:
    from .customers import customer_recency_frequency as run

    return run(_wh(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    from .customers import products_bought_together as run

    return run(_wh(spark, root))


# Business questions by metric and dimension names.

def metric_request_validation(spark: SparkSession, root: str) -> DataFrame:
    from .metric_requests import metric_request_validation as run

    return run(read_table(spark, root, "metric_requests"))


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    from .metric_requests import metric_query as run

    return run(_wh(spark, root), read_table(spark, root, "metric_requests"))


# Loading, the checked build and analyst serving.  These write tables under
# a new folder inside the session's shared checkpoint folder.

def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from ..sources.bronze import bronze_load as load
    from ..sources.tables import read_sources

    return load(spark, read_sources(spark, root), work_dir(spark, "bronze"))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from ..sources.bronze import bronze_load as load
    from ..sources.bronze import read_bronze
    from ..sources.tables import read_sources
    from .build import build_warehouse

    bronze_root = work_dir(spark, "bronze")
    load(spark, read_sources(spark, root), bronze_root)
    report, _ = build_warehouse(spark, read_bronze(spark, bronze_root), work_dir(spark, "gold"))
    return report


def _approved(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    from ..session import work_dir
    from .serving import APPROVED_TABLES, publish_approved

    wh = _wh(spark, root).with_stored("silver_sales", "fct_sales")
    approved_root = work_dir(spark, "approved")
    counts = publish_approved(spark, {n: wh.table(n) for n in APPROVED_TABLES}, approved_root)
    return counts, approved_root


def approved_tables_publish(spark: SparkSession, root: str) -> DataFrame:
    counts, _ = _approved(spark, root)
    return counts


# An analyst question over the approved tables: revenue by year and market.
ANALYST_EXAMPLE_SQL = """
SELECT d.year, r.market, SUM(f.revenue) AS revenue, COUNT(DISTINCT f.order_id) AS orders
FROM fct_sales f
JOIN dim_date d ON f.order_date = d.date_day
JOIN dim_region r ON f.region_code = r.region_code
GROUP BY d.year, r.market
ORDER BY revenue DESC, d.year, r.market
"""


def adhoc_query(spark: SparkSession, root: str) -> DataFrame:
    from .serving import analyst_session, run_query

    _, approved_root = _approved(spark, root)
    return run_query(analyst_session(spark, approved_root), ANALYST_EXAMPLE_SQL)


# Incremental and streaming maintenance.

def sales_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from ..streaming.incremental import upsert_loads

    return upsert_loads(spark, read_table(spark, root, "ecom_sales"), work_dir(spark, "sales-upsert"))


def _stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The sales table under ``root`` read as a stream, be it one file or a folder of parts."""
    from ..sources.tables import table_path
    from ..streaming.sales_stream import sales_stream

    return sales_stream(spark, table_path(root, "ecom_sales"))


def sales_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from ..streaming.sales_stream import run_silver_stream

    base = work_dir(spark, "sales-stream")
    return run_silver_stream(spark, _stream_source(spark, root), f"{base}/tables", f"{base}/checkpoint")


def sales_stream_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    from ..session import work_dir
    from ..streaming.sales_stream import run_daily_metrics_stream

    wh = _wh(spark, root)
    base = work_dir(spark, "daily-stream")
    return run_daily_metrics_stream(
        spark,
        _stream_source(spark, root),
        wh.silver_product,
        wh.silver_region,
        f"{base}/tables",
        f"{base}/checkpoint",
    )
