"""Record versions, restated revenue, customer segments, baskets and the stored dashboard."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ordering import count_above
from shoplake.plans import dashboard, queries
from shoplake.plans.history import record_versions
from shoplake.plans.published_dashboard import PANEL_KEYS, publish_dashboard_tables, published_panels
from shoplake.plans.reference_sql import reference_sql
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.schemas import ECOM_PRODUCT

from .conftest import assert_same_rows, data_dir, duck
from .test_edge_cases import _sale, _wh


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["customer_recency_frequency", "products_bought_together", "revenue_restatements"])
def test_query_matches_reference(spark, scale, name):
    root = data_dir(scale)
    assert_same_rows(getattr(queries, name)(spark, root), duck(root), reference_sql(name))


def test_count_above_with_ties_and_nulls(spark):
    values = [5, 3, 3, None, 9, 9, 9, 1]
    got = count_above(spark.createDataFrame([(v,) for v in values], "v int").repartition(3), "v", "above").collect()
    present = [v for v in values if v is not None]
    assert sorted(map(tuple, got), key=repr) == sorted(
        ((v, None if v is None else sum(x > v for x in present)) for v in values), key=repr
    )


def test_only_changed_values_open_a_version(spark):
    copies = [
        ("P1", "Lamp", "Home", None, "1", "a"),
        ("P1", " Lamp ", "Home", "", "2", "b"),
        ("P1", "Desk lamp", "Home", "Light", "3", "c"),
        ("P1", "Desk lamp", "Home", "Light", "3", "c"),
        ("P1", "Lamp", "Home", None, "4", "d"),
        ("P2", "Pen", None, None, "2", "e"),
    ]
    rows = record_versions(spark.createDataFrame(copies, ECOM_PRODUCT), "ecom_product").collect()
    got = sorted((r["raw_key"], r["version_no"], r["valid_from_load_id"], r["valid_to_load_id"], r["changed_columns"], r["product_name"]) for r in rows)
    assert got == [
        ("P1", 1, "1", "3", [], "Lamp"),
        ("P1", 2, "3", "4", ["product_name", "subcategory"], "Desk lamp"),
        ("P1", 3, "4", None, ["product_name", "subcategory"], "Lamp"),
        ("P2", 1, "2", None, [], "Pen"),
    ]


def test_each_key_has_one_current_version(spark):
    root = data_dir("odd")
    current = queries.dimension_history(spark, root).where("valid_to_load_id is null").groupBy("table_name").count()
    wh = Warehouse(spark, root)
    assert {r[0]: r[1] for r in current.collect()} == {
        f"ecom_{x}": wh.table(f"silver_{x}").count() for x in ("customer", "product", "region")
    }


def test_corrected_line_moves_between_months(spark):
    january, february = "1704067200.000000", "1706745600.000000"
    wh = _wh(spark, sales=[
        _sale(1, dt.date(2024, 1, 5), sales="10.00", load=january),
        _sale(1, dt.date(2023, 12, 5), sales="12.00", load=february),
        _sale(2, dt.date(2024, 1, 6), sales=None, load=january),
    ])
    from shoplake.plans.history import revenue_restatements

    jan, feb, dec = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2023, 12, 1)
    assert {tuple(r) for r in revenue_restatements(wh).collect()} == {
        (jan, jan, 2, Decimal("10.00"), Decimal("10.00")),
        (feb, jan, 1, None, Decimal("-10.00")),
        (feb, dec, 1, Decimal("12.00"), Decimal("12.00")),
    }


def test_stored_dashboard_needs_no_sources_and_equals_the_panels(spark):
    wh = Warehouse(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="shoplake-dashboard-")
    publish_dashboard_tables(wh, root)
    filters = dashboard.DashboardFilters()
    got = published_panels(spark, root, filters).collect()
    lines = dashboard.filtered_sales(wh, filters)
    for name, panel in dashboard.PANELS.items():
        want = panel(lines).select(F.array(*(F.col(c).cast("string") for c in PANEL_KEYS[name])), "revenue", "profit").collect()
        have = [(r["item"], r["revenue"], r["profit"]) for r in got if r["panel"] == name]
        assert sorted(have, key=repr) == sorted(map(tuple, want), key=repr), name
