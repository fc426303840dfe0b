"""Filter values as they were offered when a view was opened."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.operators.asof import latest_at
from shoplake.plans import queries
from shoplake.plans.filter_history import view_filter_options
from shoplake.plans.reference_sql import reference_sql
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.schemas import DASHBOARD_VIEWS, ECOM_PRODUCT, ECOM_REGION, ECOM_SALES

from .conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference(spark, scale):
    root = data_dir(scale)
    name = "dashboard_view_filter_options"
    assert_same_rows(queries.dashboard_view_filter_options(spark, root), duck(root), reference_sql(name))


def test_latest_event_across_spans_of_time(spark):
    events = {"a": ["1000", "1001", "1500", "3000"], "b": ["2999"]}
    moments = ["0999", "1000", "1200", "1500", "2500", "2999", "3000", "9999"]
    df = spark.createDataFrame([(k, t) for k in events for t in moments] * 2, "k string, at string")
    found = latest_at(df, spark.createDataFrame([(k, t) for k, v in events.items() for t in v], "k string, at string"), ["k"], "at", prefix=1)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        ((k, t, max((e for e in v if e <= t), default=None)) for k, v in events.items() for t in moments), key=repr
    )


def test_value_disappears_and_returns(spark):
    products = [
        ("P1", "Lamp", " Home", None, "200.000000", "a"),
        ("P1", "Lamp", "Garden", None, "300.000000", "b"),
        ("P1", "Lamp", "Home", None, "400.000000", "c"),
        ("P2", "Pen", "Office", None, "200.000000", "d"),
        ("P2", "Pen", "Paper", None, "200.000000", "e"),  # the same load corrects itself
        ("UNKNOWN", "x", "Never", None, "200.000000", "f"),
    ]

    def view(number, second, micro, category):
        return number, dt.datetime.fromtimestamp(second, dt.timezone.utc).replace(microsecond=micro), None, None, category, "All", "Gone"

    views = [view(1, 199, 999_999, "Home"), view(2, 200, 0, "Home"), view(3, 350, 5, "Home"), view(4, 400, 0, "home"), view(5, 350, 5, "")]
    tables = {
        "ecom_product": spark.createDataFrame(products, ECOM_PRODUCT),
        "ecom_region": spark.createDataFrame([], ECOM_REGION),
        "ecom_sales": spark.createDataFrame([], ECOM_SALES),
    }
    found = view_filter_options(Warehouse(spark, tables=tables), spark.createDataFrame(views, DASHBOARD_VIEWS))
    assert sorted(map(tuple, found.collect())) == [
        (1, [], [], [], ["category", "segment"]),
        (2, ["Home", "Paper"], [], [], ["segment"]),
        (3, ["Garden", "Paper"], [], [], ["category", "segment"]),
        (4, ["Home", "Paper"], [], [], ["category", "segment"]),
        (5, ["Garden", "Paper"], [], [], ["segment"]),
    ]
