"""Quality checks agree with their reference SQL and find seeded faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.plans import queries
from shoplake.plans.quality import invalid_sales, quality_report
from shoplake.plans.reference_sql import reference_sql
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.schemas import ECOM_CUSTOMER, ECOM_PRODUCT, ECOM_REGION, ECOM_SALES

from .conftest import assert_same_rows, data_dir, duck

NAMES = [
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_sales_values",
    "quality_report",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setting(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_reference(spark, setting, name):
    root, con = setting
    assert_same_rows(getattr(queries, name)(spark, root), con, reference_sql(name))


def _sales(spark, rows):
    full = [r + (None,) * (len(ECOM_SALES.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, ECOM_SALES)


def test_sales_values_latest_copy_only(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        # (row_id, order_id, order_date, customer_id, segment, region, product, qty, sales, discount, profit, load, uid)
        (1, "O1", d, "C1", "Consumer", "R1", "P1", 0, Decimal("5.00"), Decimal("0.10"), Decimal("1.00"), "2", "a"),
        (2, "O2", d, "C1", "Consumer", "R1", "P1", 1, Decimal("-1.00"), Decimal("0.10"), Decimal("1.00"), "2", "a"),
        (3, "O3", d, "C1", "Consumer", "R1", "P1", 1, Decimal("5.00"), Decimal("1.01"), Decimal("1.00"), "2", "a"),
        (4, "O4", d, "C1", "Consumer", "R1", "P1", 1, Decimal("5.00"), None, Decimal("1.00"), "2", "a"),
        # superseded bad copy of row 5
        (5, "O5", d, "C1", "Consumer", "R1", "P1", -3, Decimal("5.00"), Decimal("0.10"), Decimal("1.00"), "1", "z"),
        (5, "O5", d, "C1", "Consumer", "R1", "P1", 2, Decimal("5.00"), Decimal("0.10"), Decimal("1.00"), "2", "a"),
    ]
    wh = Warehouse(spark, tables={"ecom_sales": _sales(spark, rows)})
    got = sorted(r["row_id"] for r in invalid_sales(wh.silver_sales).collect())
    assert got == [1, 2, 3]


def test_report_flags_orphans_and_duplicate_keys(spark):
    d = dt.date(2024, 1, 1)
    sales = _sales(
        spark,
        [
            (1, "O1", d, "C1", "Consumer", "R1", "P1", 1, Decimal("5.00"), Decimal("0.10"), Decimal("1.00"), "1", "a"),
            (2, "O2", d, "C9", "Consumer", "R9", "P9", 1, Decimal("5.00"), Decimal("0.10"), Decimal("1.00"), "1", "b"),
        ],
    )
    customers = spark.createDataFrame(
        [("C1",) + (None,) * 10 + ("1", "a"), (" C1",) + (None,) * 10 + ("1", "b")], ECOM_CUSTOMER
    )
    products = spark.createDataFrame([("P1", "Name", "Cat", "Sub", "1", "a")], ECOM_PRODUCT)
    regions = spark.createDataFrame([("R1", "City", None, "Country", 1.0, 2.0, "Reg", "Mkt", "1", "a")], ECOM_REGION)
    wh = Warehouse(
        spark,
        tables={"ecom_sales": sales, "ecom_customer": customers, "ecom_product": products, "ecom_region": regions},
    )
    report = {r["check_id"]: (r["failures"], r["status"]) for r in quality_report(wh).collect()}
    assert len(report) == 58
    assert report["unique:silver_customer.customer_id"] == (1, "fail")
    assert report["relationships:silver_sales.customer_id"] == (1, "fail")
    assert report["relationships:silver_sales.product_code"] == (1, "warn")
    assert report["relationships:silver_sales.region_code"] == (1, "warn")
    assert report["relationships:fct_sales.product_code"] == (0, "pass")
    assert report["not_null:silver_sales.order_id"] == (0, "pass")
