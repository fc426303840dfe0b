"""Hand-made edge cases of cleaning, keys, calendar, growth, bands and ratios."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.classes import band_order, discount_band, sale_quality
from shoplake.functions.measures import ratio, weighted_discount
from shoplake.plans import dashboard
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.schemas import ECOM_CUSTOMER, ECOM_PRODUCT, ECOM_REGION, ECOM_SALES

D = Decimal


def _customer(cid, first="Ann", last="Lee", marital="M", gender="F", email="A@B.C", owner="Y", load="1", uid="u"):
    return (cid, first, last, None, marital, gender, email, None, None, None, owner, load, uid)


def _sale(row_id, date, qty=1, sales="10.00", discount="0.10", profit="2.00", product="P1", region="R1",
          customer="C1", segment="Consumer", order="O1", load="1", uid="u"):
    def to_d(v):
        return None if v is None else D(v)

    return (row_id, order, date, customer, segment, region, product, qty, to_d(sales), to_d(discount), to_d(profit), load, uid)


def _wh(spark, sales=(), customers=(), products=(), regions=()):
    return Warehouse(
        spark,
        tables={
            "ecom_sales": spark.createDataFrame(list(sales), ECOM_SALES),
            "ecom_customer": spark.createDataFrame(list(customers), ECOM_CUSTOMER),
            "ecom_product": spark.createDataFrame(list(products), ECOM_PRODUCT),
            "ecom_region": spark.createDataFrame(list(regions), ECOM_REGION),
        },
    )


def test_padded_keys_stay_apart_and_null_keys_collapse(spark):
    wh = _wh(spark, customers=[_customer("C1"), _customer(" C1"), _customer(None, uid="a"), _customer(None, uid="b")])
    rows = wh.silver_customer.collect()
    assert sorted(r["customer_id"] or "" for r in rows) == ["", "C1", "C1"]


def test_latest_load_wins_then_row_uid(spark):
    wh = _wh(spark, customers=[_customer("C1", first="Old", load="1"), _customer("C1", first="New", load="2"),
                               _customer("C2", first="A", load="1", uid="a"), _customer("C2", first="B", load="1", uid="b")])
    got = {r["customer_id"]: r["first_name"] for r in wh.silver_customer.collect()}
    assert got == {"C1": "New", "C2": "B"}


def test_trim_set_and_decoding(spark):
    nbsp, tab = "\u00a0", "\t"
    wh = _wh(spark, customers=[
        _customer("C1", first=nbsp, marital=" m", gender="x", owner="n", email=" Mixed@Case.COM "),
        _customer("C2", first=tab + "Ann", marital="X", gender=" F ", owner="?"),
    ])
    got = {r["customer_id"]: r for r in wh.silver_customer.collect()}
    assert got["C1"]["first_name"] is None
    assert got["C1"]["marital_status"] == "Married" and got["C1"]["gender"] is None
    assert got["C1"]["is_home_owner"] is False and got["C1"]["email_address"] == "mixed@case.com"
    assert got["C2"]["first_name"] == tab + "Ann"
    assert got["C2"]["marital_status"] is None and got["C2"]["gender"] == "Female" and got["C2"]["is_home_owner"] is None
    dim = {r["customer_id"]: r for r in wh.dim_customer.collect()}
    assert dim["C1"]["full_name"] is None and dim["UNKNOWN"]["full_name"] == "Unknown"


def test_unknown_members_and_conformance(spark):
    d = dt.date(2024, 1, 1)
    wh = _wh(
        spark,
        sales=[_sale(1, d, product="P9", region=None), _sale(2, d, product=None, region="R1"), _sale(3, d, product="P1")],
        products=[("P1", "Name", "Cat", "Sub", "1", "a"), ("UNKNOWN", "Real", "Cat", "Sub", "1", "b")],
        regions=[("R1", "City", None, "Country", 1.0, 2.0, "Reg", "Mkt", "1", "a")],
    )
    fact = {r["row_id"]: (r["product_code"], r["region_code"]) for r in wh.fct_sales.collect()}
    assert fact == {1: ("UNKNOWN", "UNKNOWN"), 2: ("UNKNOWN", "R1"), 3: ("P1", "R1")}
    assert wh.dim_product.where(F.col("product_code") == "UNKNOWN").count() == 2


def test_calendar_iso_week_and_weekday(spark):
    wh = _wh(spark, sales=[_sale(1, dt.date(2023, 1, 1)), _sale(2, dt.date(2023, 1, 3))])
    day = wh.dim_date.where(F.col("date_day") == dt.date(2023, 1, 1)).first()
    assert (day["year"], day["week_number"], day["day_name"], day["is_weekend"]) == (2023, 52, "Sunday", True)
    assert wh.dim_date.count() == 3
    daily = wh.mart_sales_daily.where(F.col("order_date") == dt.date(2023, 1, 1)).first()
    assert daily["day_of_week"] == 0


def test_growth_uses_previous_month_present(spark):
    wh = _wh(spark, sales=[
        _sale(1, dt.date(2024, 1, 5), sales="100.00", profit="-50.00"),
        _sale(2, dt.date(2024, 3, 5), sales="150.00", profit="25.00"),
    ])
    rows = {r["month_start"].month: r for r in wh.mart_sales_monthly.collect()}
    assert rows[1]["month_over_month_revenue_growth"] is None
    assert rows[3]["month_over_month_revenue_growth"] == 0.5
    assert rows[3]["month_over_month_profit_growth"] == 1.5


def test_bands_and_quality_classes(spark):
    rows = [(D("0"),), (D("0.10"),), (D("0.20"),), (D("0.40"),), (D("0.41"),), (None,), (D("-0.05"),)]
    df = spark.createDataFrame(rows, "discount decimal(4,2)")
    assert [r[0] for r in df.select(band_order()).collect()] == [1, 2, 3, 4, 5, 5, 2]
    assert df.select(discount_band()).first()[0] == "No discount"
    lines = spark.createDataFrame(
        [(D("100"), D("0")), (D("100"), D("16.34")), (D("100"), D("16.35")), (D("100"), D("40")), (D("0"), D("5"))],
        "sales decimal(18,2), profit decimal(18,2)",
    ).withColumn("profit_margin", ratio("profit", "sales", 4))
    got = [r[0] for r in lines.select(sale_quality()).collect()]
    assert got == ["Unprofitable", "Low margin", "Good", "Excellent", "Low margin"]


def test_ratio_rounds_half_away_from_zero_on_doubles(spark):
    df = spark.createDataFrame([(D("2.01"), 2)], "revenue decimal(18,2), quantity int")
    assert df.select(ratio("revenue", "quantity", 2)).first()[0] == 1.0
    assert df.select(ratio("revenue", F.lit(0), 2)).first()[0] is None


def test_weighted_discount_keeps_null_discount_revenue(spark):
    df = spark.createDataFrame([(D("100"), D("0.20")), (D("100"), None)], "revenue decimal(18,2), discount decimal(4,2)")
    assert df.agg(weighted_discount()).first()[0] == 0.1


def test_empty_selection_gives_one_kpi_row(spark):
    wh = _wh(spark, sales=[_sale(1, dt.date(2024, 1, 1))])
    f = dashboard.DashboardFilters(dt.date(2020, 1, 1), dt.date(2020, 12, 31))
    row = dashboard.kpis_of(dashboard.filtered_sales(wh, f)).collect()
    assert len(row) == 1
    assert row[0]["revenue"] is None and row[0]["orders"] == 0 and row[0]["profitable_sales_percentage"] is None


@pytest.mark.parametrize("category,expected", [(None, 2), ("", 2), ("Cat", 1), ("cat", 0)])
def test_optional_filters(spark, category, expected):
    d = dt.date(2024, 1, 1)
    wh = _wh(
        spark,
        sales=[_sale(1, d, product="P1"), _sale(2, d, product="P2")],
        products=[("P1", "N1", "Cat", "S", "1", "a"), ("P2", "N2", "Other", "S", "1", "b")],
    )
    f = dashboard.DashboardFilters(d, d, category=category)
    assert dashboard.filtered_sales(wh, f).count() == expected
