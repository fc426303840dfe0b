"""A build publishes all gold tables together or none."""

from __future__ import annotations

import datetime as dt

from shoplake.plans import build
from shoplake.plans.warehouse import CORE_TABLES, MART_TABLES
from shoplake.sources.publish import TableStore

from .test_edge_cases import _customer, _sale, _wh


def test_stopped_build_leaves_published_tables_and_can_run_again(spark, tmp_path, monkeypatch):
    def bronze(sales):
        wh = _wh(
            spark,
            sales=sales,
            customers=[_customer("C1")],
            products=[("P1", "Lamp", "Home", "Light", "1", "a")],
            regions=[("R1", "City", None, "Land", None, None, "Part", "Market", "1", "a")],
        )
        return {name: wh.table(name) for name in ("ecom_sales", "ecom_customer", "ecom_product", "ecom_region")}

    def days():
        return sorted(r["order_date"].day for r in build.read_gold(store, "fct_sales").collect())

    store = TableStore(spark, str(tmp_path))
    first = [_sale(1, dt.date(2024, 1, 5))]
    report, published = build.build_warehouse(spark, bronze(first), str(tmp_path))
    assert published and {r["layer"] for r in report.collect()} == {"silver", "core", "marts"}
    before = store.published()
    assert set(before) == {*CORE_TABLES, *MART_TABLES} and days() == [5]

    # A line without its id is an error of the silver layer.
    broken = [*first, _sale(None, dt.date(2024, 1, 6))]
    report, published = build.build_warehouse(spark, bronze(broken), str(tmp_path))
    assert not published and {r["layer"] for r in report.collect()} == {"silver"}
    assert store.published() == before and days() == [5]

    run_checks = build._run_checks
    monkeypatch.setattr(build, "_run_checks", lambda wh, layer, rows: run_checks(wh, layer, rows) and layer != "marts")
    later = [*first, _sale(2, dt.date(2024, 1, 7))]
    assert build.build_warehouse(spark, bronze(later), str(tmp_path))[1] is False
    assert store.published() == before and days() == [5]
    monkeypatch.setattr(build, "_run_checks", run_checks)
    assert build.build_warehouse(spark, bronze(later), str(tmp_path))[1] is True
    assert days() == [5, 7]
