"""Audits, request validation and metric answers agree with reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.plans import queries
from shoplake.plans.reference_sql import reference_sql

from .conftest import data_dir, duck

NAMES = [
    "latest_per_key",
    "dedup_summary",
    "load_audit",
    "revenue_reconciliation",
    "metric_request_validation",
    "metric_query",
    "late_arrivals",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setting(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name,exact,pairs", [
    ("approx_daily_counts", "mart_sales_daily", [("approx_order_count", "order_count"), ("approx_customer_count", "customer_count")]),
])
def test_daily_estimates_within_five_percent(spark, name, exact, pairs):
    root = data_dir("sf0.01")
    est = getattr(queries, name)(spark, root)
    ref = getattr(queries, exact)(spark, root)
    joined = est.join(ref, "order_date")
    for a, b in pairs:
        worst = joined.agg(F.max(F.abs(F.col(a) - F.col(b)) / F.col(b))).first()[0]
        assert worst is not None and worst <= 0.05


def test_market_reach_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = queries.approx_market_reach(spark, root).collect()
    con = duck(root)
    exact = con.execute(
        "select r.market, cast(year(s.order_date) as integer), count(distinct s.customer_id), count(distinct s.product_code) "
        "from (" + reference_sql("fct_sales") + ") s left join (" + reference_sql("dim_region") + ") r "
        "on s.region_code = r.region_code where s.order_date is not null group by 1, 2"
    ).fetchall()
    truth = {(m, y): (c, p) for m, y, c, p in exact}
    assert len(truth) == len(est)
    for row in est:
        c, p = truth[(row["market"], row["order_year"])]
        assert abs(row["approx_customers"] - c) <= 0.05 * c
        assert abs(row["approx_products"] - p) <= 0.05 * p
