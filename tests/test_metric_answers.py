"""Answers to metric requests and distinct-count estimates, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from shoplake.operators.sketches import estimated_distinct
from shoplake.plans.metric_requests import metric_query
from shoplake.sources.schemas import METRIC_REQUESTS

from .test_edge_cases import _sale, _wh

JAN_31, FEB_1, FEB_3 = dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 3)


def _request(number, metrics, dimensions=(), start=None, end=None, category=None):
    return (number, dt.datetime(2024, 3, 1), list(metrics), list(dimensions), start, end, category, None, None)


def _answers(spark, requests):
    # Order O1 spans two days, two months and two categories; O3 has no date.
    warehouse = _wh(
        spark,
        sales=[
            _sale(1, JAN_31, product="P1", order="O1", sales="10.00"),
            _sale(2, FEB_1, product="P1", order="O1", sales="20.00"),
            _sale(3, FEB_1, product="P2", order="O1", sales="5.00"),
            _sale(4, FEB_3, product="P1", order="O2", sales="40.00"),
            _sale(5, None, product="P2", order="O3", sales="7.00", customer="C2"),
        ],
        products=[("P1", "N1", "Cat", "S", "1", "a"), ("P2", "N2", "Other", "S", "1", "b")],
    )
    found = metric_query(warehouse, spark.createDataFrame(requests, METRIC_REQUESTS)).collect()
    answers = {(r["request_id"], *r["dimension_values"], r["metric"]): r["value"] for r in found}
    assert len(answers) == len(found)
    return answers


def test_orders_across_days_and_categories_count_once(spark):
    requests = [
        _request(1, ["orders", " Revenue ", "revenue"], ["Category"]),
        _request(2, ["orders", "customers"], start=FEB_1),
        _request(3, ["orders"], start=JAN_31, end=JAN_31, category="Cat"),
        _request(4, ["orders"], category="Retired"),
        _request(5, ["orders"], ["month"]),
    ]
    assert _answers(spark, requests) == {
        (1, "Cat", "orders"): 2, (1, "Cat", "revenue"): 70, (1, "Other", "orders"): 2, (1, "Other", "revenue"): 12,
        (2, "orders"): 2, (2, "customers"): 1,
        (3, "orders"): 1,
        (4, "orders"): 0,
        (5, "2024-01-01", "orders"): 1, (5, "2024-02-01", "orders"): 2, (5, None, "orders"): 1,
    }


def test_no_accepted_request_gives_no_answer(spark):
    assert _answers(spark, [_request(1, ["profitability"]), _request(2, [])]) == {}


def test_estimates_of_small_large_and_empty_groups(spark):
    sizes = {1: 1, 2: 100, 3: 100_000}
    numbers = spark.range(sum(sizes.values())).selectExpr(
        "CASE WHEN id < 1 THEN 1 WHEN id < 101 THEN 2 ELSE 3 END AS size", "IF(id = 0, '', string(id)) AS value"
    )
    rows = numbers.union(numbers).union(spark.createDataFrame([(4, None)], "size int, value string"))
    found = {r["size"]: r["n"] for r in estimated_distinct(rows, ["size"], {"n": "value"}).collect()}
    assert found.pop(4) == 0
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in sizes.items())
