"""Distinct counts of filter sets against a count of each set by itself."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import filter_sets as fs


def test_distinct_counts_equal_a_count_of_each_set(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(900))
    choice = lambda values: rng.choice([None, *values])
    rows = [
        (rng.choice([None, day(), day()]), choice("ab"), choice("mn"), choice("s"), choice("xy"), choice("123456789"))
        for _ in range(400)
    ]
    lines = spark.createDataFrame(rows, "order_date date, category string, market string, segment string, country string, who string")
    views = [(*sorted((day(), day())), choice("abz"), choice("mn"), choice("s")) for _ in range(60)]
    sets = fs.distinct_sets(spark.createDataFrame(views, "start_date date, end_date date, category string, market string, segment string"))
    found = fs.distinct_by_set(lines, sets, ["country"], "who", "n").where(F.col("n") > 0)
    expected = {}
    for start, end, *filters in views:
        for date, *values, country, who in rows:
            if date and who and start <= date <= end and all(f is None or f == v for f, v in zip(filters, values)):
                expected.setdefault((start, end, *filters, country), set()).add(who)
    got = {tuple(r[c] for c in (*fs.SET_COLUMNS, "country")): r["n"] for r in found.collect()}
    assert got == {key: len(who) for key, who in expected.items()}


def test_leading_keys_equal_sums_of_each_set(spark, monkeypatch):
    monkeypatch.setattr(fs, "KEYS_IN_GROUP", 12)
    monkeypatch.setattr(fs, "KEYS_AT_ONCE", 5)
    rng = random.Random(4)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(300))
    choice = lambda values: rng.choice([None, *values])
    rows = [(rng.choice([None, day(), day()]), choice("ab"), choice("mn"), choice("s"), choice(range(30)), choice(range(-5, 40))) for _ in range(900)]
    lines = spark.createDataFrame(rows, "order_date date, category string, market string, segment string, item int, n int")
    views = [(*sorted((day(), day())), choice("abz"), choice("mn"), choice("s")) for _ in range(50)]
    sets = fs.distinct_sets(spark.createDataFrame(views, "start_date date, end_date date, category string, market string, segment string"))
    amount = {"amount": F.col("n").cast("decimal(18,2)") / 4, "rows": F.lit(1)}
    order = Window.partitionBy(*fs.SET_COLUMNS).orderBy(F.col("amount").desc_nulls_last(), "item")
    found, expected = (
        {tuple(r) for r in x.withColumn("rank", F.row_number().over(order)).where("rank <= 4").select(*fs.SET_COLUMNS, "item", "amount", "rows", "rank").collect()}
        for x in (fs.leading_by_set(lines, sets, ["item"], amount, 4), fs.additive_by_set(lines, sets, ["item"], amount))
    )
    assert found == expected and len(found) > 100
    groups = fs.leading_by_set(lines, sets, ["item"], amount, 1).groupBy(*fs.SET_COLUMNS).count()
    assert groups.agg(F.avg("count")).first()[0] < 8


def test_totals_equal_sums_of_cells(spark):
    rng = random.Random(6)
    days = [None, *(dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(200))]
    rows = [(rng.choice(days), *(rng.choice([None, *x]) for x in ("ab", "mn", "s", "xy", "12345", range(-5, 40)))) for _ in range(500)]
    lines = spark.createDataFrame(rows, "order_date date, category string, market string, segment string, country string, who string, n int")
    views = [(*sorted(rng.sample(days[1:], 2)), *(rng.choice([None, *x]) for x in ("abz", "mn", "s"))) for _ in range(50)]
    sets = fs.distinct_sets(spark.createDataFrame(views, "start_date date, end_date date, category string, market string, segment string"))
    amount = {"amount": F.col("n").cast("decimal(18,2)") / 4, "rows": F.lit(1)}
    columns = [*fs.SET_COLUMNS, "country", *amount]
    found = fs.totals_by_set(lines, sets, ["country"], amount, "who", "people").select(*columns)
    expected = fs.additive_by_set(lines, sets, ["country"], amount).select(*columns)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()} and found.count() > 50
