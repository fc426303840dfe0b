"""Sums and distinct counts in date ranges, compared with a pass over all rows for each request."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake.operators.range_sums import range_sums

DAY_0 = dt.date(2024, 1, 1)


def test_answers_equal_a_pass_for_each_request(spark):
    rng = random.Random(5)
    days = [None, *(DAY_0 + dt.timedelta(i) for i in range(40))]
    rows = [(rng.choice(days), rng.randrange(3), rng.randrange(4), rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, 1, -7, 20])) for _ in range(400)]
    requests = [(i, rng.randrange(4), rng.choice(days), rng.choice(days), rng.choice([None, -1, 0, 1, 2])) for i in range(300)]

    want = {}
    for number, mask, start, end, kind in requests:
        for at, a, b, who, amount in rows:
            dated = at is not None and (start is None or at >= start) and (end is None or at <= end)
            if (dated or start is None and end is None) and kind in (None, a):
                group = want.setdefault((number, a if mask & 1 else None, b if mask & 2 else None), ([], set()))
                group[0].append(amount)
                group[1].add(who)
    want = {k: (sum(x for x in v if x is not None) if any(x is not None for x in v) else None, len(w - {None})) for k, (v, w) in want.items()}

    found = range_sums(
        spark.createDataFrame(rows, "day date, a int, b int, who string, amount long"),
        spark.createDataFrame(requests, "request_id long, mask int, start_date date, end_date date, kind int"),
        "day", ["a", "b"], {"kind": "a"}, "who", "people", {"amount": F.col("amount")},
    )
    assert {(r["request_id"], r["a"], r["b"]): (r["amount"], r["people"]) for r in found.collect()} == want
