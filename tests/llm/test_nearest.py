"""Neighbours found in runs of blocks equal those of all products, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from shoplake.llm import nearest


@pytest.mark.parametrize("run", [1, 3, 100])
def test_runs_of_blocks_equal_all_products(spark, monkeypatch, run):
    monkeypatch.setattr(nearest, "RUN_BLOCKS", run)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 4)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(150, 6)).round(1)
    vectors[60:100] = vectors[3]  # many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(None, [9.0] * 6, "no id"), (500, [1.0, 2.0], "short"), (501, [2.0, 1.0], "short")]
    df = spark.createDataFrame([*rows, *rows[:50], *[rows[7]] * 30, *odd], "vec_id long, embedding array<double>, score string")
    found: dict = {}
    for r in nearest.nearest(df.where("vec_id % 10 = 0"), df, k=9).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], round(r["score"], 9)))
    expected = {500: [(1, 501, 4.0)]}
    for q in range(0, 150, 10):
        score = (vectors[q] * vectors).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(150), -score.round(12))) if i != q][:9]
        expected[q] = [(k + 1, i, round(score[i], 9)) for k, i in enumerate(order)]
    assert found == expected
