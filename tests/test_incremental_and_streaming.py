"""Incremental merges and streams end equal to the batch models, across stops."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shoplake.plans.marts import mart_sales_daily
from shoplake.plans.core import fct_sales
from shoplake.plans.silver import silver_product, silver_region, silver_sales
from shoplake.sources.publish import read_text, write_text
from shoplake.sources.schemas import ECOM_PRODUCT, ECOM_REGION, ECOM_SALES
from shoplake.plans import queries
from shoplake.streaming import incremental
from shoplake.streaming import sales_stream as streams
from shoplake.streaming.incremental import last_load, reapply_load, sales_store, upsert_loads
from shoplake.streaming.store import BucketStore
from shoplake.streaming.sales_stream import run_daily_metrics_stream, run_silver_stream, sales_stream

from .conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _copies():
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    money = Decimal
    return [
        # row 1: three loads, the last moves it to another day
        (1, "O1", d1, "C1", "Consumer", "R1", "P1", 1, money("10.00"), money("0.10"), money("2.00"), "0000000001.000000", "a"),
        (1, "O1", d1, "C1", "Consumer", "R1", "P1", 2, money("20.00"), money("0.10"), money("4.00"), "0000000002.000000", "b"),
        (1, "O1", d2, "C1", "Consumer", "R1", "P1", 3, money("30.00"), money("0.20"), money("6.00"), "0000000003.000000", "c"),
        # row 2: a re-delivered copy, byte for byte
        (2, " O2", d1, "C2", "Corporate", "R1", "P2", 1, money("5.00"), None, money("-1.00"), "0000000001.000000", "d"),
        (2, " O2", d1, "C2", "Corporate", "R1", "P2", 1, money("5.00"), None, money("-1.00"), "0000000001.000000", "d"),
        # row 3: an older copy arrives after a newer one; NULL date
        (3, "O3", None, "C3", None, " R9", "P9", 0, money("0.00"), money("0.00"), money("0.00"), "0000000002.000000", "e"),
        (3, "O3", d2, "C3", "Consumer", "R1", "P1", 1, money("7.00"), money("0.00"), money("3.00"), "0000000001.000000", "f"),
    ]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplake-test-")


@pytest.mark.parametrize("together", [1, 2, 50])
def test_upsert_stops_after_any_load_and_resumes(spark, scratch, together):
    source = spark.createDataFrame(_copies(), ECOM_SALES)
    loads = sorted({r[-2] for r in _copies()})
    for load in loads:
        found = upsert_loads(spark, source, scratch, loads_together=together, max_loads=1)
        assert last_load(sales_store(spark, scratch)) == load
        assert _rows(found) == _rows(silver_sales(source.where(source["_load_id"] <= load)))
    assert _rows(upsert_loads(spark, source, scratch)) == _rows(silver_sales(source))
    again = reapply_load(spark, source, scratch, "0000000002.000000")
    assert _rows(again) == _rows(silver_sales(source))


def test_each_load_is_a_commit_of_its_own(spark, scratch, monkeypatch):
    source, apply_load = spark.createDataFrame(_copies(), ECOM_SALES), incremental.apply_load
    seen = []

    def watched(store, staged, load):
        apply_load(store, staged, load)
        seen.append((load, _rows(incremental.current_sales(store))))

    monkeypatch.setattr(incremental, "apply_load", watched)
    upsert_loads(spark, source, scratch)
    loads = sorted({r[-2] for r in _copies()})
    assert seen == [(load, _rows(silver_sales(source.where(source["_load_id"] <= load)))) for load in loads]


def test_a_load_rewrites_only_its_buckets(spark, scratch):
    many = [(k, *_copies()[0][1:-2], "0000000001.000000", f"u{k}") for k in range(200)]
    late = (7, *_copies()[0][1:-2], "0000000002.000000", "late")
    upsert_loads(spark, spark.createDataFrame(many, ECOM_SALES), scratch)
    before = sales_store(spark, scratch).state()["tables"]["silver_sales"]
    source = spark.createDataFrame([*many, late], ECOM_SALES)
    assert _rows(upsert_loads(spark, source, scratch)) == _rows(silver_sales(source))
    after = sales_store(spark, scratch).state()["tables"]["silver_sales"]
    assert len(before) > 10 and sum(before[b] != after[b] for b in before) == 1


def test_upsert_matches_silver_on_tables(spark, scratch):
    source = spark.read.parquet(os.path.join(data_dir("odd"), "ecom_sales.parquet"))
    stopped = upsert_loads(spark, source, scratch, max_loads=700)
    assert stopped.count() < source.select("row_id").distinct().count()
    assert _rows(upsert_loads(spark, source, scratch)) == _rows(silver_sales(source))


@pytest.mark.parametrize("parts", [0, 5])
def test_stream_queries_read_files_and_folders(spark, scratch, parts):
    """The registered queries, over tables of one file and of a folder of parts."""
    root = data_dir("sf0.001")
    if parts:
        for name in ("ecom_sales", "ecom_product", "ecom_region"):
            spark.read.parquet(f"{root}/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
        root = scratch
    assert _rows(queries.sales_stream_silver(spark, root)) == _rows(queries.silver_sales(spark, root))
    assert _rows(queries.sales_stream_daily_metrics(spark, root)) == _rows(queries.mart_sales_daily(spark, root))


def _write_batches(spark, folder, rows, sizes):
    start = 0
    for i, size in enumerate(sizes):
        part = spark.createDataFrame(rows[start:start + size], ECOM_SALES)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{i}"))
        start += size


def _stream_files(spark, folder):
    # every batch folder holds one Parquet file; stream them one per trigger
    files = []
    for sub in sorted(os.listdir(folder)):
        files += [os.path.join(folder, sub, f) for f in os.listdir(os.path.join(folder, sub)) if f.endswith(".parquet")]
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"part{i:03d}.parquet"))
    return flat


def test_silver_stream_in_any_batches_with_restart(spark, scratch):
    rows = list(reversed(_copies()))
    _write_batches(spark, os.path.join(scratch, "in"), rows, [2, 3, 2])
    flat = _stream_files(spark, os.path.join(scratch, "in"))
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    run_silver_stream(spark, sales_stream(spark, flat, 1), store, ckpt)
    # a restart over the same input and checkpoint neither loses nor doubles rows
    result = run_silver_stream(spark, sales_stream(spark, flat, 1), store, ckpt)
    assert _rows(result) == _rows(silver_sales(spark.createDataFrame(_copies(), ECOM_SALES)))


def test_daily_stream_retracts_superseded_copies(spark, scratch):
    rows = _copies()
    _write_batches(spark, os.path.join(scratch, "in"), rows, [1, 1, 1, 2, 2])
    flat = _stream_files(spark, os.path.join(scratch, "in"))
    products = spark.createDataFrame([("P1", "N", "C", "S", "1", "x"), ("P2", "N2", "C", "S", "1", "y")], ECOM_PRODUCT)
    regions = spark.createDataFrame([("R1", "c", None, "k", None, None, "r", "m", "1", "z")], ECOM_REGION)
    sp, sr = silver_product(products), silver_region(regions)
    result = run_daily_metrics_stream(
        spark, sales_stream(spark, flat, 1), sp, sr, os.path.join(scratch, "t"), os.path.join(scratch, "c")
    )
    batch = mart_sales_daily(fct_sales(silver_sales(spark.createDataFrame(rows, ECOM_SALES)), sp, sr))
    assert _rows(result) == _rows(batch)


@pytest.mark.parametrize("step", ["merge_into", "daily_parts", "commit"])
def test_daily_stream_survives_a_stop_at_any_step(spark, scratch, monkeypatch, step):
    rows = [_copies()[0], _copies()[2], _copies()[3]]  # the later copy moves the line to another day
    _write_batches(spark, os.path.join(scratch, "in"), rows, [1, 1, 1])
    flat = _stream_files(spark, os.path.join(scratch, "in"))
    # A product listed twice after trimming repeats its lines.
    products = spark.createDataFrame([("P1", "N", "C", "S", "1", "x"), (" P1", "N", "C", "S", "1", "y")], ECOM_PRODUCT)
    regions = spark.createDataFrame([("R1", "c", None, "k", None, None, "r", "m", "1", "z")], ECOM_REGION)
    sp, sr = silver_product(products), silver_region(regions)

    def run():
        source = sales_stream(spark, flat, 1)
        return run_daily_metrics_stream(spark, source, sp, sr, os.path.join(scratch, "t"), os.path.join(scratch, "c"))

    owner = BucketStore if step == "commit" else streams
    real, calls = getattr(owner, step), []

    def stopped(*args, **progress):
        calls.append(step)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **progress)

    monkeypatch.setattr(owner, step, stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(owner, step, real)
    batch = mart_sales_daily(fct_sales(silver_sales(spark.createDataFrame(rows, ECOM_SALES)), sp, sr))
    assert _rows(run()) == _rows(batch)


def test_small_files_are_replaced_in_one_step(spark, scratch):
    path = f"{scratch}/_STATE"
    write_text(spark, path, "one")
    write_text(spark, path, "two")
    assert read_text(spark, path) == "two"
    assert [f for f in os.listdir(scratch) if f.endswith(".tmp")] == []
