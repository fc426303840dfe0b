"""Source readers: declared schemas are enforced; JDBC extraction round-trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shoplake.sources.bronze import bronze_load, read_bronze
from shoplake.sources.schemas import ECOM_SALES, SOURCE_SCHEMAS
from shoplake.plans.silver import silver_sales
from shoplake.sources.tables import SchemaMismatch, check_schema, read_jdbc, read_sources, stamp_load

from .conftest import data_dir


def test_mistyped_or_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "row_id string, order_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df.schema, ECOM_SALES, "ecom_sales")


def test_bronze_replaces_in_full_and_keeps_every_row(spark):
    root = data_dir("odd")
    sources = read_sources(spark, root)
    bronze_root = tempfile.mkdtemp(prefix="shoplake-bronze-")
    first = {r["table_name"]: r["row_count"] for r in bronze_load(spark, sources, bronze_root).collect()}
    second = {r["table_name"]: r["row_count"] for r in bronze_load(spark, sources, bronze_root).collect()}
    assert first == second == {name: sources[name].count() for name in SOURCE_SCHEMAS}
    landed = read_bronze(spark, bronze_root)["ecom_sales"]
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, sources["ecom_sales"].collect()), key=repr)


def test_jdbc_extract_in_ranges(spark):
    # an in-process embedded database; no server or port is opened
    url = f"jdbc:derby:memory:shop{os.getpid()};create=true"
    rows = [
        (i, f"O{i}", dt.date(2024, 1, 1 + i % 28), "C1", "Consumer", "R1", "P1", i, Decimal("1.50"), Decimal("0.10"),
         Decimal("0.20"), "1", f"u{i}")
        for i in range(1, 41)
    ]
    source = spark.createDataFrame(rows, ECOM_SALES)
    source.write.format("jdbc").option("url", url).option("dbtable", "ECOM_SALES").option(
        "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    ).mode("overwrite").save()
    got = read_jdbc(
        spark, url, "ECOM_SALES", ECOM_SALES, partition_column="ROW_ID", lower_bound=1, upper_bound=40,
        num_partitions=4, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )
    assert got.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, source.collect()))


def test_extracted_table_gets_load_stamps(spark):
    sources = read_sources(spark, data_dir("odd"))
    bare = sources["ecom_sales"].drop("_load_id", "_row_uid").dropDuplicates(["row_id"])
    first, second = stamp_load(bare, 999_999_999.5), stamp_load(bare, 1_700_000_000.25)
    assert first.first()["_load_id"] == "0999999999.500000" < second.first()["_load_id"]
    assert first.select("_row_uid").exceptAll(second.select("_row_uid")).count() == 0
    bronze_root = tempfile.mkdtemp(prefix="shoplake-bronze-")
    bronze_load(spark, {**sources, "ecom_sales": first.union(second)}, bronze_root)
    kept = silver_sales(read_bronze(spark, bronze_root)["ecom_sales"])
    assert kept.count() == bare.count()
    assert {r["load_id"] for r in kept.select("load_id").distinct().collect()} == {"1700000000.250000"}
