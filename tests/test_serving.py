"""Names and queries open to engineers and analysts."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from shoplake.plans import queries
from shoplake.plans.reference_sql import reference_sql
from shoplake.plans.serving import APPROVED_TABLES, WITHHELD_TABLES, analyst_session, publish_approved, run_query
from shoplake.plans.silver_views import offer_silver
from shoplake.sources.tables import read_table

from .conftest import assert_same_rows, data_dir, duck

SILVER = ["silver_customer", "silver_product", "silver_region", "silver_sales"]


@pytest.fixture(scope="module")
def analysts(spark, tmp_path_factory):
    """An analyst's session over tiny stand-ins for the approved tables."""
    root = str(tmp_path_factory.mktemp("approved"))
    publish_approved(spark, {name: spark.range(5).toDF("n") for name in APPROVED_TABLES}, root)
    return analyst_session(spark, root)


def test_views_match_reference(spark):
    root = data_dir("odd")
    assert_same_rows(queries.silver_views(spark, root), duck(root), reference_sql("silver_views"))


@pytest.mark.parametrize("name", SILVER)
def test_each_name_gives_the_silver_rows(spark, name):
    root = data_dir("odd")
    offer_silver(spark, root)
    expected = getattr(queries, name)(spark, root)
    found = spark.table(name)
    assert found.dtypes == expected.dtypes
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_names_show_later_loads(spark, tmp_path):
    for table in ("ecom_customer", "ecom_product", "ecom_region", "ecom_sales"):
        read_table(spark, data_dir("sf0.001"), table).limit(20).write.parquet(f"{tmp_path}/{table}.parquet")
    offer_silver(spark, str(tmp_path))
    before = spark.table("silver_product").count()
    added = "select product_code || '-new' as product_code, product, category, subcategory, _load_id, _row_uid from"
    new = spark.sql(f"{added} parquet.`{tmp_path}/ecom_product.parquet`")
    new.write.mode("append").parquet(f"{tmp_path}/ecom_product.parquet")
    assert spark.table("silver_product").count() == 2 * before


def test_withheld_and_silver_names_do_not_resolve_for_analysts(spark, analysts):
    offer_silver(spark, data_dir("odd"))
    for name in [*WITHHELD_TABLES, *SILVER]:
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            run_query(analysts, f"select * from {name}")
    assert run_query(analysts, "select * from fct_sales").count() == 5


def test_parameters_and_row_caps(analysts):
    rows = run_query(analysts, "select n from dim_date where n > :least order by n", {"least": 2}).collect()
    assert [r[0] for r in rows] == [3, 4]
    assert run_query(analysts, "select explode(sequence(1, 500))").count() == 100
    assert run_query(analysts, "select n from dim_date limit 2").count() == 2
    assert run_query(analysts, "select n from dim_date", max_rows=3).count() == 3
    with pytest.raises(ValueError):
        run_query(analysts, "select 1", max_rows=0)
