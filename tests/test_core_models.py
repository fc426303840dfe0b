"""Silver, core and mart models agree with their reference SQL."""

from __future__ import annotations

import pytest

from shoplake.plans.reference_sql import reference_sql
from shoplake.plans.warehouse import CORE_TABLES, MART_TABLES, SILVER_TABLES, Warehouse

from .conftest import assert_same_rows, data_dir, duck

MODELS = SILVER_TABLES + CORE_TABLES + MART_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setting(request, spark):
    root = data_dir(request.param)
    return Warehouse(spark, root), duck(root)


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference(setting, name):
    wh, con = setting
    assert_same_rows(wh.table(name), con, reference_sql(name))
