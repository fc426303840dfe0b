"""Land the extracted source tables as bronze, replacing the previous bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .publish import TableStore, new_run_id
from .schemas import SOURCE_SCHEMAS
from .tables import check_schema, stamp_load


def bronze_load(spark: SparkSession, sources: dict[str, DataFrame], bronze_root: str) -> DataFrame:
    """Write every source table unchanged as a new bronze run and publish it.

    Each source is checked against its declared schema first (a missing or
    mistyped column fails the run before anything is written).  Rows are not
    cleaned, deduplicated or filtered; repeated rows and load stamps stay.
    All tables are written before they are published together, so readers see either
    the previous bronze or the new one in full.  Returns one row per table:
    rows written and distinct loads, read back from the written files.
    """
    for name, schema in SOURCE_SCHEMAS.items():
        check_schema(sources[name].schema, schema, name)
    store = TableStore(spark, bronze_root)
    run_id = new_run_id()
    for name, schema in SOURCE_SCHEMAS.items():
        store.write(sources[name].select(*[f.name for f in schema.fields]), name, run_id)
    store.publish([*SOURCE_SCHEMAS], run_id)
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_load_id").alias("distinct_loads"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_loads")
        for name in SOURCE_SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_extract(spark: SparkSession, extracted: dict[str, DataFrame], loaded_at: float, bronze_root: str) -> DataFrame:
    """Land freshly extracted tables, which have no load stamps yet, as one load that replaces the previous bronze."""
    return bronze_load(spark, {name: stamp_load(df, loaded_at) for name, df in extracted.items()}, bronze_root)


def read_bronze(spark: SparkSession, bronze_root: str) -> dict[str, DataFrame]:
    """The published bronze tables keyed by name."""
    store = TableStore(spark, bronze_root)
    return {name: store.read(name) for name in SOURCE_SCHEMAS}
