"""Readers for the source tables with declared schemas.

A source table is read with its declared schema.  The file's own schema is
checked first, so a missing or mistyped column fails the run instead of
silently turning into NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .schemas import LOG_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, checked against its declared schema."""
    declared = schema or SOURCE_SCHEMAS.get(name) or LOG_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(root, name))
    if declared is None:
        return df
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four source tables keyed by name."""
    return {name: read_table(spark, root, name) for name in SOURCE_SCHEMAS}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Extract one whole table over JDBC, split into ranges of a numeric column.

    Credentials come in ``properties`` (``user``/``password``), never in code.
    The result is checked against ``schema`` like a Parquet source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    lowered = {f.name.lower(): f.name for f in df.schema.fields}
    df = df.select(*[df[lowered.get(f.name.lower(), f.name)].alias(f.name) for f in schema.fields if f.name.lower() in lowered])
    casted = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])
    check_schema(casted.schema, schema, table)
    return casted


def stamp_load(df: DataFrame, loaded_at: float) -> DataFrame:
    """Add the load stamps that a freshly extracted table lacks.

    ``_load_id`` is the load's time in epoch seconds with six digits after the
    dot, of fixed width, so that string order is load order.  ``_row_uid`` is a
    hash of the row's content: extracting the same row again gives the same id.
    """
    content = F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)), {"ignoreNullFields": "false"})
    return df.select("*", F.lit(f"{loaded_at:017.6f}").alias("_load_id"), F.sha2(content, 256).alias("_row_uid"))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    For results that several parts of one query read: they scan the files
    instead of each computing it again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
