"""Stored tables kept current by rewriting only the hash buckets that change.

Each table is split into buckets by a hash of its key.  A bucket is a folder of
Parquet files, and one small state file names the current folder of every
bucket of every table, with a progress marker (last applied load or stream
batch).  A change writes new folders for the buckets it touches and then
replaces the state file, so all tables move on together, untouched buckets stay
where they are, and a stop in between leaves the previous state whole.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..plans.silver import clean_sales_columns
from ..sources.publish import child_names, new_run_id, read_text, write_text

BUCKETS = 32


@dataclass(frozen=True)
class Layout:
    """Columns (as a schema string) and key columns of a stored table."""

    columns: str
    keys: tuple[str, ...]


SILVER_SALES = Layout(
    "row_id bigint, order_id string, order_date date, order_month date, order_year int, customer_id string, segment string, "
    "region_code string, product_code string, quantity int, sales decimal(18,2), discount decimal(4,2), profit decimal(18,2), "
    "estimated_cost decimal(18,2), profit_margin double, load_id string, row_uid string",
    ("row_id",),
)


class BucketStore:
    """Bucketed tables under one root.

    ``buckets`` counts when the store is new; later the stored number holds.
    Choose it so that one bucket of the largest table suits a few tasks.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Layout], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.buckets = self.state().get("buckets", buckets)

    def state(self) -> dict:
        text = read_text(self.spark, f"{self.root}/_STATE")
        return json.loads(text) if text else {}

    def read(self, table: str, only: set[int] | None = None) -> DataFrame:
        """The current rows of ``table``, or of some of its buckets."""
        parts = self.state().get("tables", {}).get(table, {})
        folders = [f"{self.root}/{table}/run={run}/bucket={b}" for b, run in parts.items() if only is None or int(b) in only]
        if not folders:
            return self.spark.createDataFrame([], self.tables[table].columns)
        return self.spark.read.schema(self.tables[table].columns).parquet(*folders)

    def bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(*self.tables[table].keys), F.lit(self.buckets)).cast("int")

    def touched(self, table: str, rows: DataFrame) -> set[int]:
        """Buckets of ``table`` that hold the keys of ``rows``."""
        return {r[0] for r in rows.select(self.bucket(table)).distinct().collect()}

    def write(self, table: str, rows: DataFrame, touched: set[int]) -> dict[str, str | None]:
        """Write ``rows`` as the whole content of the ``touched`` buckets; not visible before ``commit``."""
        run = new_run_id()
        path = f"{self.root}/{table}/run={run}"
        rows.withColumn("bucket", self.bucket(table)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        written = child_names(self.spark, path)
        return {str(b): run if f"bucket={b}" in written else None for b in touched}

    def commit(self, changed: dict[str, dict[str, str | None]], **progress) -> None:
        """Make the written buckets of all tables current, together with the progress marker."""
        state = self.state()
        tables = state.get("tables", {})
        for table, parts in changed.items():
            tables[table] = {b: run for b, run in {**tables.get(table, {}), **parts}.items() if run}
        write_text(self.spark, f"{self.root}/_STATE", json.dumps({**state, "buckets": self.buckets, "tables": tables, **progress}))


def clean_copies(copies: DataFrame) -> DataFrame:
    """The latest copy per row_id among ``copies``, cleaned, with its row id kept."""
    return clean_sales_columns(latest_per_key(copies, "row_id"), keep={"_row_uid": "row_uid"})


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows and incoming cleaned copies, keeping the greatest copy per row_id.

    The order in which copies arrive makes no difference, nor does a copy that arrives twice.
    """
    return latest_per_key(stored.unionByName(incoming), "row_id", ("load_id", "row_uid"))


def merge_into(store: BucketStore, incoming: DataFrame) -> dict[str, dict[str, str | None]]:
    """Write the silver buckets that ``incoming`` cleaned copies touch; returns what to commit."""
    touched = store.touched("silver_sales", incoming)
    merged = merge_latest(store.read("silver_sales", touched), incoming)
    return {"silver_sales": store.write("silver_sales", merged, touched)}


def silver_columns(df: DataFrame) -> DataFrame:
    return df.drop("row_uid")
