"""Merge sales loads one by one into a stored cleaned sales table.

Loads are applied in ascending load-id order and each is committed on its own.
A backfill of thousands of loads would pay for as many Spark jobs, so pending
loads are cleaned and staged together, a load is committed by creating a file with
its name, and readers see staged copies up to the last such file.  A finished
group is folded into the buckets its copies fall into; other buckets stay as
they are.  A stopped run resumes at the first load not yet applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..plans.silver import clean_sales_columns
from ..sources.publish import last_name, mark, new_run_id
from .store import SILVER_SALES, BucketStore, clean_copies, merge_into, merge_latest, silver_columns

LOADS_TOGETHER = 1024


def sales_store(spark: SparkSession, root: str) -> BucketStore:
    return BucketStore(spark, root, {"silver_sales": SILVER_SALES})


def last_load(store: BucketStore) -> str | None:
    """The last applied load."""
    state = store.state()
    marked = last_name(store.spark, f"{store.root}/applied/run={state['staged']}") if state.get("staged") else None
    return marked or state.get("last_load")


def apply_load(store: BucketStore, staged: str, load: str) -> None:
    """Commit one staged load; its copies count from now on."""
    mark(store.spark, f"{store.root}/applied/run={staged}/{load}")


def _applied(store: BucketStore) -> DataFrame | None:
    """Staged copies of loads that are applied but not folded in yet."""
    run = store.state().get("staged")
    if not run:
        return None
    staged = store.spark.read.schema(SILVER_SALES.columns).parquet(f"{store.root}/staged/run={run}")
    return staged.where(F.col("load_id") <= F.lit(last_load(store)))


def current_sales(store: BucketStore) -> DataFrame:
    """The table after the last applied load (silver columns)."""
    staged, stored = _applied(store), store.read("silver_sales")
    return silver_columns(stored if staged is None else merge_latest(stored, staged))


def fold(store: BucketStore) -> None:
    """Rewrite the buckets that applied copies fall into, and drop the stage."""
    staged = _applied(store)
    if staged is not None:
        latest = latest_per_key(staged, "row_id", ("load_id", "row_uid"))
        store.commit(merge_into(store, latest), staged=None, last_load=last_load(store))


def _stage(store: BucketStore, source: DataFrame, after: str | None, loads: list[str]) -> str:
    """Write the cleaned copies of ``loads``, the greatest for each line and load; returns the stage's name."""
    copies = source.where(F.col("_load_id") <= F.lit(loads[-1]))
    copies = copies if after is None else copies.where(F.col("_load_id") > F.lit(after))
    run = new_run_id()
    latest = latest_per_key(copies, ["row_id", "_load_id"])
    clean_sales_columns(latest, keep={"_row_uid": "row_uid"}).write.parquet(f"{store.root}/staged/run={run}")
    store.commit({}, staged=run)
    return run


def upsert_loads(
    spark: SparkSession,
    source: DataFrame,
    store_root: str,
    loads_together: int = LOADS_TOGETHER,
    max_loads: int | None = None,
) -> DataFrame:
    """Apply every load not yet applied; returns the stored table's silver columns.

    ``loads_together`` loads share one staging job; the result is the same for
    any number.  ``max_loads`` stops after that many loads (a planned stop).
    """
    if loads_together < 1:
        raise ValueError("loads_together must be at least 1")
    store = sales_store(spark, store_root)
    fold(store)
    left = max_loads
    while left is None or left > 0:
        after = last_load(store)
        pending = source.select("_load_id").distinct()
        pending = pending if after is None else pending.where(F.col("_load_id") > F.lit(after))
        loads = [r[0] for r in pending.orderBy("_load_id").limit(loads_together).collect()]
        if not loads:
            break
        staged = _stage(store, source, after, loads)
        for load in loads[:left]:
            apply_load(store, staged, load)
        if left is not None:
            left -= len(loads)
            if left < 0:
                break
        fold(store)
    return current_sales(store)


def reapply_load(spark: SparkSession, source: DataFrame, store_root: str, load_id: str) -> DataFrame:
    """Merge one already applied load again; the stored rows do not change."""
    store = sales_store(spark, store_root)
    fold(store)
    store.commit(merge_into(store, clean_copies(source.where(F.col("_load_id") == F.lit(load_id)))))
    return current_sales(store)
