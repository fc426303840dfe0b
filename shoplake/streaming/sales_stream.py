"""Structured Streaming jobs that keep silver sales and the daily mart current.

Sales copies arrive in any order and in any micro-batches, re-deliveries
included.  Each micro-batch is merged into the stored silver table with the
silver max-merge rule (``foreachBatch``) and commits all tables at once with its
batch id, so a batch replayed after a stop is skipped: rows are neither lost nor
doubled.  The daily mart is kept by retraction (see ``daily``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.publish import is_folder
from ..sources.schemas import ECOM_SALES
from ..sources.tables import written_once
from .daily import DAILY_TABLES, daily_mart, daily_parts, replaced_lines
from .store import SILVER_SALES, BucketStore, clean_copies, merge_into, silver_columns


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales copies read as a stream of the Parquet files in the folder ``path``, or of the one file ``path``."""
    reader = spark.readStream.schema(ECOM_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(store: BucketStore, stream: DataFrame, checkpoint: str, parts: Callable[[DataFrame], dict]) -> None:
    """Run the stream to the end of the available input, committing what ``parts`` writes for each batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.state().get("batch", -1) < batch_id:
            store.commit(parts(written_once(clean_copies(batch), "batch")), batch=batch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_silver_stream(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of the available input; returns the stored silver rows."""
    store = BucketStore(spark, store_root, {"silver_sales": SILVER_SALES})
    _run(store, stream, checkpoint, lambda batch: merge_into(store, batch))
    return silver_columns(store.read("silver_sales"))


def run_daily_metrics_stream(
    spark: SparkSession,
    stream: DataFrame,
    silver_product: DataFrame,
    silver_region: DataFrame,
    store_root: str,
    checkpoint: str,
) -> DataFrame:
    """Run the stream; the stored daily sums are updated per batch.  Returns the mart.

    The product and region tables must stay the same while the store is in use.
    """
    store = BucketStore(spark, store_root, {"silver_sales": SILVER_SALES, **DAILY_TABLES})

    def parts(batch: DataFrame) -> dict:
        changes = written_once(replaced_lines(store, batch, silver_product, silver_region), "changed-lines")
        return {**merge_into(store, batch), **daily_parts(store, changes)}

    _run(store, stream, checkpoint, parts)
    return daily_mart(store)
