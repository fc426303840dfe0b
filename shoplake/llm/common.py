"""Helpers the text and vector operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..session import ensure_checkpoint_dir

SLICE_CHARS = 4_000_000


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so lost executors never cause the steps before
    to run again, and several steps can share the result.  ``large_rows`` is for
    rows of many megabytes: each is written out at once, not gathered in memory
    with those after it, and read alone.
    """
    spark = df.sparkSession
    number = spark.sparkContext._jvm.java.util.UUID.randomUUID().toString()
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{number}"
    writer = df.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.row.count.limit", 1)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` except those a step is about to add (compared as Spark does, ignoring case)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or one row if it alone is longer."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text.as_buffer()) if text.is_valid else 0
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[list[str]], list]],
    fields: list[T.StructField],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, a bounded slice of rows at a time.

    ``make`` runs once per task and returns a function from a list of texts
    (null is given as empty) to one Arrow array or list per field.  ``keep``
    names the columns carried along, all by default; a column that shares its
    name with a new one is replaced.
    """
    names = [f.name for f in fields]
    kept = [c for c in without(df, names) if keep is None or c in keep]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("text to map"))
    schema = T.StructType([*source.schema.fields[:-1], *fields])

    def run(batches):
        work = make()
        for batch in batches:
            for lo, hi in slices(batch.column(batch.num_columns - 1)):
                piece = batch.slice(lo, hi - lo)
                new = work([t or "" for t in piece.column(piece.num_columns - 1).to_pylist()])
                new = [a if isinstance(a, pa.Array) else pa.array(a, to_arrow_type(f.dataType)) for a, f in zip(new, fields)]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *new], names=schema.names)

    return source.mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node of an edge between two different nodes.
    Rounds alternate between linking larger and smaller neighbours to the
    smallest one (star contraction), which needs a logarithmic number of
    rounds.  Each round's edges are written to the shared folder; only a count
    and a checksum come to the driver.
    """
    edges = stored(_oriented(edges.select("a", "b")), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges from the larger node ``a`` to the smaller node ``b``, once each."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = _oriented(edges)
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a")
    return _oriented(linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")))
