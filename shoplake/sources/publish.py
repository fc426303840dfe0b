"""Versioned table publishing on plain Parquet.

Parquet has no transactions, and an overwrite in place leaves readers with a
half-written table if a job stops.  Each table is therefore written to a new
run folder ``<root>/<table>/run=<id>`` and one small manifest ``<root>/_CURRENT`` names the
published run of every table.  It is replaced in one step, and only after every
table of a build passed its checks, so a stopped build leaves all previous
tables untouched.  File operations go through Hadoop's
FileSystem API, so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: write aside, then rename over the old one, which stays until then."""
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = jvm.org.apache.hadoop.fs.Options
    overwrite = spark.sparkContext._gateway.new_array(getattr(options, "Rename"), 1)
    overwrite[0] = getattr(options, "Rename").OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(target), overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _fs(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders directly in ``path``."""
    fs, target, _ = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(target)}


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is one step on any file system and far cheaper than replacing one."""
    fs, target, _ = _fs(spark, path)
    fs.createNewFile(target)


def last_name(spark: SparkSession, path: str) -> str | None:
    """The greatest name directly in ``path``; None if there is none."""
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    listed = fs.listStatus(target)
    if not len(listed):
        return None
    # Sorted on the JVM's side, since every name fetched from there is a call of its own.
    found = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(listed))
    jvm.java.lang.System.arraycopy(listed, 0, found, 0, len(listed))
    jvm.java.util.Arrays.sort(found)
    return found[len(listed) - 1].getPath().getName()


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Tables under one root, each with run folders and a published pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(self, df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as run ``run_id`` of ``table`` (not yet published)."""
        path = self.run_path(table, run_id)
        if partition_by:
            # Let the adaptive executor balance rows per partition value: small
            # values are coalesced into few files, large ones split over tasks.
            df = df.hint("rebalance", *partition_by)
            writer = df.write.mode("overwrite").partitionBy(*partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(path)
        return path

    def read_run(self, table: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.run_path(table, run_id))

    def published(self) -> dict[str, str]:
        """The published run of every table."""
        text = read_text(self.spark, f"{self.root}/{POINTER}")
        return json.loads(text) if text else {}

    def publish(self, tables: list[str], run_id: str) -> None:
        """Make run ``run_id`` of all ``tables`` the published one, all at once."""
        write_text(self.spark, f"{self.root}/{POINTER}", json.dumps({**self.published(), **dict.fromkeys(tables, run_id)}))

    def current(self, table: str) -> str | None:
        return self.published().get(table)

    def read(self, table: str) -> DataFrame:
        run_id = self.current(table)
        if run_id is None:
            raise FileNotFoundError(f"table {table} has not been published under {self.root}")
        return self.read_run(table, run_id)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None
