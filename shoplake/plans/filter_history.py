"""Which filter values the dashboard offered at any moment, from the copies loaded by then."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import clean
from ..operators.asof import latest_at
from ..operators.dedup import LOAD_ORDER
from ..operators.dimensional import UNKNOWN
from ..sources.schemas import SOURCE_KEYS
from ..sources.tables import written_once
from .warehouse import Warehouse

# Filter, the list it fills, its source table and column.
FILTERS = [
    ("category", "categories", "ecom_product", "category"),
    ("market", "markets", "ecom_region", "market"),
    ("segment", "segments", "ecom_sales", "segment"),
]


def offered_value(table: str, column: str) -> Column:
    """The value a copy adds to a filter while it is its record's latest; null if none."""
    value = clean(column)
    if table == "ecom_sales":
        return value
    return F.when(clean(SOURCE_KEYS[table]) != UNKNOWN, value)


def value_changes(copies: DataFrame, key: str, value: Column) -> DataFrame:
    """``value``, ``at`` and ``offered``: when each value came into use and when its last record gave it up.

    A copy counts from its load until the record's next copy is loaded.  Only
    sums for each value and load are ordered, not the copies themselves.
    """
    later = F.lead("_load_id").over(Window.partitionBy(key).orderBy(*LOAD_ORDER))
    spans = copies.select(value.alias("value"), F.col("_load_id").alias("since"), later.alias("until")).where("value is not null")
    edges = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))))
    sums = spans.select("value", edges.alias("edge")).where("edge.at is not null").groupBy("value", F.col("edge.at").alias("at"))
    sums = sums.agg(F.sum("edge.n").alias("n")).where("n <> 0")
    in_time = Window.partitionBy("value").orderBy("at")
    counted = sums.withColumn("records", F.sum("n").over(in_time))
    offered = F.col("records") > 0
    # The records before this moment were the sum less this moment's own change.
    return counted.where(offered != (F.col("records") - F.col("n") > 0)).select("value", "at", offered.alias("offered"))


def options_at(changes: DataFrame, moments: DataFrame) -> DataFrame:
    """``filter_name``, ``at`` and ``options``, the sorted values offered at each distinct moment.

    ``changes`` holds ``filter_name``, ``value``, ``at`` and ``offered``.  Lists
    are built once for each state between two changes that a moment falls into;
    moments are matched to states, never to values.
    """
    names = changes.select("filter_name").distinct()
    seen = latest_at(moments.select("at").distinct().join(F.broadcast(names)), changes, ["filter_name"], "at")
    seen = written_once(seen, "filter-moments")
    by_time = Window.partitionBy("filter_name").orderBy("at")
    states = changes.select("filter_name", "at").distinct().withColumn("state", F.row_number().over(by_time))
    ends = F.lead("state").over(Window.partitionBy("filter_name", "value").orderBy("state"))
    last = states.groupBy("filter_name").agg((F.max("state") + 1).alias("after_last"))
    spans = changes.join(states, ["filter_name", "at"]).withColumn("until", ends).where("offered").join(F.broadcast(last), "filter_name")
    held = spans.select("filter_name", "value", F.explode(F.expr("sequence(state, coalesce(until, after_last) - 1)")).alias("state"))
    used = seen.select("filter_name", F.col("event_at").alias("at")).distinct().join(states, ["filter_name", "at"])
    lists = held.join(used, ["filter_name", "state"]).groupBy("filter_name", F.col("at").alias("event_at"))
    lists = lists.agg(F.sort_array(F.collect_list("value")).alias("options"))
    return seen.join(lists, ["filter_name", "event_at"], "left").select("filter_name", "at", "options")


def view_filter_options(wh: Warehouse, views: DataFrame) -> DataFrame:
    """Per view: the values each filter offered when it was opened, and its own filters that were stale by then."""
    micros = F.unix_micros("viewed_at")
    stamp = F.concat(F.expr("unix_micros(viewed_at) div 1000000").cast("string"), F.lit("."), F.lpad((micros % 1_000_000).cast("string"), 6, "0"))
    views = views.withColumn("at", stamp)
    changes = [
        value_changes(wh.table(table), SOURCE_KEYS[table], offered_value(table, column)).select(F.lit(name).alias("filter_name"), "*")
        for name, _, table, column in FILTERS
    ]
    changes = written_once(reduce(DataFrame.union, changes), "filter-changes")
    found = options_at(changes, views)
    none = F.array().cast("array<string>")
    lists = found.groupBy("at").agg(
        *(F.max(F.when(F.col("filter_name") == name, F.col("options"))).alias(plural) for name, plural, _, _ in FILTERS)
    )
    joined = views.join(lists, "at", "left").withColumns({plural: F.coalesce(plural, none) for _, plural, _, _ in FILTERS})
    stale = [
        F.when(~F.col(name).isin("", "All") & ~F.array_contains(plural, F.col(name)), F.lit(name)) for name, plural, _, _ in FILTERS
    ]
    return joined.select("view_id", *(plural for _, plural, _, _ in FILTERS), F.array_compact(F.array(*stale)).alias("stale_filters"))
