"""Business questions given as metric and dimension names.

Each logged request names metrics, dimensions, an optional date range and
optional category, market and segment filters.  Requests are validated
against the known names, then answered from the gold tables with the
warehouse's metric rules: additive measures are summed, margin and weighted
discount are recomputed from sums, orders and customers are counted
distinctly; line margins and discounts are never averaged.

Answering evaluates all requests together.  Dimension labels become integer
codes first.  Running sums over the days of each group then answer any date
range, for additive measures and for distinct counts alike; the labels come
back at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import measures as m
from ..functions.cleaning import strip_spaces
from ..operators.filter_sets import normalize_choice
from ..operators.range_sums import range_sums
from ..sources.tables import written_once
from .dashboard import enriched_sales
from .warehouse import Warehouse

# Metric and dimension names a request may use.
KNOWN_METRICS = [
    "revenue",
    "profit",
    "margin",
    "units",
    "orders",
    "customers",
    "average_order_value",
    "weighted_discount",
    "sales_lines",
]
KNOWN_DIMENSIONS = ["year", "month", "segment", "category", "subcategory", "market", "country", "region"]
FILTERS = ["category", "market", "segment"]


def _normalize_names(c: Column) -> Column:
    return F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.lower(strip_spaces(x)))


def _unknown(names: Column, known: list[str]) -> Column:
    known_arr = F.array(*[F.lit(k) for k in known])
    bad = F.filter(names, lambda x: x.isNotNull() & ~F.array_contains(known_arr, x))
    return F.array_sort(F.array_distinct(bad))


def metric_request_validation(requests: DataFrame) -> DataFrame:
    """Per request: unknown metric and dimension names, and whether it is answerable."""
    metrics = _normalize_names(F.col("metrics"))
    dims = _normalize_names(F.col("dimensions"))
    out = requests.select(
        "request_id",
        _unknown(metrics, KNOWN_METRICS).alias("unknown_metrics"),
        _unknown(dims, KNOWN_DIMENSIONS).alias("unknown_dimensions"),
        F.size(F.filter(metrics, lambda x: x.isNotNull())).alias("_named"),
    )
    accepted = (F.size("unknown_metrics") == 0) & (F.size("unknown_dimensions") == 0) & (F.col("_named") > 0)
    return out.select("request_id", "unknown_metrics", "unknown_dimensions", accepted.alias("accepted"))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with normalized names, dimension mask and filters."""
    checked = metric_request_validation(requests).where("accepted").select("request_id")
    r = requests.join(checked, "request_id", "inner")
    dims = F.array_distinct(F.filter(_normalize_names(F.col("dimensions")), lambda x: x.isNotNull()))
    metrics = F.array_distinct(F.filter(_normalize_names(F.col("metrics")), lambda x: x.isNotNull()))
    mask = reduce(
        lambda a, b: a + b,
        [F.when(F.array_contains(F.col("dims"), d), F.lit(1 << i)).otherwise(F.lit(0)) for i, d in enumerate(KNOWN_DIMENSIONS)],
    )
    out = r.select(
        "request_id",
        dims.alias("dims"),
        metrics.alias("metrics"),
        "start_date",
        "end_date",
        *[normalize_choice(F.col(c)).alias(f"f_{c}") for c in FILTERS],
    )
    return out.withColumn("mask", mask.cast("int"))


def _dimension_values(df: DataFrame) -> DataFrame:
    """Lines with every dimension as text (year, month, then the labels)."""
    d = F.col("order_date")
    return df.select(
        "order_date",
        F.year(d).cast("string").alias("d_year"),
        F.date_format(cal.month_start(d), "yyyy-MM-dd").alias("d_month"),
        F.col("segment").alias("d_segment"),
        F.col("category").alias("d_category"),
        F.col("subcategory").alias("d_subcategory"),
        F.col("market").alias("d_market"),
        F.col("country").alias("d_country"),
        F.col("region").alias("d_region"),
        "order_id",
        "customer_id",
        "quantity",
        "revenue",
        "discount",
        "profit",
    )


DIM_COLS = [f"d_{d}" for d in KNOWN_DIMENSIONS]
MEASURE_COLUMNS = ["lines", "units", "revenue", "profit", "discounted", "orders", "customers"]


def label_codes(lines: DataFrame) -> DataFrame:
    """A code from 1 for each label of each dimension: dimension, label, code."""
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label")) for c in DIM_COLS]))
    values = lines.select(labels.alias("_l")).select("_l.*").where(F.col("label").isNotNull()).distinct()
    # One row per label of one dimension; the ordering window runs over that small set.
    return values.withColumn("code", F.row_number().over(Window.partitionBy("dimension").orderBy("label")))


def _to_code(df: DataFrame, codes: DataFrame, column: str, dimension: str, none: int | None = 0) -> DataFrame:
    """Replaces a label by its code: ``none`` for NULL, -1 for a label that no line has."""
    own = codes.where(F.col("dimension") == dimension).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
    code = F.when(F.col(column).isNull(), F.lit(none)).otherwise(F.coalesce(F.col("_code"), F.lit(-1)))
    joined = df.join(own, F.col(column) == F.col("_label"), "left")
    return joined.withColumn(column, code).drop("_label", "_code")


def _to_label(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Replaces a code by its label (NULL for 0)."""
    own = codes.where(F.col("dimension") == column).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
    joined = df.join(own, F.col(column) == F.col("_code"), "left")
    return joined.withColumn(column, F.col("_label")).drop("_label", "_code")


def metric_query(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """One row per accepted request, group and distinct metric, with its value."""
    lines = written_once(_dimension_values(enriched_sales(wh)), "metric-lines")
    codes = written_once(label_codes(lines), "metric-labels")
    req = accepted_requests(requests)
    for name in FILTERS:
        req = _to_code(req, codes, f"f_{name}", f"d_{name}", none=None)
    req = written_once(req, "metric-requests")
    for c in DIM_COLS:
        lines = _to_code(lines, codes, c, c)
    lines = written_once(lines, "metric-coded-lines")
    sums = {
        "lines": F.lit(1), "units": F.col("quantity"), "revenue": F.col("revenue"), "profit": F.col("profit"),
        "discounted": F.col("discount") * F.col("revenue"),
    }
    filters = {f"f_{c}": f"d_{c}" for c in FILTERS}
    per_group = range_sums(lines, req, "order_date", DIM_COLS, filters, "order_id", "orders", sums).na.fill(0, DIM_COLS)
    counting = req.where(F.array_contains("metrics", "customers"))
    customers = range_sums(lines, counting, "order_date", DIM_COLS, filters, "customer_id", "customers", {}).na.fill(0, DIM_COLS)
    per_group = per_group.join(customers, ["request_id", *DIM_COLS], "left")

    # Requests without dimensions always have their one group (all codes 0).
    empty = req.where(F.col("mask") == 0).select("request_id", *[F.lit(0).alias(c) for c in DIM_COLS])
    per_group = per_group.join(empty, ["request_id", *DIM_COLS], "full")
    for c in DIM_COLS:
        per_group = _to_label(per_group, codes, c)

    answered = per_group.join(req.select("request_id", "dims", "metrics"), "request_id", "inner")
    value_of = {
        "revenue": F.col("revenue").cast("double"),
        "profit": F.col("profit").cast("double"),
        "margin": m.ratio("profit", "revenue", 4),
        "units": F.coalesce(F.col("units"), F.lit(0)).cast("double"),
        "orders": F.coalesce(F.col("orders"), F.lit(0)).cast("double"),
        "customers": F.coalesce(F.col("customers"), F.lit(0)).cast("double"),
        "average_order_value": m.ratio("revenue", "orders", 2),
        "weighted_discount": m.ratio("discounted", "revenue", 4),
        "sales_lines": F.coalesce(F.col("lines"), F.lit(0)).cast("double"),
    }
    metric = F.col("metric")
    value = F.when(metric == "revenue", value_of["revenue"])
    for name, expr in list(value_of.items())[1:]:
        value = value.when(metric == name, expr)

    def dim_value(d: Column) -> Column:
        expr = F.when(d == KNOWN_DIMENSIONS[0], F.col(DIM_COLS[0]))
        for name, col in zip(KNOWN_DIMENSIONS[1:], DIM_COLS[1:]):
            expr = expr.when(d == name, F.col(col))
        return expr

    return answered.select(
        "request_id",
        F.transform("dims", dim_value).alias("dimension_values"),
        F.explode("metrics").alias("metric"),
        *MEASURE_COLUMNS,
    ).select("request_id", "dimension_values", "metric", value.alias("value"))
