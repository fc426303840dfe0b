"""Evaluate many dashboard filter sets at once, without a pass per set.

A filter set is an inclusive date range [start_date, end_date] plus optional
equalities on ``category``, ``market`` and ``segment``.  Evaluating each set
over the sales lines costs (sets x lines).  Instead the lines are reduced to
*cells*: one row per day, per combination of the filter columns and per
output key.  Every cell is stored in eight variants, one per subset of the
filter columns (the others masked to NULL and marked by a bit mask ``gid``),
so a set with any mix of given and open filters matches cells by plain
equality.  A set's range is split into whole months, read from month cells, and at
most two partly covered edge months, read from day cells with a residual day
filter; both are equi-joins on (gid, filter values, month).  The cells are
bounded by calendar days x filter values x output keys, not by the number of
lines, and a set touches about one cell per month and key.

Distinct counts (orders, customers) are not additive over days; they and sums
beside them come from running sums of each group (``range_sums``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .range_sums import range_sums

SLICE = ("category", "market", "segment")
SET_COLUMNS = ("start_date", "end_date", *SLICE)
DATE = "order_date"
#: Output keys whose leaders are searched by one task, and those with running sums in memory.
KEYS_IN_GROUP = 8_000
KEYS_AT_ONCE = 2_000
#: Orders keys without a known amount after all others.
NO_AMOUNT = -np.iinfo(np.int64).max


def normalize_choice(c: Column) -> Column:
    """NULL, '' and 'All' disable a filter (NULL); other values stay exact."""
    return F.when(c.isNull() | (c == "") | (c == "All"), F.lit(None).cast("string")).otherwise(c)


def normalized_sets(views: DataFrame) -> DataFrame:
    """Views with their filter columns normalized (dates untouched)."""
    return views.select(
        "*",
        *[normalize_choice(F.col(c)).alias(f"_{c}") for c in SLICE],
    ).drop(*SLICE).withColumnsRenamed({f"_{c}": c for c in SLICE})


def distinct_sets(views: DataFrame) -> DataFrame:
    """Distinct valid filter sets (both dates given, start <= end) with their mask."""
    sets = normalized_sets(views).select(*SET_COLUMNS).distinct()
    sets = sets.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )
    gid = reduce(lambda a, b: a + b, [F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(SLICE)])
    return sets.withColumn("gid", gid.cast("int"))


def _variants(df: DataFrame, keep: list[str]) -> DataFrame:
    """Eight copies of every row, one per subset of the filter columns."""
    variants = F.array(
        *[
            F.struct(
                F.lit(g).alias("gid"),
                *[(F.col(c) if g >> i & 1 else F.lit(None).cast("string")).alias(f"_v_{c}") for i, c in enumerate(SLICE)],
            )
            for g in range(1 << len(SLICE))
        ]
    )
    out = df.select(*keep, *SLICE, F.explode(variants).alias("_v"))
    return out.select(
        *keep,
        F.col("_v.gid").alias("gid"),
        *[F.col(f"_v._v_{c}").alias(c) for c in SLICE],
    )


def _spans(sets: DataFrame) -> DataFrame:
    """Split each set's range into whole months and its partly covered edge months."""
    a, b = F.col("start_date"), F.col("end_date")
    # Guarded so that the sequence is never built for a reversed range, even
    # if the optimizer evaluates it before the filter that drops such sets.
    months = F.when(
        a <= b, F.sequence(F.trunc(a, "month"), F.trunc(b, "month"), F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))

    def inside(mo: Column) -> Column:
        return (mo >= a) & (F.last_day(mo) <= b)

    return sets.withColumns(
        {"_full": F.filter(months, inside), "_edges": F.filter(months, lambda mo: ~inside(mo))}
    )


def _join(cells: DataFrame, sets: DataFrame, bin_of: Column, within: Column | None) -> DataFrame:
    """Cells joined to the sets of their slice whose ``_bin`` month equals ``bin_of``."""
    c = cells.withColumn("_cbin", bin_of).alias("c")
    r = sets.alias("r")
    cond = [F.col("c.gid") == F.col("r.gid"), F.col("c._cbin") == F.col("r._bin")] + [
        F.col(f"c.{x}").eqNullSafe(F.col(f"r.{x}")) for x in SLICE
    ]
    joined = c.join(r, cond, "inner")
    if within is not None:
        joined = joined.where(within)
    keep = [x for x in cells.columns if x not in ("gid", *SLICE)]
    return joined.select(*[F.col(f"r.{x}").alias(x) for x in SET_COLUMNS], *[F.col(f"c.{x}").alias(x) for x in keep])


def _sum_in_ranges(day_cells: DataFrame, sets: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Per set and key, sums of day cells inside the set's range.

    Whole months read month cells; only the (at most two) edge months read
    day cells, so a set touches about one cell per month, not one per day.
    """
    spans = _spans(sets)
    month_cells = day_cells.groupBy("gid", *SLICE, F.trunc(DATE, "month").alias("_month"), *keys).agg(
        *[F.sum(n).alias(n) for n in names]
    )
    whole = _join(month_cells, spans.select("*", F.explode("_full").alias("_bin")), F.col("_month"), None)
    edge = _join(
        day_cells,
        spans.select("*", F.explode("_edges").alias("_bin")),
        F.trunc(DATE, "month"),
        F.col(f"c.{DATE}").between(F.col("r.start_date"), F.col("r.end_date")),
    )
    cols = [*SET_COLUMNS, *keys, *names]
    return whole.select(*cols).unionByName(edge.select(*cols)).groupBy(*SET_COLUMNS, *keys).agg(
        *[F.sum(n).alias(n) for n in names]
    )


def additive_by_set(lines: DataFrame, sets: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Per set and output key, sums of additive measures over the set's lines.

    ``sums`` maps an output name to a per-line expression; NULLs are ignored
    as in ``sum``; counts are sums of 1.
    """
    names = list(sums)
    day_cells = lines.groupBy(DATE, *SLICE, *keys).agg(*[F.sum(expr).alias(n) for n, expr in sums.items()])
    cells = _variants(day_cells, [DATE, *keys, *names]).groupBy("gid", *SLICE, DATE, *keys).agg(
        *[F.sum(n).alias(n) for n in names]
    )
    return _sum_in_ranges(cells, sets, keys, names)


def sums_in_ranges(day: np.ndarray, key: np.ndarray, values: list[np.ndarray], lo: np.ndarray, hi: np.ndarray, k: int) -> np.ndarray:
    """Columns of the keys that lead each range [lo, hi]: range, key, then the sums of ``values``.

    The first of ``values`` counts rows, so keys without any in the range stay
    out; the second counts those with a known amount and the third sums it.  Keys
    equal to the ``k``-th amount are all kept.  Sums are differences of running
    sums between the ranges' ends, for KEYS_AT_ONCE keys at a time.
    """
    edges = np.unique(np.concatenate([lo, hi + 1]))
    at = np.searchsorted(edges, day, side="right")
    first, last = np.searchsorted(edges, lo), np.searchsorted(edges, hi + 1)
    keys, own = np.unique(key, return_inverse=True)
    found = [np.empty((2 + len(values), 0), np.int64)]
    for start in range(0, len(keys), KEYS_AT_ONCE):
        inside = np.flatnonzero((own >= start) & (own < start + KEYS_AT_ONCE))
        width = min(KEYS_AT_ONCE, len(keys) - start)
        place = at[inside] * width + own[inside] - start

        def running(value: np.ndarray, inside=inside, width=width, place=place) -> np.ndarray:
            total = np.zeros((len(edges) + 1) * width, np.int64)
            np.add.at(total, place, value[inside])
            return np.cumsum(total.reshape(-1, width), axis=0)

        rows, known, amount = map(running, values[:3])
        leading = []
        for a, b in zip(first, last):
            there = np.flatnonzero(rows[b] > rows[a])
            order = np.where((known[b] > known[a])[there], (amount[b] - amount[a])[there], NO_AMOUNT)
            leading.append(there[order >= np.partition(order, -k)[-k]] if len(there) > k else there)
        of = np.repeat(np.arange(len(lo)), [len(x) for x in leading])
        chosen = np.concatenate(leading)
        sums = [total[last[of], chosen] - total[first[of], chosen] for total in (rows, known, amount)]
        for value in values[3:]:
            total = running(value)
            sums.append(total[last[of], chosen] - total[first[of], chosen])
        found.append(np.array([of, keys[start + chosen], *sums]))
    found = np.concatenate(found, axis=1)
    # Each run of keys has its own leaders; keep those of all runs.
    order = np.where(found[3] > 0, found[4], NO_AMOUNT)
    sort = np.lexsort((-order, found[0]))
    found, order = found[:, sort], order[sort]
    begin = np.searchsorted(found[0], found[0])
    end = np.searchsorted(found[0], found[0], side="right")
    return found[:, order >= order[np.minimum(begin + k, end) - 1]]


def leading_by_set(lines: DataFrame, sets: DataFrame, keys: list[str], sums: dict[str, Column], k: int) -> DataFrame:
    """Sums as in ``additive_by_set``, of keys that may be among a set's ``k`` with the largest first sum.

    For many keys, most of which lead no set.  Keys are dealt into groups, and
    each group gives its own leaders of every set, so neither copies of the lines
    for each filter combination nor sums of all keys are ever written.  Sums are
    exact; they must fit 64 bits in units of their last decimal place.
    """
    cells = lines.where(F.col(DATE).isNotNull()).groupBy(DATE, *SLICE, *keys).agg(*[F.sum(expr).alias(n) for n, expr in sums.items()])
    scales = {n: getattr(cells.schema[n].dataType, "scale", 0) for n in sums}
    units = [(F.col(n) * F.lit(10 ** scales[n])).cast("bigint").alias(n) for n in sums]
    names, inner = list(sums), [f"_{c}" for c in SLICE]
    cell = F.struct(DATE, *(F.col(c).alias(i) for c, i in zip(SLICE, inner)), *units)
    listed = cells.groupBy(*keys).agg(F.collect_list(cell).alias("_cells"))
    groups = max(1, -(-lines.select(*keys).distinct().count() // KEYS_IN_GROUP))
    listed = listed.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
    asked = sets.select(*SET_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group"))

    def lead(asked: pa.Table, listed: pa.Table) -> pa.Table:
        lists = listed.column("_cells").combine_chunks() if len(listed) else None
        if not len(asked) or lists is None:
            return shape.empty_table()
        cells = lists.flatten()
        key = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        day = cells.field(DATE).cast(pa.int32()).to_numpy().astype(np.int64)
        values = [np.ones(len(key), np.int64)]
        for n in names:
            amount = cells.field(n)
            values += [amount.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), amount.fill_null(0).to_numpy()]
            if np.abs(values[-1].astype(np.float64)).sum() >= 2.0**62:
                raise OverflowError(f"sums of {n} do not fit 64 bits")
        codes = []
        for i in inner:
            held = cells.field(i).dictionary_encode()
            codes.append((held.indices.fill_null(-1).to_numpy(), {v: c for c, v in enumerate(held.dictionary.to_pylist())}))
        ranges = [asked.column(c).cast(pa.int32()).to_numpy().astype(np.int64) for c in SET_COLUMNS[:2]]
        slices: dict = {}
        for at, chosen in enumerate(zip(*(asked.column(c).to_pylist() for c in SLICE))):
            slices.setdefault(chosen, []).append(at)
        found = []
        for chosen, at in slices.items():
            kept = np.ones(len(key), bool)
            for value, (code, number) in zip(chosen, codes):
                if value is not None:
                    kept &= code == number.get(value, -2)
            if kept.any():
                top = sums_in_ranges(day[kept], key[kept], [v[kept] for v in values], ranges[0][at], ranges[1][at], k)
                top[0] = np.array(at)[top[0]]
                found.append(top)
        if not found:
            return shape.empty_table()
        of, key, _, *rest = np.concatenate(found, axis=1)
        columns = [*asked.select(SET_COLUMNS).take(pa.array(of)).columns, *listed.select(keys).take(pa.array(key)).columns]
        columns += [pa.array(total, mask=known == 0) for known, total in zip(rest[::2], rest[1::2])]
        return pa.table(columns, schema=shape)

    result = asked.drop("_group").crossJoin(listed.select(*keys)).select("*", *[F.lit(None).cast("bigint").alias(n) for n in sums]).schema
    shape = to_arrow_schema(result)
    found = asked.groupBy("_group").cogroup(listed.groupBy("_group")).applyInArrow(lead, result)
    exact = {n: (F.col(n).cast("decimal(38,0)") / F.lit(10**s)).cast(f"decimal(38,{s})") for n, s in scales.items() if s}
    return found.withColumns(exact)


def totals_by_set(lines: DataFrame, sets: DataFrame, keys: list[str], sums: dict[str, Column], entity: str, out: str) -> DataFrame:
    """Per set and output key with lines, sums and the exact number of distinct non-NULL ``entity`` values."""
    by_keys = F.lit(((1 << len(keys)) - 1) << len(SLICE))
    asked = sets.select(F.struct(*SET_COLUMNS).alias("request_id"), by_keys.alias("mask"), *SET_COLUMNS)
    found = range_sums(lines, asked, DATE, [*SLICE, *keys], {c: c for c in SLICE}, entity, out, sums)
    return found.select("request_id.*", *keys, *sums, out)


def distinct_by_set(lines: DataFrame, sets: DataFrame, keys: list[str], entity: str, out: str) -> DataFrame:
    """Per set and output key with lines, the exact number of distinct non-NULL ``entity`` values."""
    return totals_by_set(lines, sets, keys, {}, entity, out)


def join_sets(left: DataFrame, right: DataFrame, keys: list[str] | None = None, how: str = "inner") -> DataFrame:
    """Join two per-set results on the set columns (NULL-safe) and extra keys."""
    on = [*SET_COLUMNS, *(keys or [])]
    cond = [left[c].eqNullSafe(right[c]) for c in on]
    return left.join(right, cond, how).select(
        *[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in on]
    )


def views_with(views: DataFrame, per_set: DataFrame, how: str = "inner") -> DataFrame:
    """Attach per-set results to every view of that set."""
    v = normalized_sets(views)
    cond = [v[c].eqNullSafe(per_set[c]) for c in SET_COLUMNS]
    return v.join(per_set, cond, how).select(
        v["view_id"], *[per_set[c] for c in per_set.columns if c not in SET_COLUMNS]
    )
