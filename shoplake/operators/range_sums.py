"""Sums and distinct counts for many requests, each over its own dates, filters and groups.

Rows are dealt into parts by the entity to count, so every entity is counted in
one part and the parts' answers add up.  A part orders its rows by group and day
once for each set of grouping columns in use.  An answer is then the
difference of two running sums, whatever the number of days between them.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows of one part, about.
PART_ROWS = 2_000_000
#: The day of rows without a date, after all others.
NO_DAY = np.iinfo(np.int32).max


def count_below(values: np.ndarray, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each range of places [first, last), how many of its ``values`` lie below its ``limit``.

    Values are split by one bit after the other, the highest first, and keep
    their order, so all ranges are followed together.
    """
    found = np.zeros(len(first), np.int64)
    for bit in reversed(range(int(max(values.max(initial=0), limit.max(initial=0))).bit_length())):
        clear = values >> bit & 1 == 0
        before = np.append(0, np.cumsum(clear))
        low, high = before[first], before[last]
        above = limit >> bit & 1 == 1
        found += np.where(above, high - low, 0)
        first = np.where(above, before[-1] + first - low, low)
        last = np.where(above, before[-1] + last - high, high)
        values = np.concatenate([values[clear], values[~clear]])
    return found


def numbered(columns: list[np.ndarray], size: int) -> np.ndarray:
    """A number from 0 for each distinct combination of the columns' values (none negative)."""
    number = np.zeros(size, np.int64)
    for column in columns:
        # Numbers stay below the square of the rows, so they never overflow.
        number = pd.factorize(number * (int(column.max(initial=0)) + 1) + column)[0]
    return number


def _sorted(number: np.ndarray) -> np.ndarray:
    """Stable order of small numbers; 16 bits are sorted much faster."""
    return np.argsort(number.astype(np.uint16) if number.max(initial=0) < 1 << 16 else number, kind="stable")


def _pairs(groups: np.ndarray, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all groups and requests with equal numbers."""
    order = np.argsort(groups, kind="stable")
    first = np.searchsorted(groups[order], requests)
    n = np.searchsorted(groups[order], requests, side="right") - first
    request = np.repeat(np.arange(len(requests)), n)
    return order[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())], request


def range_sums(
    rows: DataFrame, requests: DataFrame, day: str, dims: list[str], filters: dict[str, str], entity: str, out: str, sums: dict[str, Column]
) -> DataFrame:
    """Per request and group, the ``sums`` of integers or decimals and the distinct ``entity`` values as ``out``.

    A request has ``request_id``, ``mask`` (bits of the ``dims`` it groups by),
    ``start_date`` and ``end_date`` (inclusive, NULL is open) and a value for
    each of ``filters`` (its column to the dim it fixes; NULL is open).  Rows
    without a date count if both sides are open.  Dims outside the mask are NULL
    in the result, and groups without rows are left out.  Sums are exact; they must
    fit 64 bits in units of their last decimal place.
    """
    rows = rows.select(day, *dims, entity, *(c.alias(n) for n, c in sums.items()))
    scales = {n: getattr(rows.schema[n].dataType, "scale", 0) for n in sums}
    rows = rows.withColumns({n: (F.col(n) * F.lit(10**s)).cast("bigint") for n, s in scales.items()})
    parts = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))
    # Rows without an entity are spread by their other values.
    spread = F.when(F.col(entity).isNull(), F.xxhash64(day, *dims, *sums))
    dealt = rows.select(day, *dims, entity, *sums, F.pmod(F.xxhash64(entity, spread), F.lit(parts)).alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    asked = requests.select("request_id", "mask", "start_date", "end_date", *filters, every.alias("part"))
    result = requests.select("request_id").crossJoin(rows.select(*dims, *sums)).withColumn(out, F.lit(0).cast("long")).schema
    shape = to_arrow_schema(result)

    def answer(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            return shape.empty_table()

        def days(table: pa.Table, name: str, missing: int) -> np.ndarray:
            return table.column(name).cast(pa.int32()).fill_null(missing).to_numpy()

        known, at = np.unique(days(rows, day, NO_DAY), return_inverse=True)
        counted = rows.column(entity).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        order = np.lexsort((at, counted))
        at, counted = at[order], counted[order]
        held = [rows.column(d).combine_chunks().dictionary_encode("encode") for d in dims]
        codes = [h.indices.to_numpy()[order] for h in held]
        amounts = [(rows.column(s).fill_null(0).to_numpy()[order], rows.column(s).is_valid().to_numpy()[order]) for s in scales]
        if any(np.abs(amount.astype(np.float64)).sum() >= 2.0**62 for amount, _ in amounts):
            raise OverflowError("sums do not fit 64 bits")
        by_day = _sorted(at)

        starts, ends = days(asked, "start_date", -NO_DAY), days(asked, "end_date", NO_DAY - 1)
        lo, hi = np.searchsorted(known, starts), np.searchsorted(known, ends, side="right")
        hi[(starts == -NO_DAY) & (ends == NO_DAY - 1)] = len(known)
        mask, fixed = asked.column("mask").to_numpy(), [dims.index(d) for d in filters.values()]
        # A value that no row has is -1.
        wanted = [pc.index_in(asked.column(f), held[i].dictionary).fill_null(-1).to_numpy() for f, i in zip(filters, fixed)]
        some = [asked.column(f).is_valid().to_numpy().astype(np.int64) for f in filters]
        given = sum(x << i for i, x in enumerate(some))
        keys = mask | sum(x << i for i, x in zip(fixed, some))

        found = []
        for key in np.unique(keys):
            group = numbered([codes[i] for i in range(len(dims)) if key >> i & 1], len(at))
            one = np.zeros(group.max() + 1, np.int64)
            one[group] = np.arange(len(group))
            pairs = []
            for bits in np.unique(given[keys == key]):
                own = np.flatnonzero((keys == key) & (given == bits))
                both = [np.concatenate([codes[i][one], w[own]]) + 1 for n, (i, w) in enumerate(zip(fixed, wanted)) if bits >> n & 1]
                both = numbered(both, len(one) + len(own))
                of, request = _pairs(both[: len(one)], both[len(one) :])
                pairs.append((of, own[request]))
            of, request = map(np.concatenate, zip(*pairs))

            # The day before on which the same entity was active in the same group; -1 if there is none.
            together = _sorted(group)
            previous = np.append(-1, at[together][:-1])
            same = (np.diff(group[together]) == 0) & (np.diff(counted[together]) == 0)
            previous[1:][~same] = -1
            before = np.empty(len(at), np.int64)
            before[together] = np.where(counted[together] < 0, len(known), previous)

            ordered = by_day[_sorted(group[by_day])]
            place = group[ordered] * len(known) + at[ordered]
            first, last = (np.searchsorted(place, of * len(known) + x[request]) for x in (lo, hi))
            kept = last > first
            of, request, first, last = of[kept], request[kept], first[kept], last[kept]
            # An entity counts on its first day in a range: the only one whose day before lies ahead of the range.
            begins, limit = np.unique(lo[request], return_inverse=True)
            ahead = np.searchsorted(begins, np.arange(-1, len(known) + 1), side="right").astype(np.int32)
            ahead[-1] = len(begins)
            n = count_below(ahead[before[ordered] + 1], first, last, limit + 1)
            columns = [asked.column("request_id").take(pa.array(request))]
            for i, (h, c) in enumerate(zip(held, codes)):
                columns.append(h.dictionary.take(pa.array(c[one[of]], mask=mask[request] >> i & 1 == 0)))
            for amount, valid in amounts:
                total, some = (np.append(0, np.cumsum(x[ordered], dtype=np.int64)) for x in (amount, valid))
                columns.append(pa.array(total[last] - total[first], mask=some[last] == some[first]))
            found.append(pa.table([*columns, pa.array(n)], names=shape.names).cast(shape))
        return pa.concat_tables(found)

    found = asked.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(answer, result)
    totals = [(F.sum(F.col(n).cast("decimal(20,0)")) * F.lit(Decimal(1).scaleb(-s))).alias(n) for n, s in scales.items()]
    return found.groupBy("request_id", *dims).agg(*totals, F.sum(out).alias(out))
