"""Distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two to this power registers: a standard error below 1%, and near-exact counts for small groups.
SKETCH_BITS = 14


def estimated_distinct(
    df: DataFrame, keys: list[str], targets: dict[str, str], extra: list[Column] | None = None
) -> DataFrame:
    """Per group, HyperLogLog estimates of distinct values (0 if all are NULL).

    ``targets`` maps columns to be counted by output name; ``extra`` exact
    aggregates are computed in the same aggregation.
    """

    def estimate(column: str) -> Column:
        # Sketches skip empty strings, so values are counted by their hash.
        value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).cast("double")

    return df.groupBy(*keys).agg(*(extra or []), *[estimate(column).alias(out) for out, column in targets.items()])
