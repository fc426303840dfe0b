"""Join each moment to the latest event before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Load stamps are epoch seconds: their first five digits change every 28 hours.
PREFIX = 5


def latest_at(moments: DataFrame, events: DataFrame, keys: list[str], at: str, prefix: int = PREFIX) -> DataFrame:
    """Distinct rows of ``moments`` (``keys`` and ``at``) with ``event_at``, the latest event not after them.

    ``at`` is a string whose order is the order of time.  Moments and events
    meet only within a span of time, named by the first ``prefix`` characters,
    so no task holds a key's whole history; each span also gets the last event of
    the spans before it.  A moment before all events has a null ``event_at``.
    """
    span = F.substring(at, 1, prefix).alias("span")
    rows = moments.select(*keys, at, F.lit(None).cast("string").alias("event")).distinct()
    rows = rows.union(events.select(*keys, at, at).distinct()).select("*", span)
    # Each span of time gives one row here, whatever the number of moments in it.
    spans = rows.groupBy(*keys, "span").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*keys, "span", F.max("last").over(earlier).alias("opening"))
    within = Window.partitionBy(*keys, "span").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("latest", F.max("event").over(within)).where("event is null")
    return found.join(spans, [*keys, "span"]).select(*keys, at, F.coalesce("latest", "opening").alias("event_at"))
