"""Running totals as they were at given moments.

Events and questions of a key are brought together once and summed in order of time. A key's rows may be a large share of the
table (one title, or all ratings under one key), so those of a key with more than ``LARGE`` rows are not summed in one task.
They are cut into hours; an hour's totals are carried on to the later hours of the same key, and within an hour a plain
running sum does the rest. Such a key has at most as many hours as the history is long, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000

# Rows of one key, events and questions together, that one task puts in order at most.
LARGE = 1_000_000


def _carried(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key and hour the totals of the key's earlier hours."""
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*keys, "hour").agg(*(F.sum(v).alias(v) for v in values)).select(
        *keys, "hour", *(F.sum(v).over(earlier).alias(f"carried_{v}") for v in values))


def totals_before(events: DataFrame, asks: DataFrame, keys: list[str], at: str, values: list[str], sizes: DataFrame | None = None) -> DataFrame:
    """``asks`` with the sums of ``values`` over the events of the same keys before the ask's moment ``at``.

    Events at the very moment don't count. Sums are 0.0 where there was no event yet. Keys must not be NULL. ``sizes`` may
    supply how many ``rows`` each key has at most; otherwise they are counted.
    """
    rest = [c for c in asks.columns if c not in (*keys, at)]
    asked = asks.select(*keys, at, F.struct(F.lit(True).alias("_asked"), *rest).alias("ask"), *(F.lit(0.0).alias(v) for v in values))
    happened = events.select(*keys, at, F.lit(None).cast(asked.schema["ask"].dataType).alias("ask"), *(F.col(v).cast("double") for v in values))
    rows = asked.unionByName(happened)
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    large = F.broadcast(sizes.where(F.col("rows") > LARGE).select(*keys, F.lit(True).alias("large")))
    hour = F.floor(F.unix_micros(at) / _HOUR)
    # Asks come first among rows of one moment.
    so_far = Window.partitionBy(*keys, "hour").orderBy(at, F.col("ask").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (rows.join(large, keys, "left").withColumn("hour", F.when(F.col("large"), hour).otherwise(F.lit(0)))
              .select(*keys, "hour", at, "ask", *(F.sum(v).over(so_far).alias(v) for v in values)).where("ask is not null"))
    return summed.join(_carried(rows.join(large, keys).withColumn("hour", hour), keys, values), [*keys, "hour"], "left").select(
        *(F.col(f"ask.{c}") if c in rest else F.col(c) for c in asks.columns),
        *((F.coalesce(f"carried_{v}", F.lit(0.0)) + F.col(v)).alias(v) for v in values))
