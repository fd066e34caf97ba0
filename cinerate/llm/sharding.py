"""Dealing records into weighted shards by rendezvous hashing.

Every shard draws a number for every record from a hash of the record's key and the shard, and the smallest draw
divided by the shard's weight wins. The key and the shards' weights alone decide, so a record's shard never depends on
other records, their order or the machine. One more shard only takes the records it wins; none moves between old ones.

Defined results: records with a null key are dealt like those of one more key; repeated keys share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.llm.ranks import number_within
from cinerate.session import fresh_folder


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that ``key`` belongs to. A weight is a shard's relative share of the records."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"] if len(draws) > 1 else F.lit(0)


def deal_into_shards(records: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard from 0 without gaps.

    With ``grown``, the weights after a change of the shards, also ``grown_shard``. The dealt records are written once
    to the shared folder, so that slots stay the same when tasks are repeated. Columns of these names are replaced.
    """
    names = [c for c in records.columns if c not in ("shard", "slot", "grown_shard")]
    dealt = records.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("record"), shard_of(F.col(f"`{key}`"), weights).alias("shard"),
                           *([shard_of(F.col(f"`{key}`"), grown).alias("grown_shard")] if grown else []),
                           F.monotonically_increasing_id().alias("row"))
    folder = fresh_folder(records.sparkSession, "shards")
    dealt.write.parquet(folder)
    placed = number_within(records.sparkSession.read.schema(dealt.schema).parquet(folder), "shard", "row", "slot")
    return placed.select("record.*", "shard", "slot", *(["grown_shard"] if grown else []))
