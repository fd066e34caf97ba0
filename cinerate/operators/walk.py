"""Random walks over titles that the same viewers like.

A walk goes from a title to one of the viewers who like it, then to one of the titles that this viewer likes. Each time, it
may start over at any title instead. The share of time that it spends at a title says how central the title is. Unlike a count of
likes, it gives each viewer one vote to share out, so viewers who like everything don't decide.

The shares solve a system of linear equations whose eigenvalues lie between ``start_over`` and 1. Chebyshev's iteration uses
that: every round shrinks the error by the same known factor, so the number of rounds depends on the precision alone, not on the
data. A round is two joins of the likes with a value per title or per viewer. It is stored, which keeps plans short and lets a
lost executor cost one round at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.operators.joins import TARGET_ROWS_PER_TASK, lookup_join


def rounds_needed(start_over: float, precision: float) -> int:
    """Rounds until the error has shrunk to ``precision``."""
    root = math.sqrt(1 / start_over)
    return math.ceil(math.log(2 / precision) / math.log((root + 1) / (root - 1)))


def _pieces(number: str) -> Column:
    return F.ceil(F.col(number) / F.lit(TARGET_ROWS_PER_TASK)).cast("int")


def _in_pieces(likes: DataFrame) -> DataFrame:
    """``likes`` with the piece of its title's and its viewer's likes that each row is in, so that no task gets all of a hot one's."""
    for key, other in (("item_id", "user_id"), ("user_id", "item_id")):
        counts = likes.groupBy(key).agg(F.count(F.lit(1)).alias("number"))
        likes = lookup_join(likes, counts, key, "inner", counts=counts, count_col="number").withColumn(
            f"{key}_piece", F.pmod(F.xxhash64(other), _pieces("number")).cast("int")).drop("number")
    return likes


def _join_values(likes: DataFrame, values: DataFrame, key: str, number: str) -> DataFrame:
    """``likes`` with the ``value`` of each ``key``, of which there are ``number`` likes."""
    copies = values.select(key, "value", F.explode(F.sequence(F.lit(0), _pieces(number) - 1)).alias(f"{key}_piece"))
    return likes.join(copies, [key, f"{key}_piece"])


def _step(likes: DataFrame, titles: DataFrame) -> DataFrame:
    """``item_id, moved``: where the titles' ``change`` is after one step of the walk."""
    leaving = titles.select("item_id", "likes", (F.col("change") / F.col("likes")).alias("value"))
    viewers = _join_values(likes, leaving, "item_id", "likes").groupBy("user_id").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("liked"))
    return _join_values(likes, viewers, "user_id", "liked").groupBy("item_id").agg(F.sum("value").alias("moved"))


def central_titles(likes: DataFrame, folder: str, start_over: float = 0.3, precision: float = 1e-7) -> DataFrame:
    """``item_id, likes, share`` of every liked title; the shares add up to 1.

    ``likes`` has distinct rows ``user_id, item_id`` and must be stored. Rounds are written below the new folder ``folder``.
    """
    spark = likes.sparkSession
    _in_pieces(likes).write.parquet(f"{folder}/in-pieces")
    likes = spark.read.schema("user_id bigint, item_id bigint, item_id_piece int, user_id_piece int").parquet(f"{folder}/in-pieces")
    middle, half = (1 + start_over) / 2, (1 - start_over) / 2
    counts = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("likes"))
    begin = F.lit(start_over) / F.col("titles")
    state = counts.crossJoin(F.broadcast(counts.agg(F.count(F.lit(1)).alias("titles")))).select(
        "item_id", "likes", F.lit(0.0).alias("share"), begin.alias("rest"), (begin / middle).alias("change"))
    schema = "item_id bigint, likes bigint, share double, rest double, change double"
    weight = half / middle
    for number in range(rounds_needed(start_over, precision) + 1):
        state.write.parquet(f"{folder}/round-{number}")
        stored = spark.read.schema(schema).parquet(f"{folder}/round-{number}")
        next_weight = 1 / (2 * middle / half - weight)
        rest = F.col("rest") - F.col("change") + F.lit(1 - start_over) * F.col("moved")
        state = stored.join(_step(likes, stored), "item_id").select(
            "item_id", "likes", (F.col("share") + F.col("change")).alias("share"), rest.alias("rest"),
            (F.lit(next_weight * weight) * F.col("change") + F.lit(2 * next_weight / half) * rest).alias("change"))
        weight = next_weight
    return stored.select("item_id", "likes", "share")
