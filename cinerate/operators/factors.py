"""Predicting ratings from learned tastes of viewers and traits of titles.

A prediction is the global mean, plus what is usual for the title and the
viewer, plus the product of the viewer's tastes and the title's traits. The
latter are learned by alternating least squares on what the averages leave
unexplained. Every part is drawn toward zero where there are few ratings, so a
viewer or title unknown to training simply adds nothing.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.joins import lookup_join
from cinerate.session import fresh_folder

# Ratings at the mean that each title's and each viewer's offset starts with.
OFFSET_WEIGHT = 3.0


def _offsets(rows: DataFrame, key: str, rest: str, name: str) -> DataFrame:
    """Per key: its ``ratings`` and the mean of ``rest``, drawn toward zero."""
    n = F.count(F.lit(1))
    return rows.groupBy(key).agg(n.alias("ratings"), (F.sum(rest) / (n + F.lit(OFFSET_WEIGHT))).alias(name))


# Groups in which ids are numbered apart.
NUMBERED_APART = 4096


def _numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows``, one for each ``key``, with a 32-bit number ``name`` from 0 without gaps, which depends on the keys alone."""
    keys = rows.withColumn("group", F.pmod(F.xxhash64(key), F.lit(NUMBERED_APART)))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)  # one row for each group
    begins = keys.groupBy("group").count().select("group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("group").orderBy(key)) - 1
    return keys.withColumn("within", within).join(F.broadcast(begins), "group").select(
        *rows.columns, (F.col("begin") + F.col("within")).cast("int").alias(name))


def learn(train: DataFrame, rank: int = 8, strength: float = 0.2, rounds: int = 10,
          seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``totals`` (global_mean), ``viewers`` and ``titles`` (id, offset, factors) learned from training rows.

    Spark's factorization takes 32-bit ids only, so viewers and titles are numbered for it; the result has their own ids.
    Every step reads the ratings and the offsets before it, so these are stored once instead of being made again for each.
    """
    spark, folder = train.sparkSession, fresh_folder(train.sparkSession, "learning-factors")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    ratings = stored(train.select("user_id", "item_id", "rating"), "ratings")
    totals = stored(ratings.agg(F.avg("rating").alias("global_mean")), "totals")
    rows = ratings.crossJoin(F.broadcast(totals)).select(
        "user_id", "item_id", (F.col("rating") - F.col("global_mean")).alias("rest"))
    titles = stored(_offsets(rows, "item_id", "rest", "title_offset"), "title_offsets")
    titles = stored(_numbered(titles, "item_id", "title"), "titles")
    rows = lookup_join(ratings, titles.drop("ratings"), "item_id", "inner", counts=titles, count_col="ratings").crossJoin(F.broadcast(totals)).select(
        "user_id", "title", (F.col("rating") - F.col("global_mean") - F.col("title_offset")).alias("rest"))
    viewers = stored(_offsets(rows, "user_id", "rest", "viewer_offset"), "viewer_offsets")
    viewers = stored(_numbered(viewers, "user_id", "viewer"), "viewers")
    rows = lookup_join(rows, viewers.drop("ratings"), "user_id", "inner", counts=viewers, count_col="ratings").select(
        "viewer", "title", (F.col("rest") - F.col("viewer_offset")).cast("float").alias("rest"))
    model = ALS(userCol="viewer", itemCol="title", ratingCol="rest", rank=rank, regParam=strength,
                maxIter=rounds, seed=seed).fit(rows)
    tastes = model.userFactors.select(F.col("id").alias("viewer"), F.col("features").alias("tastes"))
    traits = model.itemFactors.select(F.col("id").alias("title"), F.col("features").alias("traits"))
    return (totals, viewers.join(tastes, "viewer", "left").select("user_id", "viewer_offset", "tastes"),
            titles.join(traits, "title", "left").select("item_id", "title_offset", "traits"))


def predict(rows: DataFrame, totals: DataFrame, viewers: DataFrame, titles: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction``, on the scale of 1 to 5 and never NULL for a model learned from any rating."""
    known = lookup_join(lookup_join(rows, viewers, "user_id"), titles, "item_id").crossJoin(F.broadcast(totals))
    match = F.aggregate(F.zip_with("tastes", "traits", lambda a, b: (a * b).cast("double")), F.lit(0.0),
                        lambda total, x: total + x)
    parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("title_offset"), F.col("viewer_offset"), match)]
    guess = F.col("global_mean") + parts[0] + parts[1] + parts[2]
    return known.select(*rows.columns, F.least(F.greatest(guess, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
