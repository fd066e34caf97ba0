"""Predictions as the five methods would have made them at the time.

Each test row is predicted from the training rows received before it was rated. The totals of all ratings, of the row's user
and of its title are running totals. A title's deviations are harder: each of its ratings deviates from its user's mean,
and that mean changes whenever the user rates anything. There are two exact ways to follow a rating's deviation, and each
rating takes the one with fewer steps:

* by changes, if its user has few ratings: one change of the title's running total for each later rating of the user;
* by questions, if its title has few test rows: the user's mean is looked up at the time of each.

So neither a viewer with very many ratings nor a title with very many test rows makes the steps grow with the square. There
are still several steps for each rating, so they are sent to their title (changes) or user (questions) once and summed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, RATING_MAX, RATING_MIN, normalized_deviation, smoothed_deviation
from cinerate.operators.as_of import totals_before
from cinerate.operators.joins import lookup_join
from cinerate.operators.predict import baseline_prediction
from cinerate.session import fresh_folder


def _changes(ratings: DataFrame, history: DataFrame, lo: float, hi: float) -> DataFrame:
    """``item_id, at, deviation``: by how much a title's sum of deviations changes at a moment, through ``ratings``."""
    moments = (history.join(ratings.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id", F.col("at").alias("changed"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum")))
    so_far = Window.partitionBy("user_id").orderBy("changed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = moments.withColumn("mean", F.sum("sum").over(so_far) / F.sum("n").over(so_far))
    means = means.select("user_id", "changed", "mean", F.lag("mean").over(Window.partitionBy("user_id").orderBy("changed")).alias("old_mean"))
    old = F.when(F.col("changed") > F.col("at"), normalized_deviation("rating", "old_mean", lo, hi)).otherwise(0.0)
    steps = ratings.join(means, "user_id").where(F.col("changed") >= F.col("at"))
    return steps.select("item_id", F.col("changed").alias("at"), (normalized_deviation("rating", "mean", lo, hi) - old).alias("deviation")).where(
        "deviation != 0")


def _answers(ratings: DataFrame, history: DataFrame, moments: DataFrame, lo: float, hi: float) -> DataFrame:
    """``item_id, at, asked_deviation``: a title's sum of deviations over ``ratings`` at each of its ``moments``."""
    asks = (ratings.withColumnRenamed("at", "received").join(moments, "item_id").where(F.col("received") < F.col("at"))
            .select("user_id", "item_id", "at", "rating"))
    sizes = ratings.groupBy("user_id").agg((F.sum("asked") + F.max("user_rows")).alias("rows"))
    found = totals_before(history.withColumn("n", F.lit(1)).withColumnRenamed("rating", "sum"), asks, ["user_id"], "at", ["n", "sum"], sizes)
    return found.groupBy("item_id", "at").agg(
        F.sum(normalized_deviation(F.col("rating"), F.col("sum") / F.col("n"), lo, hi)).alias("asked_deviation"))


def score_as_known_then(train: DataFrame, test: DataFrame, alpha: float = DEFAULT_ALPHA, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """``test`` with the five predictions and ``known_user``, without the rows before which nothing was known.

    ``train`` has ``user_id, item_id, rating, received_at``; ``test`` has ``user_id, item_id, rated_at`` and more. Both must
    be stored, because they are read several times. Users without a known rating are predicted the mean by every method.
    """
    history = train.select("user_id", "item_id", "rating", F.col("received_at").alias("at"))
    asks = test.withColumnRenamed("rated_at", "at")

    moments = asks.select("item_id", "at").distinct()
    numbers = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_rows"))
    weighed = lookup_join(history, moments.groupBy("item_id").agg(F.count(F.lit(1)).alias("asked")), "item_id", "inner")
    folder = fresh_folder(train.sparkSession, "weighed-ratings")  # stored, because both ways and the titles' totals read them
    weighed = lookup_join(weighed, numbers, "user_id", "inner", counts=numbers, count_col="user_rows").select(*history.columns, "asked", "user_rows")
    weighed.write.parquet(folder)
    weighed = train.sparkSession.read.schema(weighed.schema).parquet(folder)
    by_changes = F.col("user_rows") <= F.col("asked")
    changes = _changes(weighed.where(by_changes), history, lo, hi)
    answers = _answers(weighed.where(~by_changes), history, moments, lo, hi)
    title_rows = weighed.groupBy("item_id").agg(
        (F.sum(F.when(by_changes, F.col("user_rows")).otherwise(0) + 1) + F.max("asked")).alias("rows"))

    ratings = history.withColumn("n", F.lit(1.0)).withColumnRenamed("rating", "sum").withColumn("other", F.lit(0.0))
    first = history.groupBy("user_id").agg(F.min("at").alias("at")).select(F.lit(0).alias("all"), "at", F.lit(0.0).alias("n"),
                                                                          F.lit(0.0).alias("sum"), F.lit(1.0).alias("other"))
    of_title = weighed.select("item_id", "at", F.lit(1.0).alias("n"), F.col("rating").alias("sum"), F.lit(0.0).alias("other")).unionByName(
        changes.select("item_id", "at", F.lit(0.0).alias("n"), F.lit(0.0).alias("sum"), F.col("deviation").alias("other")))
    values = ["n", "sum", "other"]

    def known(events: DataFrame, rows: DataFrame, key: str, prefix: str, sizes: DataFrame | None = None) -> DataFrame:
        found = totals_before(events, rows, [key], "at", values, sizes)
        return found.withColumnsRenamed({v: f"{prefix}_{v}" for v in values})

    found = known(ratings.select("user_id", "at", *values), asks, "user_id", "user")
    found = known(of_title, found, "item_id", "item", title_rows)
    found = known(ratings.select(F.lit(0).alias("all"), "at", *values).unionByName(first), found.withColumn("all", F.lit(0)), "all", "all")
    found = found.where("all_n > 0").join(answers, ["item_id", "at"], "left")

    g, is_known = F.col("all_sum") / F.col("all_n"), F.col("user_n") > 0
    mean = F.when(is_known, F.col("user_sum") / F.col("user_n"))
    rated = F.col("item_n") > 0
    total = F.when(rated, F.col("item_other") + F.coalesce("asked_deviation", F.lit(0.0)))
    return found.select(
        *(F.col(c) for c in asks.columns if c != "at"), F.col("at").alias("rated_at"), g.alias("pred_global"), F.coalesce(mean, g).alias("pred_user"),
        F.when(is_known & rated, F.col("item_sum") / F.col("item_n")).otherwise(g).alias("pred_item"),
        baseline_prediction(mean, total / F.col("item_n"), g, lo, hi).alias("pred_baseline"),
        baseline_prediction(mean, smoothed_deviation(total, F.col("item_n"), F.col("all_other"), alpha), g, lo, hi).alias("pred_smoothed"),
        is_known.alias("known_user"))
