"""The fitted rating model shared by all five predictors.

Fitting reads the training ratings once and produces three tables:

* ``totals``: one row with the global mean g, the rating count and the number
  of distinct users U;
* ``users``: per user, rating count, rating sum and mean m_u;
* ``items``: per item, rating count n_i, rating sum, mean, the sum of the
  normalized deviations (r - m_u) / scale(r, m_u) of its ratings and their
  mean d_i.

``totals`` comes from the per-user aggregate, so the training data is
aggregated twice in all (by user, then by item after attaching m_u) and every
predictor is a lookup into these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.ratings import RATING_MAX, RATING_MIN, normalized_deviation
from cinerate.operators.joins import lookup_join


@dataclass(frozen=True)
class RatingModel:
    totals: DataFrame
    users: DataFrame
    items: DataFrame
    lo: float = RATING_MIN
    hi: float = RATING_MAX


def user_table(train: DataFrame) -> DataFrame:
    """user_id, user_ratings, user_rating_sum, user_mean."""
    return (train.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("user_ratings"), F.sum("rating").alias("user_rating_sum"))
            .withColumn("user_mean", F.col("user_rating_sum") / F.col("user_ratings")))


def totals_from_users(users: DataFrame) -> DataFrame:
    """One row: global_mean, ratings, users, rating_sum (NULL mean on empty input)."""
    return users.agg(
        F.sum("user_rating_sum").alias("rating_sum"),
        F.sum("user_ratings").alias("ratings"),
        F.count(F.lit(1)).alias("users"),
    ).select(
        F.try_divide(F.col("rating_sum"), F.col("ratings")).alias("global_mean"),
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        F.col("users").cast("bigint").alias("users"),
        F.col("rating_sum"),
    )


def deviations(train: DataFrame, users: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Training rows with user_mean and deviation = (r - m_u) / scale(r, m_u).

    Every training row's user is in ``users`` by construction, so a left
    join keeps the same rows as an inner one; written as a left join, the
    training branch carries no inferred filter and stays identical to the
    branch that built ``users``, letting Spark reuse one de-duplication
    exchange for both. A heavy user's rows are spread over several tasks
    (``lookup_join``), using the per-user rating counts already in ``users``.
    """
    joined = lookup_join(train, users.select("user_id", "user_mean"), "user_id", "left",
                         counts=users.select("user_id", "user_ratings"), count_col="user_ratings")
    return joined.withColumn("deviation", normalized_deviation("rating", "user_mean", lo, hi))


def item_table(devs: DataFrame) -> DataFrame:
    """item_id, item_ratings, item_rating_sum, item_mean, deviation_sum, item_deviation."""
    return (devs.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("item_ratings"),
                 F.sum("rating").alias("item_rating_sum"),
                 F.sum("deviation").alias("deviation_sum"))
            .withColumn("item_mean", F.col("item_rating_sum") / F.col("item_ratings"))
            .withColumn("item_deviation", F.col("deviation_sum") / F.col("item_ratings")))


def fit(train: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX) -> RatingModel:
    """Fit the shared model on training rows (user_id, item_id, rating), taken as given."""
    train = train.select("user_id", "item_id", "rating")
    users = user_table(train)
    totals = totals_from_users(users)
    items = item_table(deviations(train, users, lo, hi))
    return RatingModel(totals=totals, users=users, items=items, lo=lo, hi=hi)
