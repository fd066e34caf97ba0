"""Scoring a new viewer's unrated titles with the baseline predictor.

The model is fitted on the valid ratings plus the viewer's own rated titles
as a new user. Adding that user changes only three things: the global mean,
the new user's own mean, and the deviations of the titles the viewer rated.
A viewer's candidates are its unrated titles, which it did not rate, so
their deviations come from the existing ratings alone. Hence the item table
is fitted once and shared by every profile, and each profile adds only its
own mean m and its global mean g_P = (sum + sum_P) / (n + n_P):

    prediction = m + d_i * scale(m + d_i, m), or g_P for a title without ratings.

This is exact, not an approximation, and it turns "fit one model per
profile" into one join of all candidates with the item table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.functions.ratings import RATING_MAX, RATING_MIN
from cinerate.operators import model as MD
from cinerate.operators.joins import key_counts, lookup_join
from cinerate.operators.predict import baseline_prediction

DEFAULT_K = 5


def candidate_scores(lines: DataFrame, train: DataFrame, lo: float = RATING_MIN, hi: float = RATING_MAX,
                     restrict_items: bool = False) -> DataFrame:
    """Per (profile_id, item_id) of an unrated line: title and the baseline prediction.

    ``lines`` are well-formed lines of accepted profiles (profile_id,
    item_id, title, rating). ``train`` are the valid rating rows. With
    ``restrict_items`` the deviations are computed only for candidate titles
    (a semi join before the deviation join), which pays off when few
    profiles are scored against a large table.
    """
    train = train.select("user_id", "item_id", "rating")
    users = MD.user_table(train)
    totals = MD.totals_from_users(users).select(
        F.coalesce(F.col("rating_sum"), F.lit(0.0)).alias("_sum"), F.col("ratings").alias("_n"))
    candidates = lines.where(F.col("rating").isNull()).select("profile_id", "item_id", "title")
    rows_for_items = train
    if restrict_items:
        # No distinct(): a semi join needs none, and it would hide that the lines may be broadcast.
        rows_for_items = train.join(candidates.select("item_id"), "item_id", "left_semi")
    items = MD.item_table(MD.deviations(rows_for_items, users, lo, hi)).select("item_id", "item_deviation")
    profiles = lines.where(F.col("rating").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("_pn"), F.sum("rating").alias("_ps"))
    profiles = profiles.crossJoin(F.broadcast(totals)).select(
        "profile_id",
        (F.col("_ps") / F.col("_pn")).alias("_m"),
        ((F.col("_sum") + F.col("_ps")) / (F.col("_n") + F.col("_pn"))).alias("_g"),
    )
    asked = candidates.join(profiles, "profile_id")
    if restrict_items:  # few profiles, so no title is a candidate of many
        scored = asked.join(items, "item_id", "left")
    else:  # a popular title is a candidate of many profiles: spread it over several tasks
        scored = lookup_join(asked, items, "item_id", "left", counts=key_counts(candidates, ["item_id"]))
    return scored.select(
        "profile_id", "item_id", "title",
        baseline_prediction(F.col("_m"), F.col("item_deviation"), F.col("_g"), lo, hi).alias("prediction"),
    )


def ranking_order():
    """Best first: prediction rounded to 6 places descending (float noise cannot reorder ties), then smaller item_id."""
    return [F.round(F.col("prediction"), 6).desc(), F.col("item_id").asc()]


def top_k_per_profile(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """profile_id, rank, item_id, title, prediction for the k best candidates of each profile.

    ``row_number() <= k`` lets Spark keep only k rows per profile in each task
    before the shuffle (a partial window group limit), so a long catalogue
    never concentrates in one task.
    """
    w = Window.partitionBy("profile_id").orderBy(*ranking_order())
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("profile_id", F.col("rank").cast("int").alias("rank"), "item_id", "title", "prediction"))


def top_k(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """rank, item_id, title, prediction for the k best rows (a single profile)."""
    best = scores.orderBy(*ranking_order()).limit(k)
    w = Window.orderBy(*ranking_order())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "prediction")


def append_new_user(train: DataFrame, lines: DataFrame) -> DataFrame:
    """Bag union of rating rows and a profile's rated lines as user max(user_id) + 1."""
    base = train.select("user_id", "item_id", "rating")
    new_id = F.broadcast(base.agg((F.coalesce(F.max("user_id"), F.lit(0)) + 1).alias("user_id")))
    added = lines.where(F.col("rating").isNotNull()).select("item_id", "rating").crossJoin(new_id)
    return base.unionByName(added.select("user_id", "item_id", "rating"))
