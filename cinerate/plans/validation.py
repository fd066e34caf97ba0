"""Cross-validated and time-split evaluation of the five predictors.

Cross-validation fits five models in one plan. A user's training mean for
fold f is its total minus its fold-f part, so one aggregation by user gives
all five user tables. Each training row then contributes its normalized
deviation to the four folds it trains (an in-stage explode right after one
join on user), and one aggregation by (item, fold) gives all five item
tables. Test rows of fold f are looked up in fold f's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import (DEFAULT_ALPHA, RATING_MAX, RATING_MIN, normalized_deviation,
                                        smoothed_deviation, utc_date)
from cinerate.operators import evaluate as E
from cinerate.operators import model as MD
from cinerate.operators.joins import lookup_join
from cinerate.operators.known_then import score_as_known_then
from cinerate.operators.predict import METHODS, PREDICTION_COLUMNS, baseline_prediction, score
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.session import fresh_folder

FOLDS = 5


def fold_of(user_id: str = "user_id", item_id: str = "item_id", folds: int = FOLDS):
    """Deterministic fold: (user_id + 2 * item_id) mod folds, non-negative."""
    return F.pmod(F.col(user_id) + F.lit(2) * F.col(item_id), F.lit(folds)).cast("int")


def cross_validated_scores(rows: DataFrame, folds: int = FOLDS, alpha: float = DEFAULT_ALPHA,
                           lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """Every row scored by the five methods fitted on the other folds.

    Columns: fold, rating and the five prediction columns. A test row whose
    user has no row in the other folds is predicted by that fold's training
    mean in every method.
    """
    rows = rows.select("user_id", "item_id", "rating").withColumn("fold", fold_of(folds=folds))
    f = F.col("fold")
    users = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("rating").alias("s_all"),
        *[F.count_if(f == k).alias(f"n_{k}") for k in range(folds)],
        *[F.coalesce(F.sum(F.when(f == k, F.col("rating"))), F.lit(0.0)).alias(f"s_{k}") for k in range(folds)],
    )
    # Per user, the training count, sum and mean of every fold (fold k trains on the rows outside k).
    user_folds = users.select(
        "user_id", "n_all",
        F.array(*[F.struct(
            (F.col("n_all") - F.col(f"n_{k}")).alias("n"),
            (F.col("s_all") - F.col(f"s_{k}")).alias("s"),
            F.try_divide(F.col("s_all") - F.col(f"s_{k}"), (F.col("n_all") - F.col(f"n_{k}")).cast("double"))
            .alias("m"),
        ) for k in range(folds)]).alias("per_fold"),
    )
    # One row per fold: training mean g and distinct training users U.
    totals = users.agg(
        F.sum("n_all").alias("n_all"), F.sum("s_all").alias("s_all"),
        *[F.sum(f"n_{k}").alias(f"n_{k}") for k in range(folds)],
        *[F.sum(f"s_{k}").alias(f"s_{k}") for k in range(folds)],
        *[F.count_if(F.col("n_all") > F.col(f"n_{k}")).alias(f"u_{k}") for k in range(folds)],
    ).select(F.explode(F.array(*[F.struct(
        F.lit(k).alias("fold"),
        F.try_divide(F.col("s_all") - F.col(f"s_{k}"), (F.col("n_all") - F.col(f"n_{k}")).cast("double"))
        .alias("_g"),
        F.col(f"u_{k}").alias("_users"),
    ) for k in range(folds)])).alias("t")).select("t.*")

    # One viewer may hold a large share of the rows: spread it using the per-user counts.
    joined = lookup_join(rows, user_folds.drop("n_all"), "user_id", "inner",
                         counts=user_folds.select("user_id", "n_all"), count_col="n_all")
    # Training contributions: each row feeds the folds other than its own.
    contrib = (joined
               .select("item_id", "rating", F.col("fold").alias("own_fold"),
                       F.posexplode("per_fold").alias("fold", "u"))
               .where(F.col("fold") != F.col("own_fold"))
               .withColumn("deviation", normalized_deviation(F.col("rating"), F.col("u.m"), lo, hi)))
    items = contrib.groupBy("item_id", "fold").agg(
        F.count(F.lit(1)).alias("item_ratings"),
        F.sum("rating").alias("item_rating_sum"),
        F.sum("deviation").alias("deviation_sum"),
    ).select("item_id", "fold", "item_ratings", "deviation_sum",
             (F.col("item_rating_sum") / F.col("item_ratings")).alias("item_mean"),
             (F.col("deviation_sum") / F.col("item_ratings")).alias("item_deviation"))
    tests = joined.select("user_id", "item_id", "rating", "fold",
                          F.element_at("per_fold", F.col("fold") + 1).getField("m").alias("user_mean"))
    scored = (lookup_join(tests, items, ["item_id", "fold"], "left")
              .join(F.broadcast(totals), "fold"))
    g = F.col("_g")
    m = F.col("user_mean")
    known = m.isNotNull()
    smoothed = smoothed_deviation("deviation_sum", "item_ratings", "_users", alpha)

    def for_known(c):
        return F.when(known, c).otherwise(g)

    return scored.select(
        "fold", "rating",
        g.alias("pred_global"),
        for_known(m).alias("pred_user"),
        for_known(F.coalesce(F.col("item_mean"), g)).alias("pred_item"),
        baseline_prediction(m, F.col("item_deviation"), g, lo, hi).alias("pred_baseline"),
        baseline_prediction(m, smoothed, g, lo, hi).alias("pred_smoothed"),
    )


def cross_validated_mae(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Per (fold, method): test_rows and mae of five-fold cross-validation over the valid ratings."""
    scored = cross_validated_scores(train_rows(spark, data_dir), folds)
    return E.mae_by_group(scored, ["fold"]).select("fold", "method", "test_rows", "mae")


# Default cut-off between training and test periods for the time-split evaluation.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def evaluate_predictors_by_time(spark: SparkSession, data_dir: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Train on ratings made before ``cutoff``, test on held-out ratings made at or after it.

    Per method: test_rows, unknown_users (distinct test users without
    training rows, predicted by the training mean in every method) and mae.
    """
    c = F.lit(cutoff).cast("timestamp")
    train = train_rows(spark, data_dir).where(F.col("rated_at") < c)
    test = test_rows(spark, data_dir).where(F.col("rated_at") >= c)
    scored = score(MD.fit(train), test, unknown_user="global_mean")
    wide = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_distinct(F.when(~F.col("known_user"), F.col("user_id"))).alias("unknown_users"),
        *[F.avg(F.abs(F.col(PREDICTION_COLUMNS[mt]) - F.col("rating"))).alias(f"mae_{i}")
          for i, mt in enumerate(METHODS)],
    )
    return wide.select(F.explode(F.array(*[F.struct(
        F.lit(mt).alias("method"), F.col("test_rows"), F.col("unknown_users"), F.col(f"mae_{i}").alias("mae"))
        for i, mt in enumerate(METHODS)])).alias("r")).select("r.*")


def evaluate_as_known_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and method: the error of predictions made only from ratings received before each held-out rating.

    Columns: year (UTC, of the held-out rating), method, test_rows, unknown_users (test rows whose user had no known rating
    yet; every method predicts the mean for them) and mae. Held-out ratings before which nothing was known are left out.
    """
    folder = fresh_folder(spark, "known-then")
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    train.select("user_id", "item_id", "rating", "received_at").write.parquet(f"{folder}/train")
    test.select("user_id", "item_id", "rating", "rated_at").write.parquet(f"{folder}/test")
    scored = score_as_known_then(spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/test"))
    wide = scored.groupBy(F.year(utc_date("rated_at")).alias("year")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(~F.col("known_user")).alias("unknown_users"),
        *(F.avg(F.abs(F.col(PREDICTION_COLUMNS[method]) - F.col("rating"))).alias(method) for method in METHODS))
    errors = F.array(*(F.struct(F.lit(method).alias("method"), F.col(method).alias("mae")) for method in METHODS))
    return wide.select("year", "test_rows", "unknown_users", F.explode(errors).alias("of")).select(
        "year", "of.method", "test_rows", "unknown_users", "of.mae")
