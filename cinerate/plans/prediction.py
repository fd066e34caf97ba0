"""Fitting the predictors on ``ratings`` and scoring ``heldout_ratings``.

Every job fits the shared model once (two aggregations of the training rows)
and scores all test rows with one join to the user table and one to the item
table; the five methods are columns of the same scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, smoothed_deviation
from cinerate.operators import evaluate as E
from cinerate.operators import means as M
from cinerate.operators import model as MD
from cinerate.operators.confidence import error_differences
from cinerate.operators.joins import lookup_join
from cinerate.operators.predict import baseline_prediction, require_known_users, score, single_method
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.session import fresh_folder
from cinerate.sources.reports import publish
from cinerate.sources.tables import read_table
from cinerate.sources.versioned import read_current, write_version

PREDICTION_KEEP = ["user_id", "item_id", "rating", "rated_at"]


def scored_heldout(spark: SparkSession, data_dir: str, unknown_user: str = "fail",
                   alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Distinct valid test rows with the five predictions."""
    model = MD.fit(train_rows(spark, data_dir))
    return score(model, test_rows(spark, data_dir), alpha=alpha, unknown_user=unknown_user)


def predict_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row predicted by the training mean; unknown users and items too."""
    g = F.broadcast(M.global_mean(train_rows(spark, data_dir)).select(F.col("global_mean").alias("prediction")))
    return test_rows(spark, data_dir).select(*PREDICTION_KEEP).crossJoin(g)


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's training mean; fails when a test user has no training rating."""
    users = MD.user_table(train_rows(spark, data_dir).select("user_id", "rating")).select(
        "user_id", F.col("user_mean").alias("prediction"))
    joined = lookup_join(test_rows(spark, data_dir).select(*PREDICTION_KEEP), users, "user_id")
    return require_known_users(joined.withColumn("known_user", F.col("prediction").isNotNull())).select(
        *PREDICTION_KEEP, "prediction")


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item's training mean, or the training mean for a cold item; any user."""
    train = train_rows(spark, data_dir).select("user_id", "item_id", "rating")
    items = train.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    totals = F.broadcast(M.global_mean(train).select(F.col("global_mean").alias("_g")))
    joined = lookup_join(test_rows(spark, data_dir).select(*PREDICTION_KEEP), items, "item_id").crossJoin(totals)
    return joined.select(*PREDICTION_KEEP, F.coalesce(F.col("item_mean"), F.col("_g")).alias("prediction"))


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized-deviation baseline; fails on an unknown test user."""
    return single_method(scored_heldout(spark, data_dir), "baseline", PREDICTION_KEEP)


def predict_baseline_smoothed(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """The baseline with smoothed item deviations; fails on an unknown test user."""
    return single_method(scored_heldout(spark, data_dir, alpha=alpha), "baseline_smoothed", PREDICTION_KEEP)


def predict_baseline_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline, predicting the training mean for unknown users and flagging them."""
    scored = scored_heldout(spark, data_dir, unknown_user="global_mean")
    return scored.select(*PREDICTION_KEEP, F.col("pred_baseline").alias("prediction"), "known_user")


def evaluate_predictors(spark: SparkSession, data_dir: str, report_path: str | None = None,
                        alpha: float = DEFAULT_ALPHA, write: bool = True) -> DataFrame:
    """method, mae for the five predictors, written as a JSON report (a fresh folder by default).

    Fails when a test user has no training rating.
    """
    result = E.mae_by_method(scored_heldout(spark, data_dir, alpha=alpha))
    if write:
        return publish(result, report_path or fresh_folder(spark, "predictor-mae-report"))
    return result


def score_heldout_all_methods(spark: SparkSession, data_dir: str, output_path: str | None = None,
                              write: bool = True) -> DataFrame:
    """Every distinct valid test row with all five predictions, written as a new version of the scored table."""
    scored = scored_heldout(spark, data_dir).select(
        "user_id", "item_id", "rating", "rated_at", "received_at",
        "pred_global", "pred_user", "pred_item", "pred_baseline", "pred_smoothed")
    if not write:
        return scored
    output_path = output_path or fresh_folder(spark, "scored-heldout")
    write_version(scored, output_path)
    return read_current(spark, output_path)


def predictions_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions of test rows whose item is in movies, with the stored title."""
    preds = predict_baseline(spark, data_dir)
    movies = read_table(spark, data_dir, "movies").select("item_id", "title")
    return lookup_join(preds, movies, "item_id", "inner").select("user_id", "item_id", "title", "rating",
                                                                 "prediction")


def mae_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test user: test_rows and the baseline's mae; fails on an unknown user."""
    preds = predict_baseline(spark, data_dir)
    return preds.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"))


def mae_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of methods: the difference of their errors, and the range it would have for other viewers of the same kind.

    Fails when a test user has no training rating.
    """
    return error_differences(scored_heldout(spark, data_dir))


def mae_cold_vs_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method and segment ('cold' items without training rows, 'warm' others): test_rows, mae."""
    scored = scored_heldout(spark, data_dir).withColumn(
        "segment", F.when(F.col("cold_item"), F.lit("cold")).otherwise(F.lit("warm")))
    return E.mae_by_group(scored, ["segment"])


def mae_by_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method and true star value: test_rows, mae and bias (mean signed error)."""
    return E.mae_by_group(scored_heldout(spark, data_dir), ["rating"], with_bias=True)


# Grid of smoothing constants tried by tune_smoothing_alpha.
ALPHA_GRID = [0.0, 0.0005, 0.0013, 0.005, 0.02, 0.1, 0.5]


def tune_smoothing_alpha(spark: SparkSession, data_dir: str, grid: list[float] | None = None) -> DataFrame:
    """Held-out mae of the smoothed baseline for each alpha of a grid; ``best`` marks the lowest.

    One fit and one scoring pass serve the whole grid: each alpha is one
    more aggregate column over the same scored rows.
    """
    grid = list(ALPHA_GRID if grid is None else grid)
    model = MD.fit(train_rows(spark, data_dir))
    test = test_rows(spark, data_dir)
    users = model.users.select("user_id", "user_mean")
    items = model.items.select("item_id", "item_ratings", "deviation_sum")
    totals = F.broadcast(model.totals.select(F.col("global_mean").alias("_g"), F.col("users").alias("_u")))
    joined = lookup_join(lookup_join(test, users, "user_id"), items, "item_id").crossJoin(totals)
    joined = require_known_users(joined.withColumn("known_user", F.col("user_mean").isNotNull()))
    aggs = []
    for i, a in enumerate(grid):
        pred = baseline_prediction(F.col("user_mean"), smoothed_deviation("deviation_sum", "item_ratings", "_u", a),
                                   F.col("_g"), model.lo, model.hi)
        aggs.append(F.avg(F.abs(pred - F.col("rating"))).alias(f"mae_{i}"))
    wide = joined.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), F.col(f"mae_{i}").alias("mae")) for i, a in enumerate(grid)
    ])).alias("r")).select("r.*")
    best = rows.orderBy(F.col("mae").asc_nulls_last(), F.col("alpha").asc()).limit(1).select(
        F.col("alpha").alias("_best_alpha"))
    return rows.crossJoin(F.broadcast(best)).select(
        "alpha", "mae", (F.col("alpha") == F.col("_best_alpha")).alias("best"))
