"""Single steps of the rating jobs, exposed as jobs for inspecting intermediate results.

Each function runs one step (a projection, a join, a scalar rule, a summary)
over the tables of a data folder, exactly as the end-to-end jobs use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import denormalize as denormalize_expr
from cinerate.functions.ratings import rating_scale as scale_expr
from cinerate.operators import model as MD
from cinerate.operators import means as M
from cinerate.operators import profiles as PR
from cinerate.operators import recommend as RC
from cinerate.operators.joins import lookup_join
from cinerate.operators.predict import require_known_users
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.plans.prediction import predict_baseline
from cinerate.plans.recommendation import accepted_lines, first_accepted_profile
from cinerate.plans.timing import duration_ratio as ratio_of_means
from cinerate.plans.timing import duration_stats as stats_of_durations
from cinerate.sources.tables import read_table


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, rating) of every distinct valid rating row."""
    return train_rows(spark, data_dir).select("user_id", "rating")


def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, rating) of every distinct valid rating row."""
    return train_rows(spark, data_dir).select("item_id", "rating")


def _profile_lines(spark: SparkSession, data_dir: str, profile_id: int | None) -> DataFrame:
    if profile_id is None:
        profile_id = first_accepted_profile(spark, data_dir)
    return accepted_lines(spark, data_dir, profile_id)


def _new_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return F.broadcast(train_rows(spark, data_dir).agg(
        (F.coalesce(F.max("user_id"), F.lit(0)) + 1).alias("user_id")))


def personal_ratings(spark: SparkSession, data_dir: str, profile_id: int | None = None) -> DataFrame:
    """A profile's rated lines as rating rows of the new user max(user_id) + 1."""
    lines = _profile_lines(spark, data_dir, profile_id).where(F.col("rating").isNotNull())
    return lines.crossJoin(_new_user_id(spark, data_dir)).select("user_id", "item_id", "rating")


def candidate_items(spark: SparkSession, data_dir: str, profile_id: int | None = None) -> DataFrame:
    """A profile's unrated lines, the (new user, item) pairs to score, with their titles."""
    lines = _profile_lines(spark, data_dir, profile_id).where(F.col("rating").isNull())
    return lines.crossJoin(_new_user_id(spark, data_dir)).select("user_id", "item_id", "title")


def mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """level ('users', 'items'), min_mean, max_mean, avg_mean and keys: spread of the per-key means."""
    valid = train_rows(spark, data_dir)
    users = M.mean_summary(M.user_means(valid), "user_mean", "keys").withColumn("level", F.lit("users"))
    items = M.mean_summary(M.item_means(valid), "item_mean", "keys").withColumn("level", F.lit("items"))
    return users.unionByName(items).select("level", "min_mean", "max_mean", "avg_mean", "keys")


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (session_id, method): runs, min_us, max_us, mean_us and population stddev_us."""
    return stats_of_durations(read_table(spark, data_dir, "method_timings"))


def duration_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: mean duration of the baseline method over that of the global method."""
    stats = stats_of_durations(read_table(spark, data_dir, "method_timings"))
    return ratio_of_means(stats).withColumnRenamed("ratio", "baseline_to_global")


def join_train_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their user's mean: user_id, item_id, rating, user_mean."""
    train = train_rows(spark, data_dir).select("user_id", "item_id", "rating")
    users = MD.user_table(train)
    return lookup_join(train, users.select("user_id", "user_mean"), "user_id",
                       counts=users.select("user_id", "user_ratings"), count_col="user_ratings")


def rating_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with user_mean and the room to the end of the scale the rating points to."""
    return join_train_user_mean(spark, data_dir).withColumn("scale", scale_expr("rating", "user_mean"))


def join_test_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with their user's training mean; fails when a test user has no training rating."""
    users = MD.user_table(train_rows(spark, data_dir).select("user_id", "rating")).select("user_id", "user_mean")
    joined = lookup_join(test_rows(spark, data_dir).select("user_id", "item_id", "rating"), users, "user_id")
    return require_known_users(joined.withColumn("known_user", F.col("user_mean").isNotNull())).drop("known_user")


def join_test_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with their title's training mean, NULL for a title without training ratings."""
    items = train_rows(spark, data_dir).groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    return lookup_join(test_rows(spark, data_dir).select("user_id", "item_id", "rating"), items, "item_id").select(
        "user_id", "item_id", "rating", "item_mean")


def join_item_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with user_mean and item_deviation (NULL for a cold title); fails on an unknown user."""
    model = MD.fit(train_rows(spark, data_dir))
    with_user = join_test_user_mean(spark, data_dir)
    return lookup_join(with_user, model.items.select("item_id", "item_deviation"), "item_id").select(
        "user_id", "item_id", "rating", "user_mean", "item_deviation")


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with user_mean, item_deviation, the training mean and the mapped-back prediction."""
    g = F.broadcast(M.global_mean(train_rows(spark, data_dir)).select("global_mean"))
    rows = join_item_deviation(spark, data_dir).crossJoin(g)
    return rows.withColumn("prediction", F.coalesce(denormalize_expr("user_mean", "item_deviation"),
                                                    F.col("global_mean")))


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions per (user, item) paired with the actual test ratings of that pair.

    Predictions are made per distinct pair and joined back on (user_id,
    item_id), so a pair rated twice in the test set gets one prediction per
    rating rather than a product of both.
    """
    preds = predict_baseline(spark, data_dir).select("user_id", "item_id", "prediction").distinct()
    actual = test_rows(spark, data_dir).select("user_id", "item_id", "rating")
    return actual.join(preds, ["user_id", "item_id"]).select("user_id", "item_id", "rating", "prediction")


def top_k(spark: SparkSession, data_dir: str, profile_id: int | None = None, k: int = RC.DEFAULT_K) -> DataFrame:
    """The k best candidate titles of a profile: rank, item_id, title, prediction."""
    lines = _profile_lines(spark, data_dir, profile_id)
    return RC.top_k(RC.candidate_scores(lines, train_rows(spark, data_dir), restrict_items=True), k)
