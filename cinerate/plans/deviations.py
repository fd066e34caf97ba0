"""Normalized deviations of training ratings and their per-item averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, smoothed_deviation
from cinerate.operators import model as MD
from cinerate.plans.inputs import train_rows


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct valid row: user_id, item_id, rating, rated_at, user_mean, deviation."""
    train = train_rows(spark, data_dir)
    users = MD.user_table(train)
    return MD.deviations(train, users).select(
        "user_id", "item_id", "rating", "rated_at", "user_mean", "deviation")


def item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings, deviation_sum and item_deviation = deviation_sum / ratings."""
    model = MD.fit(train_rows(spark, data_dir))
    return model.items.select(F.col("item_id"), F.col("item_ratings").alias("ratings"),
                              "deviation_sum", "item_deviation")


def smoothed_item_deviations(spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Per item: ratings, deviation_sum and (deviation_sum + alpha) / (ratings + U * alpha)."""
    model = MD.fit(train_rows(spark, data_dir))
    users = F.broadcast(model.totals.select(F.col("users").alias("_users")))
    return model.items.crossJoin(users).select(
        F.col("item_id"), F.col("item_ratings").alias("ratings"), "deviation_sum",
        smoothed_deviation("deviation_sum", "item_ratings", "_users", alpha).alias("smoothed_deviation"))
