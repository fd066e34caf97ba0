"""Learning what viewers think of genres and decades, and scoring titles that nobody has rated with the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import new_titles as NT
from cinerate.plans.inputs import tasks_for_ratings, test_rows, train_rows
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table


# Bytes of the stored ratings that one task sums by viewer, genre and decade.
BYTES_PER_TASK = 4 << 20


def learn_genre_tastes(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Learn from ``ratings`` and ``movies`` and store the model's two tables in the new folder ``model_path``."""
    tasks = tasks_for_ratings(spark, data_dir, BYTES_PER_TASK)
    titles, viewers = NT.learn(train_rows(spark, data_dir), read_table(spark, data_dir, "movies"),
                               tasks if tasks > spark.sparkContext.defaultParallelism else None)
    titles.write.parquet(f"{model_path}/titles")
    viewers.write.parquet(f"{model_path}/viewers")


def score_new_titles(spark: SparkSession, rows: DataFrame, movies: DataFrame, model_path: str) -> DataFrame:
    """``rows`` (user_id, item_id and more) with the predictions of a stored model; ``movies`` may be newer than the model."""
    return NT.predict(rows, movies, spark.read.parquet(f"{model_path}/titles"), spark.read.parquet(f"{model_path}/viewers"))


def predict_cold_titles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn and store the model, then predict every distinct valid held-out rating of a title without training ratings."""
    model_path = model_path or fresh_folder(spark, "genre-tastes")
    learn_genre_tastes(spark, data_dir, model_path)
    rated = train_rows(spark, data_dir).select("item_id").distinct()
    cold = test_rows(spark, data_dir).join(rated, "item_id", "left_anti").select("user_id", "item_id", "rating", "rated_at")
    return score_new_titles(spark, cold, read_table(spark, data_dir, "movies"), model_path)
