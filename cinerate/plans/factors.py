"""Learning tastes and traits from the training ratings, and scoring with the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import factors as FA
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.session import fresh_folder

MODEL_TABLES = ("totals", "viewers", "titles")


def learn_factors(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Learn from ``ratings`` and store the model's three tables in the new folder ``model_path``."""
    for name, table in zip(MODEL_TABLES, FA.learn(train_rows(spark, data_dir))):
        table.write.parquet(f"{model_path}/{name}")


def score_with_factors(spark: SparkSession, rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` (user_id, item_id and more) with the predictions of a stored model."""
    return FA.predict(rows, *(spark.read.parquet(f"{model_path}/{name}") for name in MODEL_TABLES))


def predict_by_learned_factors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn and store the model, then predict every distinct valid held-out rating with it."""
    model_path = model_path or fresh_folder(spark, "rating-factors")
    learn_factors(spark, data_dir, model_path)
    rows = test_rows(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    return score_with_factors(spark, rows, model_path)
