"""Training and test inputs read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.operators.cleaning import valid_ratings
from cinerate.sources.tables import read_table, table_bytes

# Bytes of a stored ratings table that one task should group: some hundred thousand rows.
BYTES_PER_TASK = 8 << 20


def _keyed(ratings: DataFrame) -> DataFrame:
    # Rating tables never hold NULL ids. Stating it up front gives every branch
    # of a plan the same filters (joins would otherwise infer them on some
    # branches only), so Spark reuses one de-duplication shuffle for all of them.
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rows of ``ratings``."""
    return valid_ratings(_keyed(read_table(spark, data_dir, "ratings")))


def tasks_for_ratings(spark: SparkSession, data_dir: str, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """How many tasks the stored ratings need if each gets about ``bytes_per_task`` of them."""
    return -(-table_bytes(spark, data_dir, "ratings") // bytes_per_task)


def train_rows_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_rows`` for reports that hold every pair of viewer and title in memory while they count.

    A large table is dealt to as many tasks as it needs, so that none has to hold more as the table grows.
    """
    ratings = _keyed(read_table(spark, data_dir, "ratings"))
    tasks = tasks_for_ratings(spark, data_dir)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        ratings = ratings.repartition(tasks, "user_id", "item_id")
    return valid_ratings(ratings)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid rows of ``heldout_ratings``."""
    return valid_ratings(_keyed(read_table(spark, data_dir, "heldout_ratings")))
