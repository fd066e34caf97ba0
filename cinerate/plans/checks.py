"""Data checks over the rating tables, each returning counts and ``passed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerate.operators import checks as C
from cinerate.operators import model as MD
from cinerate.operators.cleaning import quality_report
from cinerate.operators.predict import score, single_method
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.sources.tables import read_table

# Ratings in a full export.
EXPORTED_RATINGS = 100_000


def check_row_count(spark: SparkSession, data_dir: str, table: str = "ratings",
                    expected: int = EXPORTED_RATINGS) -> DataFrame:
    """One row: table_name, rows (every value of every stored row is read), expected, passed."""
    return C.row_count(read_table(spark, data_dir, table), table, expected)


def check_user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_coverage(train_rows(spark, data_dir), test_rows(spark, data_dir))


def uncovered_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.uncovered_users(train_rows(spark, data_dir), test_rows(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviations within [-1, 1] and baseline predictions within [1, 5], with 1e-9 slack.

    Test rows of users unknown to training are left out here rather than failing.
    """
    train = train_rows(spark, data_dir)
    model = MD.fit(train)
    devs = MD.deviations(train, model.users)
    scored = score(model, test_rows(spark, data_dir), unknown_user="global_mean").where("known_user")
    preds = single_method(scored, "baseline", ["user_id"])
    return C.ranges(devs, preds)


def check_unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.unique_pairs(train_rows(spark, data_dir))


def check_join_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(spark, data_dir)
    return C.join_preservation(train, MD.deviations(train, MD.user_table(train)))


def check_cold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cold_items(train_rows(spark, data_dir), test_rows(spark, data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rating table counting nulls, NaNs, out-of-range values, repeats, unknown ids and late rows."""
    movies = read_table(spark, data_dir, "movies")
    viewers = read_table(spark, data_dir, "viewers")
    parts = [quality_report(read_table(spark, data_dir, t), t, movies, viewers)
             for t in ("ratings", "heldout_ratings")]
    return parts[0].unionByName(parts[1])
