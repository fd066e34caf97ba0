"""Data checks that return counts and a ``passed`` flag.

Each check is a small aggregation plan. ``require_*`` helpers run a check as
a job and raise when it fails, for pipelines that must stop on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.ratings import RATING_MAX, RATING_MIN
from cinerate.operators.joins import lookup_join

RANGE_SLACK = 1e-9


class CheckFailed(RuntimeError):
    """Raised by ``require_*`` helpers when input breaks an invariant."""


def row_count(df: DataFrame, table_name: str, expected: int | None) -> DataFrame:
    """One row: table_name, rows, expected, passed.

    Every column of every row is read (a hash over all columns is counted),
    so an unreadable value fails the job; a plain ``count()`` would let the
    scan skip the columns.
    """
    return df.agg(F.count(F.xxhash64(*[F.col(c) for c in df.columns])).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(expected).cast("bigint").alias("expected"),
        (F.col("rows") == F.lit(expected).cast("bigint")).alias("passed"),
    )


def require_row_count(df: DataFrame, table_name: str, expected: int) -> None:
    row = row_count(df, table_name, expected).first()
    if not row["passed"]:
        raise CheckFailed(f"{table_name} has {row['rows']} rows, expected {expected}")


def user_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: test_rows, uncovered_rows, uncovered_users, passed (no uncovered row)."""
    train_users = train.select("user_id").distinct().withColumn("_covered", F.lit(True))
    # One row per user before the join, so that a viewer with many rows is no heavier than another.
    joined = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows")).join(train_users, "user_id", "left")
    uncovered = F.col("_covered").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum(F.when(uncovered, F.col("_rows"))), F.lit(0)).alias("uncovered_rows"),
        F.count_distinct(F.when(uncovered, F.col("user_id"))).alias("uncovered_users"),
    ).withColumn("passed", F.col("uncovered_rows") == 0)


def uncovered_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per test user without training rows: test_rows and first_rated_at."""
    train_users = train.select("user_id").distinct().withColumn("_covered", F.lit(True))
    return (lookup_join(test, train_users, "user_id", "left").where(F.col("_covered").isNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.min("rated_at").alias("first_rated_at")))


def out_of_range(c: str, lo: float, hi: float, slack: float = RANGE_SLACK):
    v = F.col(c)
    return (v < F.lit(lo - slack)) | (v > F.lit(hi + slack))


def ranges(deviations: DataFrame, predictions: DataFrame,
           lo: float = RATING_MIN, hi: float = RATING_MAX) -> DataFrame:
    """One row: deviations, deviations_out, predictions, predictions_out, passed."""
    d = deviations.agg(F.count(F.lit(1)).alias("deviations"),
                       F.count_if(out_of_range("deviation", -1.0, 1.0)).alias("deviations_out"))
    p = predictions.agg(F.count(F.lit(1)).alias("predictions"),
                        F.count_if(out_of_range("prediction", lo, hi)).alias("predictions_out"))
    return d.crossJoin(p).withColumn("passed", (F.col("deviations_out") == 0) & (F.col("predictions_out") == 0))


def unique_pairs(valid: DataFrame) -> DataFrame:
    """One row: rows, pairs, repeated_pairs (pairs on more than one row), passed (rows = pairs)."""
    per_pair = valid.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"),
    ).withColumn("passed", F.col("rows") == F.col("pairs"))


def join_preservation(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, items_before, items_after, passed (both equal)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("item_id").alias("items_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), F.count_distinct("item_id").alias("items_after"))
    return b.crossJoin(a).select(
        "rows_before", "rows_after", "items_before", "items_after",
        ((F.col("rows_before") == F.col("rows_after")) & (F.col("items_before") == F.col("items_after")))
        .alias("passed"))


def cold_items(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: test_rows, warm_rows, cold_rows, cold_items, passed (warm + cold = test)."""
    train_items = train.select("item_id").distinct().withColumn("_warm", F.lit(True))
    joined = test.groupBy("item_id").agg(F.count(F.lit(1)).alias("_rows")).join(train_items, "item_id", "left")
    cold = F.col("_warm").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum(F.when(~cold, F.col("_rows"))), F.lit(0)).alias("warm_rows"),
        F.coalesce(F.sum(F.when(cold, F.col("_rows"))), F.lit(0)).alias("cold_rows"),
        F.count_distinct(F.when(cold, F.col("item_id"))).alias("cold_items"),
    ).withColumn("passed", F.col("warm_rows") + F.col("cold_rows") == F.col("test_rows"))
