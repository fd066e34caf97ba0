"""Describing the ratings: global, per-user and per-item means and their spread.

``rating_statistics`` is the whole description as one row, computed in a
single plan: one pass de-duplicates the valid rows, the per-user and per-item
means are two aggregations of it, and the summaries are one-row aggregates
combined with broadcast cross joins of single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_CLOSE_THRESHOLD, is_close
from cinerate.operators import means as M
from cinerate.operators.checks import require_row_count
from cinerate.plans.inputs import train_rows
from cinerate.sources.reports import publish
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table

REPORT_FIELDS = [
    "global_mean", "user_mean_min", "user_mean_max", "user_mean_avg", "users_all_close", "users_close_ratio",
    "item_mean_min", "item_mean_max", "item_mean_avg", "items_all_close", "items_close_ratio",
]


def statistics_row(valid: DataFrame, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    """The eleven statistics of valid (distinct) rating rows as one row.

    The all-close flags test the smallest and largest single rating against
    the global mean, so the user and item flags are always equal.
    """
    totals = valid.agg(
        F.avg("rating").alias("global_mean"),
        F.min("rating").alias("_min_rating"),
        F.max("rating").alias("_max_rating"),
    )
    g_only = totals.select("global_mean")

    def side(means: DataFrame, mean_col: str, prefix: str) -> DataFrame:
        joined = means.crossJoin(F.broadcast(g_only))
        return joined.agg(
            F.min(mean_col).alias(f"{prefix}_mean_min"),
            F.max(mean_col).alias(f"{prefix}_mean_max"),
            F.avg(mean_col).alias(f"{prefix}_mean_avg"),
            F.try_divide(F.count_if(is_close(F.col(mean_col), F.col("global_mean"), threshold)).cast("double"),
                         F.count(F.lit(1)).cast("double")).alias(f"{prefix}s_close_ratio"),
        )

    users = side(M.user_means(valid), "user_mean", "user")
    items = side(M.item_means(valid), "item_mean", "item")
    g = F.col("global_mean")
    flag = is_close(F.col("_min_rating"), g, threshold) & is_close(F.col("_max_rating"), g, threshold)
    return (totals.crossJoin(users).crossJoin(items)
            .withColumn("users_all_close", flag)
            .withColumn("items_all_close", flag)
            .select(*REPORT_FIELDS))


def nested_report(stats: DataFrame) -> DataFrame:
    """The statistics row as a nested record: global mean, then a users and an items block."""
    def block(prefix: str, plural: str):
        return F.struct(
            F.col(f"{prefix}_mean_min").alias("min"),
            F.col(f"{prefix}_mean_max").alias("max"),
            F.col(f"{prefix}_mean_avg").alias("average"),
            F.col(f"{plural}_all_close").alias("all_close"),
            F.col(f"{plural}_close_ratio").alias("close_ratio"),
        )
    return stats.select(
        F.col("global_mean"),
        block("user", "users").alias("users"),
        block("item", "items").alias("items"),
    )


def rating_statistics(spark: SparkSession, data_dir: str, report_path: str | None = None,
                      expected_rows: int | None = None, threshold: float = DEFAULT_CLOSE_THRESHOLD,
                      write: bool = True) -> DataFrame:
    """Describe ``ratings`` and write the nested JSON report as a new version at ``report_path``.

    With ``expected_rows`` the stored row count of ``ratings`` is checked
    first (every value read) and a mismatch stops the job. Without a report
    path a fresh folder under the checkpoint folder is used; ``write=False``
    only computes.
    """
    if expected_rows is not None:
        require_row_count(read_table(spark, data_dir, "ratings"), "ratings", expected_rows)
    stats = statistics_row(train_rows(spark, data_dir), threshold)
    if write:
        return flatten_report(publish(nested_report(stats), report_path or fresh_folder(spark, "statistics-report")))
    return stats


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """global_mean and the number of valid rows it covers."""
    return M.global_mean(train_rows(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.user_means(train_rows(spark, data_dir))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.item_means(train_rows(spark, data_dir))


def user_mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_summary(M.user_means(train_rows(spark, data_dir)), "user_mean", "users")


def item_mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_summary(M.item_means(train_rows(spark, data_dir)), "item_mean", "items")


def all_close_flags(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    return M.all_close_flags(train_rows(spark, data_dir), threshold)


def close_ratios(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    valid = train_rows(spark, data_dir)
    g = M.global_mean(valid)
    users = M.close_counts(M.user_means(valid), "user_mean", g, "users", threshold)
    items = M.close_counts(M.item_means(valid), "item_mean", g, "items", threshold)
    return users.crossJoin(items).select(
        "users", "users_close", "users_close_ratio", "items", "items_close", "items_close_ratio")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and items among valid rows (repeats do not matter)."""
    from cinerate.operators.cleaning import valid_ratings
    valid = valid_ratings(read_table(spark, data_dir, "ratings"), distinct=False)
    return valid.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("item_id").alias("items"))


def flatten_report(nested: DataFrame) -> DataFrame:
    """The nested statistics report as one flat row with the statistics' column names."""
    return nested.select(
        "global_mean",
        F.col("users.min").alias("user_mean_min"), F.col("users.max").alias("user_mean_max"),
        F.col("users.average").alias("user_mean_avg"), F.col("users.all_close").alias("users_all_close"),
        F.col("users.close_ratio").alias("users_close_ratio"),
        F.col("items.min").alias("item_mean_min"), F.col("items.max").alias("item_mean_max"),
        F.col("items.average").alias("item_mean_avg"), F.col("items.all_close").alias("items_all_close"),
        F.col("items.close_ratio").alias("items_close_ratio"),
    )


def report_round_trip(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Write the statistics as a nested JSON report and read the current report back as one flat row."""
    return rating_statistics(spark, data_dir, report_path=report_path)
