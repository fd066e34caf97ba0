"""Global, per-user and per-item means and how they cluster around the global mean.

All statistics are plain aggregations: Spark combines partial sums and counts
map-side, so a title holding a large share of all ratings costs one partial
row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_CLOSE_THRESHOLD, is_close


def global_mean(valid: DataFrame) -> DataFrame:
    """One row: global_mean (NULL on empty input) and ratings, the rows it covers."""
    return valid.agg(F.avg("rating").alias("global_mean"), F.count(F.lit(1)).alias("ratings"))


def key_means(valid: DataFrame, key: str, mean_name: str) -> DataFrame:
    """Per key: the mean rating and the rating count."""
    return valid.groupBy(key).agg(
        F.avg("rating").alias(mean_name),
        F.count(F.lit(1)).alias("ratings"),
    )


def user_means(valid: DataFrame) -> DataFrame:
    """user_id, user_mean, ratings."""
    return key_means(valid, "user_id", "user_mean")


def item_means(valid: DataFrame) -> DataFrame:
    """item_id, item_mean, ratings."""
    return key_means(valid, "item_id", "item_mean")


def mean_summary(means: DataFrame, mean_col: str, count_name: str) -> DataFrame:
    """One row: min_mean, max_mean, avg_mean (each key weighted equally) and the key count."""
    return means.agg(
        F.min(mean_col).alias("min_mean"),
        F.max(mean_col).alias("max_mean"),
        F.avg(mean_col).alias("avg_mean"),
        F.count(F.lit(1)).alias(count_name),
    )


def close_counts(means: DataFrame, mean_col: str, g: DataFrame, prefix: str,
                 threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    """One row: <prefix>, <prefix>_close and <prefix>_close_ratio for keys whose mean is within t of g.

    ``g`` is a one-row DataFrame with ``global_mean``; it is broadcast, a
    proven single row.
    """
    joined = means.crossJoin(F.broadcast(g.select("global_mean")))
    close = is_close(F.col(mean_col), F.col("global_mean"), threshold)
    return joined.agg(
        F.count(F.lit(1)).alias(prefix),
        F.count_if(close).alias(f"{prefix}_close"),
    ).withColumn(f"{prefix}_close_ratio", F.try_divide(F.col(f"{prefix}_close").cast("double"), F.col(prefix)))


def all_close_flags(valid: DataFrame, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    """Two rows, level 'ratings' and 'means', of users_all_close and items_all_close.

    'ratings' tests the smallest and largest single rating against the
    global mean (so both flags are equal); 'means' tests the smallest and
    largest per-user and per-item means.
    """
    totals = valid.agg(
        F.avg("rating").alias("global_mean"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    users = user_means(valid).agg(F.min("user_mean").alias("u_min"), F.max("user_mean").alias("u_max"))
    items = item_means(valid).agg(F.min("item_mean").alias("i_min"), F.max("item_mean").alias("i_max"))
    one = totals.crossJoin(users).crossJoin(items)
    g = F.col("global_mean")

    def both(lo: str, hi: str):
        return is_close(F.col(lo), g, threshold) & is_close(F.col(hi), g, threshold)

    on_ratings = both("min_rating", "max_rating")
    return one.select(F.explode(F.array(
        F.struct(F.lit("ratings").alias("level"), on_ratings.alias("users_all_close"),
                 on_ratings.alias("items_all_close")),
        F.struct(F.lit("means").alias("level"), both("u_min", "u_max").alias("users_all_close"),
                 both("i_min", "i_max").alias("items_all_close")),
    )).alias("r")).select("r.*")
