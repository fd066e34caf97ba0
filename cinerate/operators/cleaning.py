"""Valid rows of a ratings table and what was set aside.

A rating row is valid iff its rating is not NULL, not NaN and within
[1, 5]. Rows equal in every column are one observation stored twice (a feed
retry), so they count once. Rows of one (user, item) pair that differ in any
column are distinct events (a viewer changed their mind) and all count.

The de-duplication is a shuffle on a hash of the whole row: its key is
spread evenly, unlike a shuffle on a popular title or a heavy viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.functions.ratings import invalid_reason, is_valid_rating, valid_rating_filter


def valid_ratings(ratings: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid rows; with ``distinct`` rows equal in all columns collapse into one."""
    valid = ratings.where(valid_rating_filter("rating"))
    return valid.distinct() if distinct else valid


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows with a ``reason``: 'null', 'nan' or 'out_of_range'."""
    return ratings.where(~is_valid_rating("rating")).withColumn("reason", invalid_reason("rating"))


def _rows_unknown(ratings: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """One row: how many ``ratings`` have a ``key`` that ``known`` lacks.

    Both tables are counted by key together. A join could send all known keys through the driver.
    """
    listed = known.where(F.col(key).isNotNull()).select(key, F.lit(0).alias("_rows"), F.lit(True).alias("_known"))
    keys = ratings.select(key, F.lit(1).alias("_rows"), F.lit(False).alias("_known")).unionByName(listed)
    return (keys.groupBy(key).agg(F.sum("_rows").alias("_rows"), F.max("_known").alias("_known"))
            .agg(F.sum(F.when(~F.col("_known"), F.col("_rows"))).alias(name)))


def quality_report(ratings: DataFrame, table_name: str, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Counts of the kinds of dirt in one rating table (one row).

    rows, null_rating, nan_rating, out_of_range, repeat_rows (rows minus
    distinct rows), repeated_pair_rows (distinct valid rows minus distinct
    valid pairs), unknown_users / unknown_items (ids absent from viewers /
    movies) and late_rows (received more than an hour after rating).
    """
    # Group identical rows first: every later count is a sum over groups.
    grouped = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    r = F.col("rating")
    copies = F.col("_copies")
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("rated_at"))
    row_level = grouped.agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(r.isNull(), copies).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.isnan(r), copies).otherwise(0)).alias("nan_rating"),
        F.sum(F.when(r.isNotNull() & ~F.isnan(r) & ((r < 1) | (r > 5)), copies).otherwise(0)).alias("out_of_range"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeat_rows"),
        F.count_if(is_valid_rating("rating")).alias("_valid_distinct"),
        F.sum(F.when(lag > F.lit(3600 * 1000000), copies).otherwise(0)).alias("late_rows"),
    )
    pairs = (grouped.where(is_valid_rating("rating")).select("user_id", "item_id").distinct()
             .agg(F.count(F.lit(1)).alias("_valid_pairs")))
    unknown = _rows_unknown(ratings, viewers, "user_id", "unknown_users").crossJoin(_rows_unknown(ratings, movies, "item_id", "unknown_items"))
    return row_level.crossJoin(pairs).crossJoin(unknown).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_rating"), F.lit(0)).cast("bigint").alias("null_rating"),
        F.coalesce(F.col("nan_rating"), F.lit(0)).cast("bigint").alias("nan_rating"),
        F.coalesce(F.col("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.coalesce(F.col("repeat_rows"), F.lit(0)).cast("bigint").alias("repeat_rows"),
        (F.col("_valid_distinct") - F.col("_valid_pairs")).cast("bigint").alias("repeated_pair_rows"),
        F.coalesce(F.col("unknown_users"), F.lit(0)).cast("bigint").alias("unknown_users"),
        F.coalesce(F.col("unknown_items"), F.lit(0)).cast("bigint").alias("unknown_items"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
