"""Descriptive reports over the ratings, titles and viewers.

Reports that attach catalogue or viewer attributes aggregate the ratings per
item or per user first and join the much smaller aggregate, so the join
never sees the raw rows and a very popular title is a single row by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerate.functions.ratings import RATING_MAX, RATING_MIN, utc_date, utc_month
from cinerate.plans.inputs import train_rows, train_rows_by_pair
from cinerate.sources.tables import read_table

TOP_K = 20
MIN_SUPPORT = 50


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star value: rows and share of all valid rows."""
    counts = train_rows(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "rating", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def item_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (item, star value): number of valid rows."""
    return train_rows(spark, data_dir).groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("rows"))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct items, mean/min/max rating, first and last rating time."""
    return train_rows_by_pair(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("item_id").alias("items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def item_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings, distinct raters, mean rating, first and last rating time."""
    return train_rows_by_pair(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def _item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


def _ranked_with_titles(spark: SparkSession, data_dir: str, best: DataFrame, order) -> DataFrame:
    """Attach stored titles (NULL when absent) to a k-row list and number it 1..k."""
    movies = read_table(spark, data_dir, "movies").select("item_id", "title")
    # ``best`` holds at most k rows, a bound fixed by the caller, so it is sent to the titles and they to it.
    named = movies.join(F.broadcast(best.select("item_id")), "item_id", "left_semi")
    titled = best.join(F.broadcast(named), "item_id", "left")
    w = Window.orderBy(*order)
    return titled.select(F.row_number().over(w).cast("int").alias("rank"),
                         "item_id", "title", "ratings", "mean_rating")


def most_rated_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k items with the most valid ratings (ties by smaller id), with titles and mean rating."""
    order = [F.col("ratings").desc(), F.col("item_id").asc()]
    best = _item_counts(spark, data_dir).orderBy(*order).limit(k)
    return _ranked_with_titles(spark, data_dir, best, order)


def top_rated_items_min_support(spark: SparkSession, data_dir: str, k: int = TOP_K,
                                min_support: int = MIN_SUPPORT) -> DataFrame:
    """The k best mean ratings (rounded to 6 places) among items with at least ``min_support`` ratings."""
    order = [F.round(F.col("mean_rating"), 6).desc(), F.col("ratings").desc(), F.col("item_id").asc()]
    best = (_item_counts(spark, data_dir).where(F.col("ratings") >= min_support)
            .orderBy(*order).limit(k))
    return _ranked_with_titles(spark, data_dir, best, order)


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: valid ratings, items and mean rating (a row counts once per distinct genre of its title)."""
    per_item = train_rows(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    genres = read_table(spark, data_dir, "movies").select(
        "item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    joined = per_item.join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("ratings"),
        F.count_distinct("item_id").alias("items"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def normalized_occupation(c: str = "occupation"):
    """Occupation trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(F.col(c)))


def occupation_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized occupation: viewers with valid rows, valid ratings and mean rating."""
    per_user = train_rows(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    viewers = read_table(spark, data_dir, "viewers").select(
        "user_id", normalized_occupation().alias("occupation"))
    joined = per_user.join(viewers, "user_id")
    return joined.groupBy("occupation").agg(
        F.count_distinct("user_id").alias("viewers"),
        F.sum("n").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of rating time: valid ratings, active users and mean rating."""
    return train_rows(spark, data_dir).groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
    )


def release_year_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year of the rated title (NULL when unknown): items, valid ratings, mean rating."""
    per_item = train_rows(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    years = read_table(spark, data_dir, "movies").select(
        "item_id", F.year("released_on").cast("int").alias("release_year"))
    joined = per_item.join(years, "item_id")
    return joined.groupBy("release_year").agg(
        F.count_distinct("item_id").alias("items"),
        F.sum("n").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def title_key(c: str = "title"):
    """Title with outer white space removed, inner runs collapsed to one blank, Unicode lower case."""
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized title shared by several ids: the ids ascending and their number."""
    movies = read_table(spark, data_dir, "movies").select("item_id", title_key().alias("title_key"))
    return (movies.groupBy("title_key")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .withColumn("copies", F.size("item_ids").cast("bigint"))
            .where(F.col("copies") > 1))


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: all stored rows, rows arriving over an hour late, longest delay in whole seconds."""
    ratings = read_table(spark, data_dir, "ratings")
    lag_us = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return ratings.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_us > F.lit(3600 * 1000000)).alias("late_rows"),
        F.floor(F.max(lag_us) / F.lit(1000000)).cast("bigint").alias("max_lag_seconds"),
    )


HOT_KEYS = 10


def hot_key_report(spark: SparkSession, data_dir: str, top: int = HOT_KEYS) -> DataFrame:
    """The keys holding the largest shares of valid rating rows, per key column.

    key_column ('user_id' or 'item_id'), rank, key, rows and share of all
    distinct valid rows. Shares near or above 1 / (number of tasks) flag
    keys whose joins and windows need splitting.
    """
    valid = train_rows(spark, data_dir)
    total = F.broadcast(valid.agg(F.count(F.lit(1)).alias("_total")))
    parts = []
    for column in ("user_id", "item_id"):
        counts = valid.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        order = [F.col("rows").desc(), F.col("key").asc()]
        best = counts.orderBy(*order).limit(top)
        parts.append(best.crossJoin(total).select(
            F.lit(column).alias("key_column"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "key", "rows", (F.col("rows") / F.col("_total")).alias("share")))
    return parts[0].unionByName(parts[1])


# Strength from which a shift is hardly ever due to chance.
SHIFTED = 5.0

MIDDLE = (RATING_MIN + RATING_MAX) / 2


def shifted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: the day from which its ratings differ most from those before, and whether that is a real shift.

    Every day with ratings but the first splits a title's ratings in two. The strength of a split is the difference of the
    two means, in standard deviations of the title's ratings, times the square root of before * after / all. Ratings are
    summed by day first, so a title never has more rows than days. Titles whose ratings are all equal are left out. Sums are
    of the distance from the middle of the scale, so that turning the scale round changes no strength.
    """
    rating = F.col("rating") - MIDDLE
    days = train_rows(spark, data_dir).groupBy("item_id", utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("sum"), F.min("rating").alias("least"), F.max("rating").alias("most"),
        F.sum(rating * rating).alias("squares"))
    whole = Window.partitionBy("item_id")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(
        "item_id", "day", F.sum("n").over(earlier).alias("before"), F.sum("sum").over(earlier).alias("sum_before"),
        F.sum("n").over(whole).alias("all"), F.sum("sum").over(whole).alias("sum_all"), F.sum("squares").over(whole).alias("squares"),
        (F.min("least").over(whole) < F.max("most").over(whole)).alias("differ"))
    splits = totals.where("differ and before > 0").select(
        "item_id", F.col("day").alias("shift_day"), F.col("before").alias("ratings_before"), (F.col("all") - F.col("before")).alias("ratings_after"),
        (F.col("sum_before") / F.col("before")).alias("from_middle_before"),
        ((F.col("sum_all") - F.col("sum_before")) / (F.col("all") - F.col("before"))).alias("from_middle_after"),
        F.sqrt(F.col("squares") / F.col("all") - F.pow(F.col("sum_all") / F.col("all"), F.lit(2))).alias("deviation"))
    shares = F.col("ratings_before") * F.col("ratings_after") / (F.col("ratings_before") + F.col("ratings_after"))
    splits = splits.select("*", (F.col("from_middle_before") + MIDDLE).alias("mean_before"), (F.col("from_middle_after") + MIDDLE).alias("mean_after"),
                           (F.abs(F.col("from_middle_after") - F.col("from_middle_before")) * F.sqrt(shares) / F.col("deviation")).alias("strength"))
    columns = ("shift_day", "ratings_before", "ratings_after", "mean_before", "mean_after", "strength")
    order = F.struct(F.round("strength", 6), -F.unix_date("shift_day"))
    best = splits.groupBy("item_id").agg(F.max_by(F.struct(*columns), order).alias("best"))
    return best.select("item_id", "best.*", (F.round("best.strength", 6) >= SHIFTED).alias("shifted"))
