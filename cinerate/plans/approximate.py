"""Approximate aggregates for dashboards: bounded-memory sketches in the aggregation.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so the 5% tolerance is several standard
deviations wide. Quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``) whose rank error is 1 / accuracy. Both are
mergeable partial aggregates: each task keeps a fixed-size sketch per group
and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import utc_month
from cinerate.operators.cleaning import valid_ratings
from cinerate.operators.means import user_means
from cinerate.plans.inputs import train_rows
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table

DISTINCT_RSD = 0.01

# Size of a per-title sketch: an error of about 0.8%, and few bytes while a title has few raters.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
TOP_K = 20

# Items that the sketch of the most rated ones tracks: an estimate is off by less than 0.05% of all ratings.
TRACKED_ITEMS = 10_000


def _valid_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts are unchanged by repeated rows, so no de-duplication shuffle is needed.
    return valid_ratings(read_table(spark, data_dir, "ratings"), distinct=False)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and items among valid rows."""
    return _valid_with_repeats(spark, data_dir).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).alias("items"),
    )


def approx_user_mean_quantiles(spark: SparkSession, data_dir: str, quantiles: list[float] | None = None) -> DataFrame:
    """p, value: approximate quantiles of the per-user mean ratings."""
    qs = list(QUANTILES if quantiles is None else quantiles)
    means = user_means(train_rows(spark, data_dir))
    values = means.agg(F.percentile_approx("user_mean", qs, QUANTILE_ACCURACY).alias("v"))
    return values.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("p"), F.col("v").alias("value"))).alias("r")).select(
        F.col("r.p").alias("p"), F.col("r.value").alias("value"))


def approx_item_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: exact valid rating count and an approximate median rating."""
    return train_rows(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_rating"),
    )


def approx_most_rated_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most rated items with estimated counts, from a sketch that tracks ``TRACKED_ITEMS`` items whatever their number."""
    top = train_rows(spark, data_dir).agg(F.expr(f"approx_top_k(item_id, {k}, {TRACKED_ITEMS})").alias("top"))
    return top.select(F.explode("top").alias("of")).select(F.col("of.item").alias("item_id"), F.col("of.count").alias("est_ratings"))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: exact distinct valid rows and estimated distinct users."""
    return train_rows(spark, data_dir).groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
    )


def approx_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: estimated distinct raters among valid rows."""
    return _valid_with_repeats(spark, data_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).alias("raters"))


# A month's sketch keeps up to 2 ** this many viewers; months with fewer are counted exactly.
MONTH_SKETCH_LG_K = 14


def store_monthly_viewers(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write ``month, viewers``, a sketch of the viewers with a valid rating in each UTC month, to the new folder ``path``."""
    sketches = _valid_with_repeats(spark, data_dir).groupBy(utc_month("rated_at").alias("month")).agg(
        F.theta_sketch_agg("user_id", MONTH_SKETCH_LG_K).alias("viewers"))
    sketches.write.parquet(path)


def returning_viewers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per pair of months: how many viewers were active in each and in both, from stored sketches alone.

    The sketches can be intersected, so any two months compare without their ratings. ``path`` may name sketches that
    ``store_monthly_viewers`` wrote before.
    """
    if path is None:
        path = fresh_folder(spark, "monthly-viewers")
        store_monthly_viewers(spark, data_dir, path)
    months = spark.read.schema("month date, viewers binary").parquet(path)
    later = months.select(F.col("month").alias("later_month"), F.col("viewers").alias("later"))
    return months.join(later, F.col("month") < F.col("later_month")).select(  # every pair of the few months
        "month", "later_month", F.theta_sketch_estimate("viewers").alias("viewers"), F.theta_sketch_estimate("later").alias("later_viewers"),
        F.theta_sketch_estimate(F.theta_intersection("viewers", "later")).alias("returning_viewers"))
