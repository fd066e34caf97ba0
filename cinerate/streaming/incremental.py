"""Refreshing the rating statistics from stored totals, one increment at a time.

The store is one table of running sums: per user and per item the count and
sum of distinct valid ratings, plus one global row with count, sum, the
smallest and largest rating and the last UTC day of ``received_at`` merged.
A run takes the rows received after that day up to the increment's last
day, aggregates them, adds them to the stored totals and writes the merged
totals as a new version. Only closed days are stored: the newest day may still
get rows, so every run adds what was received after the stored days afresh when
it publishes the statistics. Each version is committed atomically together with its last day, so
a run that stops half-way leaves the previous version current and the
increment is merged again, never twice.

Exact repeats agree in ``received_at`` and therefore fall into the same
increment, so de-duplicating within an increment counts them once overall.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerate.functions.ratings import DEFAULT_CLOSE_THRESHOLD, is_close, utc_date
from cinerate.operators.cleaning import valid_ratings
from cinerate.plans.statistics import REPORT_FIELDS, flatten_report, nested_report
from cinerate.session import fresh_folder
from cinerate.sources.reports import publish
from cinerate.sources.tables import read_table
from cinerate.sources.versioned import read_current, write_version

TOTALS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("last_day", T.DateType()),
])


def increment_totals(rows: DataFrame) -> DataFrame:
    """Totals of distinct valid rows: one row per user, per item and one global row."""
    def per(key: str, kind: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).select(
            F.lit(kind).alias("kind"), "key", "n", "s",
            F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
    overall = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                       F.min("rating").alias("lo"), F.max("rating").alias("hi")).select(
        F.lit("all").alias("kind"), F.lit(None).cast("bigint").alias("key"), "n", "s", "lo", "hi")
    return per("user_id", "user").unionByName(per("item_id", "item")).unionByName(overall)


def merge_totals(stored: DataFrame | None, increment: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Add increment totals to stored totals key by key; the global row records ``last_day``."""
    parts = increment if stored is None else stored.drop("last_day").unionByName(increment)
    merged = parts.groupBy("kind", "key").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("s").alias("s"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return merged.withColumn(
        "last_day", F.when(F.col("kind") == "all", F.lit(last_day)).cast("date")).where(F.col("n") > 0)


def stored_last_day(stored: DataFrame | None) -> dt.date | None:
    if stored is None:
        return None
    row = stored.where(F.col("kind") == "all").select("last_day").first()
    return None if row is None else row["last_day"]


def statistics_from_totals(totals: DataFrame, threshold: float = DEFAULT_CLOSE_THRESHOLD) -> DataFrame:
    """The rating statistics (one row) computed from stored totals only."""
    overall = totals.where(F.col("kind") == "all").select(
        (F.col("s") / F.col("n")).alias("global_mean"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    g = overall.select("global_mean")

    def side(kind: str, prefix: str) -> DataFrame:
        means = totals.where(F.col("kind") == kind).select((F.col("s") / F.col("n")).alias("m"))
        return means.crossJoin(F.broadcast(g)).agg(
            F.min("m").alias(f"{prefix}_mean_min"), F.max("m").alias(f"{prefix}_mean_max"),
            F.avg("m").alias(f"{prefix}_mean_avg"),
            (F.count_if(is_close(F.col("m"), F.col("global_mean"), threshold)) / F.count(F.lit(1)))
            .alias(f"{prefix}s_close_ratio"))

    flag = is_close(F.col("_lo"), F.col("global_mean"), threshold) & is_close(F.col("_hi"), F.col("global_mean"),
                                                                              threshold)
    return (overall.crossJoin(side("user", "user")).crossJoin(side("item", "item"))
            .withColumn("users_all_close", flag).withColumn("items_all_close", flag)
            .select(*REPORT_FIELDS))


def _begin(day: dt.date):
    """The first moment of a UTC day, to compare ``received_at`` with, so that the filter reaches the scan."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


ONE_DAY = dt.timedelta(days=1)


def merge_closed_days(ratings: DataFrame, store_path: str, until_day: dt.date) -> None:
    """Add the rows received after the stored last day up to ``until_day``, which must be over, to the stored totals."""
    stored = read_current(ratings.sparkSession, store_path, schema=TOTALS_SCHEMA)
    last = stored_last_day(stored)
    if last is not None and last >= until_day:
        return
    window = F.col("received_at") < _begin(until_day + ONE_DAY)
    if last is not None:
        window = window & (F.col("received_at") >= _begin(last + ONE_DAY))
    write_version(merge_totals(stored, increment_totals(valid_ratings(ratings.where(window))), until_day), store_path)


def publish_statistics(ratings: DataFrame, store_path: str, report_path: str | None = None) -> DataFrame:
    """The statistics of all ratings: the stored totals plus the rows received after the stored days."""
    stored = read_current(ratings.sparkSession, store_path, schema=TOTALS_SCHEMA)
    last = stored_last_day(stored)
    if last is not None:
        ratings = ratings.where((F.col("received_at") >= _begin(last + ONE_DAY)) | F.col("received_at").isNull())
    stats = statistics_from_totals(merge_totals(stored, increment_totals(valid_ratings(ratings)), last))
    if report_path is not None:
        return flatten_report(publish(nested_report(stats), report_path))
    return stats


def closed_increment_ends(ratings: DataFrame) -> list[dt.date]:
    """Last day of every past calendar year of ``received_at``, and the day before the newest one."""
    day = utc_date("received_at")
    years = [r["y"] for r in ratings.select(F.year(day).alias("y")).dropna().distinct().orderBy("y").collect()]
    newest = ratings.agg(F.max(day).alias("newest")).first()["newest"]
    return [dt.date(y, 12, 31) for y in years[:-1]] + ([newest - ONE_DAY] if newest else [])


def incremental_statistics_refresh(spark: SparkSession, data_dir: str, store_path: str | None = None,
                                   report_path: str | None = None) -> DataFrame:
    """Merge ``ratings`` in increments of whole closed UTC days, then publish the statistics of all rows.

    Rerunning with the same store resumes after the last stored day; rows of
    the newest day are never stored, so none that arrives later is missed.
    """
    store_path = store_path or fresh_folder(spark, "statistics-totals")
    report_path = report_path or fresh_folder(spark, "statistics-report")
    ratings = read_table(spark, data_dir, "ratings")
    for end in closed_increment_ends(ratings):
        merge_closed_days(ratings, store_path, end)
    return publish_statistics(ratings, store_path, report_path)
