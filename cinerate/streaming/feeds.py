"""Continuous jobs over the rating feed (``ratings`` read as a stream).

Exact repeats are recognised by a streaming de-duplication on all columns;
its state holds one key per distinct row, in the state store of the
checkpoint, so a copy arriving months later is still dropped. Keyed outputs
(per user, per item, per pair, per day) are upsert logs: each batch appends
the changed keys' current values as a new version, every
``COMPACT_EVERY`` batches the log is compacted, and readers take the newest
version of every key. Each batch costs work in proportion to the batch, not
to the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import invalid_reason, is_valid_rating, utc_date
from cinerate.sources.tables import RATING_COLUMNS
from cinerate.sources.versioned import compact, read_appended, read_current, read_keyed, write_version
from cinerate.streaming.runner import folders, run_available, source_stream

# Batches between compactions of a keyed upsert log.
COMPACT_EVERY = 20


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Append a batch of changed keys to an upsert log, compacting it every ``COMPACT_EVERY`` batches."""
    write_version(batch, path, version=batch_id)
    if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
        compact(batch.sparkSession, path, keys, batch_id)


def stream_clean_ratings(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append distinct valid feed rows to a clean table; distinct invalid rows go to quarantine with a reason."""
    f = folders(spark, "stream-clean-ratings", work_dir)
    feed = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger).dropDuplicates(RATING_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(batch.where(is_valid_rating("rating")), f.output("clean"), version=batch_id)
        write_version(batch.where(~is_valid_rating("rating")).withColumn("reason", invalid_reason("rating")),
                      f.output("quarantine"), version=batch_id)
        batch.unpersist()

    run_available(feed.writeStream.foreachBatch(write), f.checkpoint)
    clean = read_appended(spark, f.output("clean"))
    return clean.select(*RATING_COLUMNS) if clean is not None else spark.createDataFrame([], feed.schema)


def _valid_distinct(spark, data_dir, source, max_files_per_trigger) -> DataFrame:
    feed = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger)
    return feed.where(is_valid_rating("rating")).dropDuplicates(RATING_COLUMNS)


def stream_global_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and mean of distinct valid feed rows (one row)."""
    f = folders(spark, "stream-global-stats", work_dir)
    totals = _valid_distinct(spark, data_dir, source, max_files_per_trigger).groupBy().agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f.output("totals"), version=batch_id)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), f.checkpoint)
    current = read_current(spark, f.output("totals"))
    if current is None:
        return spark.createDataFrame([(0, None)], "ratings bigint, global_mean double")
    return current.select(F.col("ratings").cast("bigint").alias("ratings"),
                          F.try_divide(F.col("rating_sum"), F.col("ratings")).alias("global_mean"))


def _means_upsert(spark, data_dir, work_dir, source, max_files_per_trigger, key: str, mean_name: str, name: str):
    f = folders(spark, name, work_dir)
    totals = _valid_distinct(spark, data_dir, source, max_files_per_trigger).groupBy(key).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the full current totals of every key the batch touched.
        upsert_batch(batch, batch_id, f.output("table"), [key])

    run_available(totals.writeStream.outputMode("update").foreachBatch(write), f.checkpoint)
    return current_means(spark, f.output("table"), key, mean_name)


def current_means(spark: SparkSession, table_path: str, key: str, mean_name: str) -> DataFrame:
    """Merge-on-read view of an upserted means table: key, mean, ratings."""
    current = read_keyed(spark, table_path, [key])
    if current is None:
        return spark.createDataFrame([], f"{key} bigint, {mean_name} double, ratings bigint")
    return current.select(
        key, (F.col("rating_sum") / F.col("ratings")).alias(mean_name), F.col("ratings").cast("bigint"))


def stream_user_means_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user mean ratings, upserted for the users each feed batch touches."""
    return _means_upsert(spark, data_dir, work_dir, source, max_files_per_trigger,
                         "user_id", "user_mean", "stream-user-means")


def stream_item_means_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-item mean ratings, upserted for the items each feed batch touches."""
    return _means_upsert(spark, data_dir, work_dir, source, max_files_per_trigger,
                         "item_id", "item_mean", "stream-item-means")


def stream_latest_rating_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current valid rating of every (user, item): greatest rated_at, then received_at, then rating.

    The state keeps, per pair, the maximum of (rated_at, received_at,
    rating), so a late row with an older rated_at can never win, whatever
    the arrival order.
    """
    f = folders(spark, "stream-latest-rating", work_dir)
    feed = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger).where(is_valid_rating("rating"))
    latest = feed.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "received_at", "rating")).alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.select("user_id", "item_id", "latest.*"), batch_id, f.output("table"),
                     ["user_id", "item_id"])

    run_available(latest.writeStream.outputMode("update").foreachBatch(write), f.checkpoint)
    current = read_keyed(spark, f.output("table"), ["user_id", "item_id"])
    return spark.createDataFrame([], feed.schema) if current is None else current.select(*RATING_COLUMNS)


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day of rating time: ratings, distinct users and mean, late rows updating their day.

    Two stateful queries over the same feed, each with its own checkpoint:
    one keeps per-day count and sum of distinct valid rows, the other keeps
    the distinct (day, user) pairs and counts them per day (a distinct count
    is not a streaming aggregate, a de-duplication followed by a count is).
    Both upsert their per-day values; the result joins the two.
    """
    f = folders(spark, "stream-daily-counts", work_dir)
    rows = _valid_distinct(spark, data_dir, source, max_files_per_trigger).withColumn("day", utc_date("rated_at"))
    totals = rows.groupBy("day").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
    valid = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger).where(is_valid_rating("rating"))
    users = (valid.select(utc_date("rated_at").alias("day"), "user_id").dropDuplicates(["day", "user_id"])
             .groupBy("day").agg(F.count(F.lit(1)).alias("users")))
    run_available(totals.writeStream.outputMode("update").foreachBatch(
        lambda b, i: upsert_batch(b, i, f.output("day_totals"), ["day"])), f.checkpoint + "/totals")
    run_available(users.writeStream.outputMode("update").foreachBatch(
        lambda b, i: upsert_batch(b, i, f.output("day_users"), ["day"])), f.checkpoint + "/users")
    day_totals = read_keyed(spark, f.output("day_totals"), ["day"])
    day_users = read_keyed(spark, f.output("day_users"), ["day"])
    if day_totals is None or day_users is None:
        return spark.createDataFrame([], "day date, ratings bigint, users bigint, mean_rating double")
    return day_totals.join(day_users, "day").select(
        "day", F.col("ratings").cast("bigint").alias("ratings"), F.col("users").cast("bigint").alias("users"),
        (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


DEFAULT_LATENESS = "1 hour"


def stream_hourly_counts_watermark(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   source: str | None = None, max_files_per_trigger: int | None = None,
                                   lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Hourly event-time counts of valid rows, each hour emitted once and final.

    The watermark trails the largest rating time seen by ``lateness``; an
    hour is emitted when the watermark passes its end, and rows arriving for
    an hour already behind the watermark are dropped. Columns: window_start,
    window_end, ratings, mean_rating.
    """
    f = folders(spark, "stream-hourly-counts", work_dir)
    feed = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger).where(is_valid_rating("rating"))
    hourly = (feed.withWatermark("rated_at", lateness)
              .groupBy(F.window("rated_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "ratings", "mean_rating"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f.output("hourly"), version=batch_id)

    run_available(hourly.writeStream.outputMode("append").foreachBatch(write), f.checkpoint)
    out = read_appended(spark, f.output("hourly"))
    return out if out is not None else spark.createDataFrame(
        [], "window_start timestamp, window_end timestamp, ratings bigint, mean_rating double")
