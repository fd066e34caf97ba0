"""Sittings in which viewers rate titles, kept up to date over the rating feed.

A sitting is a run of one viewer's ratings in which each follows the one before within less than half an hour. Late rows
may begin a sitting, extend one or join two, so sittings can't be closed by a watermark. Time is cut into half hours
instead. Two ratings of one half hour always belong together, so the stream only keeps totals for each viewer, half hour
and title, which late rows simply add to. Sittings are chains of half hours whose ends lie close enough. They are drawn up
anew for viewers with new ratings at the end of a run, and replace what was stored for them.

A viewer has 48 half hours a day, however many ratings there are. That bounds what one task puts in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerate.functions.ratings import is_valid_rating
from cinerate.sources.tables import RATING_COLUMNS
from cinerate.sources.versioned import committed_versions, compact, read_all_versions, read_keyed, write_version
from cinerate.streaming.feeds import COMPACT_EVERY, upsert_batch
from cinerate.streaming.runner import folders, run_available, source_stream

# A rating this long after the viewer's last one begins a new sitting.
GAP_SECONDS = 1800

PIECE_KEYS = ["user_id", "half_hour", "item_id"]

RATING_SESSIONS_SQL = """
WITH valid AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating)),
marked AS (
  SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) >= INTERVAL 30 MINUTE, true) AS begins
  FROM valid),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings,
       count(DISTINCT item_id) AS items, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session
"""


def half_hour_totals(valid: DataFrame) -> DataFrame:
    """Totals of distinct valid ratings for each viewer, half hour and title."""
    half_hour = F.floor(F.unix_seconds("rated_at") / F.lit(GAP_SECONDS))
    return valid.withColumn("half_hour", half_hour).groupBy(*PIECE_KEYS).agg(
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum"))


def sessions_of(pieces: DataFrame) -> DataFrame:
    """The sittings made of ``half_hour_totals``."""
    halves = pieces.groupBy("user_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begin = F.when(pause.isNull() | (pause >= GAP_SECONDS * 1_000_000), F.col("first"))
    started = halves.withColumn("begin", begin).select(
        "user_id", "half_hour", F.last("begin", ignorenulls=True).over(in_order).alias("started_at"))
    return pieces.join(started, ["user_id", "half_hour"]).groupBy("user_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("ratings"), F.count_distinct("item_id").alias("items"),
        (F.sum("sum") / F.sum("n")).alias("mean_rating"))


def _replace_sessions(spark: SparkSession, pieces_path: str, sessions_path: str) -> None:
    """Draw up the sittings of all viewers with pieces newer than the stored sittings."""
    stored = committed_versions(spark, sessions_path)
    newer = read_all_versions(spark, pieces_path, after=stored[-1] if stored else None)
    if newer is None:
        return
    pieces = read_keyed(spark, pieces_path, PIECE_KEYS)
    if stored:
        pieces = pieces.join(newer.select("user_id").distinct(), "user_id", "left_semi")
    upto = committed_versions(spark, pieces_path)[-1]
    write_version(sessions_of(pieces), sessions_path, version=upto)
    if (len(stored) + 1) % COMPACT_EVERY == 0:
        compact(spark, sessions_path, ["user_id"], upto)


def rating_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """``user_id, started_at, ended_at, ratings, items, mean_rating`` of every sitting in the feed so far.

    The result is the same for any order of arrival. Sittings are stored under the number of the last batch they cover, so a
    run that stops before they are written leaves the old ones, and the next run draws up what is missing.
    """
    f = folders(spark, "rating-sessions", work_dir)
    feed = source_stream(spark, data_dir, "ratings", source, max_files_per_trigger)
    totals = half_hour_totals(feed.where(is_valid_rating("rating")).dropDuplicates(RATING_COLUMNS))
    run_available(totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, number: upsert_batch(batch, number, f.output("half_hours"), PIECE_KEYS)), f.checkpoint)
    _replace_sessions(spark, f.output("half_hours"), f.output("sessions"))
    sessions = read_keyed(spark, f.output("sessions"), ["user_id"])
    if sessions is None:
        return spark.createDataFrame([], "user_id bigint, started_at timestamp, ended_at timestamp, ratings bigint, items bigint, mean_rating double")
    return sessions
