"""One training table from the rating feed and uploaded rating exports, and one id for each title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import valid_rating_filter
from cinerate.operators import ingest as I
from cinerate.operators.joins import lookup_join
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table
from cinerate.sources.versioned import read_current, write_version


def _upload_time(line: str) -> Column:
    """The fourth field as epoch seconds, NULL when absent or not 1 to 11 digits."""
    field = F.regexp_replace(F.get(F.split(F.col(line), "\t", -1), 3), r"^\s+|\s+$", "")
    return F.timestamp_seconds(F.when(field.rlike(r"^[0-9]{1,11}$"), field.try_cast("bigint")))


def current_of_both(ratings: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """user_id, item_id, rating, rated_at, source: the newest rating of each pair, from the feed or an upload.

    A rating without a time is older than any other. At the same time the
    feed wins, then the later arrival, then the higher rating. A popular
    title needs no care: rows are reduced per pair before and after one shuffle.
    """
    feed = ratings.where(valid_rating_filter("rating")).select(
        "user_id", "item_id", "rated_at", F.lit(True).alias("from_feed"), "received_at", "rating")
    uploads = parsed_lines.where("well_formed").select(
        "user_id", "item_id", _upload_time("line").alias("rated_at"), F.lit(False).alias("from_feed"),
        F.lit(None).cast("timestamp").alias("received_at"), "rating")
    # Structs compare field by field, and NULL is smaller than any value.
    newest = F.max(F.struct("rated_at", "from_feed", "received_at", "rating")).alias("_newest")
    return feed.unionByName(uploads).groupBy("user_id", "item_id").agg(newest).select(
        "user_id", "item_id", "_newest.rating", "_newest.rated_at",
        F.when(F.col("_newest.from_feed"), "feed").otherwise("upload").alias("source"))


def merge_uploaded_ratings(spark: SparkSession, data_dir: str, table_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Write the merged training table and, apart from it, the malformed lines; each run replaces both."""
    table_path = table_path or fresh_folder(spark, "merged-ratings")
    quarantine_path = quarantine_path or fresh_folder(spark, "merged-ratings-quarantine")
    parsed = I.parsed_rating_lines(read_table(spark, data_dir, "rating_lines"))
    write_version(current_of_both(read_table(spark, data_dir, "ratings"), parsed), table_path)
    write_version(I.quarantined_rows(parsed).distinct(), quarantine_path)
    return read_current(spark, table_path)


def replaced_titles(movies: DataFrame) -> DataFrame:
    """``item_id, known_by``: movies whose title another movie with a smaller id has too, and the smallest such id.

    Titles are compared in lower case and with every run of white space as one blank. Movies without a title or with the
    title "unknown" stay apart.
    """
    key = F.lower(F.trim(F.regexp_replace("title", r"(?U)\s+", " "))).alias("title_key")
    titles = movies.select("item_id", key).where("title_key not in ('', 'unknown')")
    known = titles.groupBy("title_key").agg(F.min("item_id").alias("known_by"))
    return titles.join(known, "title_key").where("item_id > known_by").select("item_id", "known_by")


def merge_duplicate_titles(spark: SparkSession, data_dir: str, table_path: str | None = None, replaced_path: str | None = None) -> DataFrame:
    """Write each viewer's newest rating of each title, with one id for a title stored under several, and the replaced ids."""
    table_path = table_path or fresh_folder(spark, "ratings-by-title")
    replaced_path = replaced_path or fresh_folder(spark, "replaced-titles")
    write_version(replaced_titles(read_table(spark, data_dir, "movies")), replaced_path)
    ratings = read_table(spark, data_dir, "ratings").where(valid_rating_filter("rating"))
    known = lookup_join(ratings, read_current(spark, replaced_path), "item_id").withColumn("item_id", F.coalesce("known_by", "item_id"))
    newest = F.max(F.struct("rated_at", "received_at", "rating")).alias("newest")
    write_version(known.groupBy("user_id", "item_id").agg(newest).select(
        "user_id", "item_id", "newest.rating", "newest.rated_at", "newest.received_at"), table_path)
    return read_current(spark, table_path)
