"""Similar and central titles, recommendations by taste and viewers who rate alike, from the current ratings of all viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.operators import model as MD
from cinerate.operators import taste as TA
from cinerate.operators import walk
from cinerate.operators.alike import viewers_alike
from cinerate.operators.joins import lookup_join
from cinerate.plans.inputs import train_rows
from cinerate.plans.lists import LIKED
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table
from cinerate.sources.versioned import read_current, write_version


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, item_id, deviation of every current rating, stored once because several steps read it."""
    current = TA.current_ratings(train_rows(spark, data_dir))
    folder = fresh_folder(spark, "judged-titles")
    MD.deviations(current, MD.user_table(current)).select("user_id", "item_id", "deviation").write.parquet(folder)
    return spark.read.parquet(folder)


def _store_similar(spark: SparkSession, judged: DataFrame, table_path: str | None) -> DataFrame:
    table_path = table_path or fresh_folder(spark, "similar-titles")
    write_version(TA.similar_titles(judged), table_path)
    return read_current(spark, table_path)


def similar_titles(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The ten titles most alike to each title, written as the new version of the similarity table."""
    return _store_similar(spark, _judged(spark, data_dir), table_path)


def recommend_to_viewers(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         similar_path: str | None = None, k: int = 5) -> DataFrame:
    """``k`` unrated titles for every viewer, written as the new version of the table of lists."""
    judged = _judged(spark, data_dir)
    lists = TA.recommend_by_taste(judged, _store_similar(spark, judged, similar_path), k)
    movies = read_table(spark, data_dir, "movies").select("item_id", "title")
    table_path = table_path or fresh_folder(spark, "viewer-recommendations")
    write_version(lookup_join(lists, movies, "item_id").select("user_id", "rank", "item_id", "title", "score"),
                  table_path)
    return read_current(spark, table_path)


def viewers_rating_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of viewers who judge at least five common titles nearly the same way, such as one person's two accounts."""
    return viewers_alike(_judged(spark, data_dir))


def central_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id, title, likes, share: how central each title is among those that the same viewers like."""
    folder = fresh_folder(spark, "central-titles")
    TA.current_ratings(train_rows(spark, data_dir)).where(F.col("rating") >= LIKED).select("user_id", "item_id").write.parquet(f"{folder}/likes")
    likes = spark.read.schema("user_id bigint, item_id bigint").parquet(f"{folder}/likes")
    names = read_table(spark, data_dir, "movies").groupBy("item_id").agg(F.min("title").alias("title"))
    return walk.central_titles(likes, folder).join(names, "item_id", "left").select("item_id", "title", "likes", "share")
