"""Which titles to show first to new viewers, so that nearly everyone finds some that they know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import valid_rating_filter
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table


def titles_to_ask_first(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """rank, item_id, title, new_viewers, reached_share of up to ``k`` titles, each known by most of those whom none before it reaches.

    Every viewer is one row with the titles they know, so a round is a filter and a count, without a join. Once a title has
    reached more than half of the stored viewers, those left are stored anew; all rounds together then read few times as
    many rows as there are viewers.
    """
    ratings = read_table(spark, data_dir, "ratings").where(valid_rating_filter("rating"))
    folder = fresh_folder(spark, "known-titles")

    def store(viewers: DataFrame, name: str) -> DataFrame:
        viewers.write.parquet(f"{folder}/{name}")
        return spark.read.schema("known array<bigint>").parquet(f"{folder}/{name}")

    viewers = store(ratings.groupBy("user_id").agg(F.collect_set("item_id").alias("known")).select("known"), "all")
    everyone = stored = left = viewers.count()
    picked = []
    while left and len(picked) < k:
        best = (viewers.select(F.explode("known").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"))
                .orderBy(F.desc("viewers"), "item_id").first())
        left -= best["viewers"]
        picked.append((len(picked) + 1, best["item_id"], best["viewers"], (everyone - left) / everyone))
        viewers = viewers.where(~F.array_contains("known", F.lit(best["item_id"])))
        if left and 2 * left < stored:
            viewers, stored = store(viewers, f"after-{len(picked)}"), left
    ranked = spark.createDataFrame(picked, "rank int, item_id bigint, new_viewers bigint, reached_share double")
    titles = read_table(spark, data_dir, "movies").select("item_id", "title")
    return F.broadcast(ranked).join(titles.where(F.col("item_id").isin([p[1] for p in picked])), "item_id", "left").select(
        "rank", "item_id", "title", "new_viewers", "reached_share")
