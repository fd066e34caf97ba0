"""Titles that the same viewers judge alike, and recommendations drawn from them.

Each viewer counts once per title, with the current rating. A rating's
deviation from its viewer's mean says how the viewer judges the title; two
titles are alike when their common viewers deviate alike (a cosine over the
viewers' deviations).

Pairs of titles come from joining each viewer's ratings with themselves. A
viewer with very many ratings is cut into pieces for that join, so that no
task gets all of their pairs, and pairs are summed map-side before they are
shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerate.operators.joins import lookup_join
from cinerate.session import fresh_folder

# Titles listed as similar to one title, and the common viewers that each needs.
SIMILAR_TITLES = 10
LEAST_COMMON_VIEWERS = 5

# Ratings of one viewer that one task pairs with all ratings of that viewer.
VIEWER_PIECE = 1000

# Pairs of titles that one task sums: it holds those that differ in memory.
PAIRS_PER_TASK = 4_000_000


def current_ratings(valid: DataFrame) -> DataFrame:
    """user_id, item_id, rating: the newest rating of each pair; ties go to the later arrival, then the higher rating."""
    newest = F.max(F.struct("rated_at", "received_at", "rating")).alias("_newest")
    return valid.groupBy("user_id", "item_id").agg(newest).select(
        "user_id", "item_id", F.col("_newest.rating").alias("rating"))


def _tasks_for_pairs(judged: DataFrame) -> int:
    titles = judged.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("_titles"))
    pairs = titles.agg(F.sum(F.col("_titles") * (F.col("_titles") - 1) / 2)).first()[0] or 0
    return math.ceil(pairs / PAIRS_PER_TASK)


def _common(judged: DataFrame, tasks: int) -> DataFrame:
    """item_id, other_id, similarity, common_viewers for titles with common viewers, item_id < other_id.

    The pairs are made in ``tasks`` tasks if these are more than run at once. Spark would choose by the bytes of the ratings,
    which say little about the number of pairs.
    """
    pieces = judged.groupBy("user_id").agg(F.count(F.lit(1)).alias("_titles")).where("_titles > 1").withColumn(
        "_pieces", F.ceil(F.col("_titles") / F.lit(VIEWER_PIECE)).cast("int"))
    rows = lookup_join(judged, pieces.select("user_id", "_pieces"), "user_id", "inner",
                       counts=pieces, count_col="_titles")
    one = rows.select("user_id", "item_id", "weight",
                      F.pmod(F.xxhash64("item_id"), F.col("_pieces")).cast("int").alias("_piece"))
    other = rows.select("user_id", F.col("item_id").alias("other_id"), F.col("weight").alias("other_weight"),
                        F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"))
    if tasks > judged.sparkSession.sparkContext.defaultParallelism:
        one, other = (side.repartition(tasks, "user_id", "_piece") for side in (one, other))
    return one.join(other, ["user_id", "_piece"]).where("item_id < other_id").groupBy("item_id", "other_id").agg(
        F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"),
        F.count(F.lit(1)).alias("common_viewers"))


def similar_titles(judged: DataFrame, k: int = SIMILAR_TITLES, least_common: int = LEAST_COMMON_VIEWERS) -> DataFrame:
    """item_id, rank, similar_item_id, similarity, common_viewers: the ``k`` titles most alike to each title.

    ``judged`` has one row (user_id, item_id, deviation) per viewer and title.
    Titles with fewer viewers than a pair needs are left out before pairing.
    """
    lengths = judged.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_viewers"), F.sqrt(F.sum(F.col("deviation") * F.col("deviation"))).alias("_length"),
    ).where((F.col("_viewers") >= least_common) & (F.col("_length") > 0))
    weighted = lookup_join(judged, lengths.select("item_id", "_length"), "item_id", "inner",
                           counts=lengths, count_col="_viewers")
    pairs = _common(weighted.select("user_id", "item_id", (F.col("deviation") / F.col("_length")).alias("weight")),
                    _tasks_for_pairs(judged))
    alike = pairs.where((F.col("common_viewers") >= least_common) & (F.round("similarity", 6) > 0))
    both = alike.select("similarity", "common_viewers", F.explode(F.array(
        F.struct(F.col("item_id"), F.col("other_id").alias("similar_item_id")),
        F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("similar_item_id")))).alias("_pair"))
    order = Window.partitionBy("item_id").orderBy(F.round("similarity", 6).desc(), "similar_item_id")
    return both.select("_pair.*", "similarity", "common_viewers").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "similar_item_id", "similarity", "common_viewers")


def _by_taste(judged: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """user_id, rank, item_id, score of unrated titles similar to what the viewer liked."""
    lists = similar.groupBy("item_id").agg(
        F.collect_list(F.struct("similar_item_id", "similarity")).alias("_similar"))
    # A title that the viewer found average adds nothing to any score.
    near = lookup_join(judged.select("user_id", "item_id", "deviation").where("deviation != 0"), lists, "item_id", "inner").select(
        "user_id", "deviation", F.explode("_similar").alias("_s"))
    scores = near.groupBy("user_id", F.col("_s.similar_item_id").alias("item_id")).agg(
        F.sum(F.col("_s.similarity") * F.col("deviation")).alias("score")).where(F.round("score", 6) > 0)
    order = Window.partitionBy("user_id").orderBy(F.round("score", 6).desc(), "item_id")
    unrated = scores.join(judged.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "user_id", "rank", "item_id", "score")


def _popular(judged: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """The most rated titles for the ranks that ``taken`` leaves open.

    A viewer who rated n titles finds enough others among the n + k most
    rated ones, so only these are tried: in all as many rows as there are
    ratings, plus k per viewer.
    """
    viewers = judged.groupBy("user_id").agg(F.count(F.lit(1)).alias("_titles"))
    most = viewers.agg(F.max("_titles")).first()[0] or 0
    best_first = [F.col("_viewers").desc(), F.col("item_id")]
    places = (judged.groupBy("item_id").agg(F.count(F.lit(1)).alias("_viewers"))
              .orderBy(*best_first).limit(most + k)
              .select("item_id", F.row_number().over(Window.orderBy(*best_first)).alias("_place")))
    picks = taken.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("_picks"))
    tried = viewers.join(picks, "user_id", "left").fillna(0, ["_picks"]).where(F.col("_picks") < k).select(
        "user_id", "_picks", F.explode(F.sequence(F.lit(1), (F.col("_titles") + k).cast("int"))).alias("_place"))
    known = judged.select("user_id", "item_id").unionByName(taken.select("user_id", "item_id"))
    open_titles = lookup_join(tried, places, "_place", "inner").join(known, ["user_id", "item_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("_place")
    return open_titles.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).where(
        F.col("_picks") + F.col("_n") <= k).select(
        "user_id", (F.col("_picks") + F.col("_n")).alias("rank"), "item_id", F.lit(None).cast("double").alias("score"))


def recommend_by_taste(judged: DataFrame, similar: DataFrame, k: int = 5) -> DataFrame:
    """user_id, rank, item_id, score: ``k`` unrated titles per viewer, by taste first, then the most rated ones.

    ``score`` sums, over the viewer's titles, their deviation times the
    similarity; it is NULL for titles that only fill the list up.
    """
    # Scoring takes ten rows for each rating, so it is done once and stored: filling the lists up reads it twice more.
    folder = fresh_folder(judged.sparkSession, "tastes")
    taste = _by_taste(judged, similar, k)
    taste.write.parquet(folder)
    taste = judged.sparkSession.read.schema(taste.schema).parquet(folder)
    return taste.unionByName(_popular(judged, taste, k))
