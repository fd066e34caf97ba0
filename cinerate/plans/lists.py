"""How good recommendation lists would be if a predictor ranked them, measured on held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, smoothed_deviation
from cinerate.operators import model as MD
from cinerate.operators.best_titles import best_unrated
from cinerate.operators.predict import baseline_prediction
from cinerate.plans.inputs import test_rows, train_rows
from cinerate.session import fresh_folder
from cinerate.sources.tables import read_table

# A held-out rating of at least this many stars means that the viewer liked the title.
LIKED = 4.0


def evaluate_recommendation_lists(spark: SparkSession, data_dir: str, k: int = 5, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Per ranking method: how often a viewer's ``k`` best unrated titles hold one that they liked later.

    Columns: method, viewers (with training ratings and a liked title), unknown_viewers (held-out viewers without training
    ratings), hit_rate (share of viewers whose list holds a liked title) and recall (mean share of their liked titles that
    is in the list). Liked titles count if they are in the catalogue and the viewer had not rated them in training.
    """
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    movies = read_table(spark, data_dir, "movies").select("item_id").distinct()
    model = MD.fit(train)
    totals = F.broadcast(model.totals.select(F.col("global_mean").alias("g"), F.col("users").alias("all_users")))

    # Fitted once and stored: every later step reads these small tables.
    folder = fresh_folder(spark, "list-evaluation")
    smoothed = smoothed_deviation("deviation_sum", "item_ratings", "all_users", alpha)
    scores = {"per_item": F.coalesce("item_mean", "g"), "baseline": F.col("item_deviation"), "baseline_smoothed": smoothed}
    (movies.join(model.items, "item_id", "left").crossJoin(totals)
     .select("item_id", F.explode(F.array(*(F.struct(F.lit(m).alias("method"), s.alias("score")) for m, s in scores.items()))).alias("own"))
     .select("own.method", "item_id", "own.score").write.parquet(f"{folder}/titles"))
    titles = spark.read.schema("method string, item_id bigint, score double").parquet(f"{folder}/titles")

    rated = train.select("user_id", "item_id").distinct()
    liked = (test.where(F.col("rating") >= LIKED).select("user_id", "item_id").distinct()
             .join(movies, "item_id", "left_semi").join(rated, ["user_id", "item_id"], "left_anti"))
    numbers = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    (liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked")).join(numbers, "user_id")
     .join(model.users.select("user_id", "user_mean"), "user_id").crossJoin(totals.select("g"))
     .write.parquet(f"{folder}/viewers"))
    viewers = spark.read.schema("user_id bigint, liked bigint, rated bigint, user_mean double, g double").parquet(f"{folder}/viewers")

    def predict(method, score):
        by_viewer = baseline_prediction(F.col("user_mean"), score, F.col("g"), model.lo, model.hi)
        return F.when(method == "per_item", score).otherwise(by_viewer)

    lists = best_unrated(viewers, rated, titles, predict, k)
    hits = lists.join(liked, ["user_id", "item_id"]).groupBy("method", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    by_viewer = hits.join(viewers.select("user_id", "liked"), "user_id").groupBy("method").agg(
        F.count(F.lit(1)).alias("with_hit"), F.sum(F.col("hits") / F.col("liked")).alias("shares"))
    unknown = test.select("user_id").distinct().join(model.users.select("user_id"), "user_id", "left_anti")
    counts = viewers.agg(F.count(F.lit(1)).alias("viewers")).crossJoin(unknown.agg(F.count(F.lit(1)).alias("unknown_viewers")))
    methods = counts.withColumn("method", F.explode(F.array(*map(F.lit, scores))))
    return methods.join(F.broadcast(by_viewer), "method", "left").select(
        "method", "viewers", "unknown_viewers",
        F.try_divide(F.coalesce("with_hit", F.lit(0)), "viewers").alias("hit_rate"),
        F.try_divide(F.coalesce("shares", F.lit(0.0)), "viewers").alias("recall"))
