"""Predicting ratings of titles that nobody has rated yet, from their genres and their decade.

Each title has features: its genres, its decade and one that all titles have. What a feature is worth is learned twice with
the same formula: over titles (do people like such titles?) and over each viewer's ratings (does this viewer, compared with
others who rated the same titles?). Effects are drawn toward zero where little is known, so that an unknown viewer, genre
or title adds nothing.

A viewer's effects are one map, bounded by the number of genres and decades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.operators.joins import lookup_join

# Observations without any effect that each average starts with.
TITLE_WEIGHT = 3.0
FEATURE_WEIGHT = 5.0

# Ratings of one title that one task gets at most: it holds several sums for each.
RATINGS_PER_TASK = 200_000

EVERY = "every title"


def title_features(movies: DataFrame) -> DataFrame:
    """``item_id, genres, decade`` with one row for each id; NULL and repeated genres don't count."""
    merged = movies.groupBy("item_id").agg(F.flatten(F.collect_set("genres")).alias("genres"), F.min("released_on").alias("released_on"))
    genres = F.array_sort(F.array_distinct(F.array_compact("genres")))
    return merged.select("item_id", F.transform(genres, lambda g: F.concat(F.lit("genre "), g)).alias("genres"),
                         F.concat(F.lit("decade "), F.floor(F.year("released_on") / 10)).alias("decade"))


def _effects(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """For each of ``keys`` a map ``name`` from feature to its effect on ``value``, beyond the effect of ``EVERY``."""
    features = F.array_compact(F.concat(F.array(F.lit(EVERY), F.col("decade")), F.coalesce("genres", F.array().cast("array<string>"))))
    sums = rows.select(*keys, value, F.explode(features).alias("feature")).groupBy(*keys, "feature").agg(
        F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))
    known = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct("total", "n")))).alias("known"))
    overall = F.col("known")[EVERY]["total"] / (F.col("known")[EVERY]["n"] + FEATURE_WEIGHT)
    return known.select(*keys, F.transform_values("known", lambda feature, v: F.when(feature == EVERY, overall).otherwise(
        (v["total"] - v["n"] * overall) / (v["n"] + FEATURE_WEIGHT))).alias(name))


def learn(train: DataFrame, movies: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``titles`` (one row: global_mean, traits) and ``viewers`` (user_id, tastes).

    ``tasks``: to how many tasks the ratings are dealt while viewers' sums are made; None leaves it to Spark.
    """
    features = title_features(movies)
    mean = train.agg(F.avg("rating").alias("global_mean"))
    offsets = train.groupBy("item_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(mean)).select(
        "item_id", "global_mean", ((F.col("total") - F.col("n") * F.col("global_mean")) / (F.col("n") + TITLE_WEIGHT)).alias("offset"))
    titles = offsets.join(features, "item_id", "left")
    rest = lookup_join(train.select("user_id", "item_id", "rating"), titles, "item_id",
                       target_rows=RATINGS_PER_TASK if tasks else None, tasks=tasks).withColumn(
        "rest", F.col("rating") - F.col("global_mean") - F.col("offset"))
    return mean.crossJoin(_effects(titles, [], "offset", "traits")), _effects(rest, ["user_id"], "rest", "tastes")


def _worth(effects: str) -> Column:
    """What a map of effects says about the row's title: of several genres, the average counts."""
    def of(feature: Column) -> Column:
        return F.coalesce(F.try_element_at(effects, feature), F.lit(0.0))
    genres = F.aggregate("genres", F.lit(0.0), lambda total, g: total + of(g)) / F.size("genres")
    return of(F.lit(EVERY)) + of(F.col("decade")) + F.when(F.size("genres") > 0, genres).otherwise(0.0)


def predict(rows: DataFrame, movies: DataFrame, titles: DataFrame, viewers: DataFrame) -> DataFrame:
    """``rows`` (user_id, item_id and more) with a ``prediction`` from 1 to 5, never NULL for a model learned from any rating."""
    known = lookup_join(lookup_join(rows, title_features(movies), "item_id"), viewers, "user_id").crossJoin(F.broadcast(titles))
    guess = F.col("global_mean") + _worth("traits") + _worth("tastes")
    return known.select(*rows.columns, F.least(F.greatest(guess, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
