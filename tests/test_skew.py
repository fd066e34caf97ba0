"""A key holding a third of all rows: its rows are spread over several join tasks, results unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerate.operators import joins
from cinerate.operators import model as MD
from cinerate.operators.cleaning import valid_ratings
from cinerate.operators.predict import score


def _rows(spark, n=30000):
    # Made-up ratings: user 0 rates a third of all rows, title 7 gets every tenth row.
    ids = spark.range(n)
    return ids.select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1).cast("bigint").alias("user_id"),
        F.when(F.col("id") % 10 == 1, F.lit(7)).otherwise(F.pmod(F.xxhash64("id"), F.lit(997))).cast("bigint")
        .alias("item_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"),
        F.timestamp_seconds(F.col("id")).alias("rated_at"),
        F.timestamp_seconds(F.col("id") + 60).alias("received_at"),
    )


def test_hot_keys_get_salts_in_proportion(spark):
    train = valid_ratings(_rows(spark)).select("user_id", "item_id", "rating")
    hot = {r["user_id"]: r["_salts"] for r in joins.hot_keys(joins.key_counts(train, ["user_id"]), ["user_id"],
                                                             target_rows=1000).collect()}
    assert hot == {0: 10}


def test_salted_join_spreads_the_hot_key_and_keeps_results(spark, monkeypatch):
    train = valid_ratings(_rows(spark)).select("user_id", "item_id", "rating")
    lookup = MD.user_table(train).select("user_id", "user_mean")
    salted = joins.lookup_join(train, lookup, "user_id", target_rows=1000)
    plain = train.join(lookup, "user_id", "left")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    # The hot user's rows are spread over its ten salts.
    counts = joins.key_counts(train, ["user_id"])
    hot = F.broadcast(joins.hot_keys(counts, ["user_id"], target_rows=1000))
    spread = (train.where("user_id = 0").join(hot, "user_id")
              .select(F.pmod(F.xxhash64(*[F.col(c) for c in train.columns]), F.col("_salts")).alias("s"))
              .groupBy("s").count().collect())
    assert len(spread) == 10 and max(r["count"] for r in spread) < 2 * 10000 / 10


def test_model_and_scores_equal_with_and_without_spreading(spark, monkeypatch):
    train = valid_ratings(_rows(spark)).select("user_id", "item_id", "rating")
    test = train.where(F.col("item_id") % 10 == 3)
    monkeypatch.setattr(joins, "TARGET_ROWS_PER_TASK", 500)
    spread = sorted(map(tuple, score(MD.fit(train), test).select("user_id", "item_id", "pred_smoothed").collect()))
    monkeypatch.setattr(joins, "TARGET_ROWS_PER_TASK", 10 ** 12)
    whole = sorted(map(tuple, score(MD.fit(train), test).select("user_id", "item_id", "pred_smoothed").collect()))
    assert len(spread) == len(whole)
    assert all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 for a, b in zip(spread, whole))


def test_only_the_largest_keys_are_listed(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 2)
    counts = spark.createDataFrame([(1, 50), (2, 900), (3, 400), (4, 5)], "user_id long, _key_rows long")
    assert {r["user_id"] for r in joins.hot_keys(counts, ["user_id"], target_rows=10).collect()} == {2, 3}


def test_rows_without_a_key_are_kept(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), (7, 2), (8, 3)], "user_id long, n long")
    lookup = spark.createDataFrame([(7, "seven"), (None, "none")], "user_id long, name string")
    found = joins.lookup_join(rows, lookup, "user_id", target_rows=1).collect()
    assert sorted(map(str, found)) == sorted(map(str, rows.join(lookup, "user_id", "left").collect()))
