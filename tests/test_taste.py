"""Learned tastes, similar titles and merged uploads on small tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinerate.operators import factors as FA
from cinerate.operators import taste as TA
from cinerate.plans.factors import predict_by_learned_factors, score_with_factors
from cinerate.plans.merging import merge_uploaded_ratings
from cinerate.plans.prediction import predict_baseline
from tests.conftest import data_dir
from tests.fixtures import BASE, rating_rows, write_folder


def _error(predictions) -> float:
    return predictions.agg(F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()[0]


def test_learned_factors_find_hidden_groups(spark, scratch):
    dice = random.Random(3)
    pairs = [(u, i, 4.0 if u % 2 == i % 2 else 2.0) for u in range(80) for i in range(80)]
    dice.shuffle(pairs)
    folder = write_folder(spark, f"{scratch}/in", ratings=rating_rows(pairs[:4000]),
                          heldout_ratings=rating_rows(pairs[4000:5000]))
    found = predict_by_learned_factors(spark, folder, f"{scratch}/model")
    assert _error(found) < _error(predict_baseline(spark, folder)) / 2
    unknown = spark.createDataFrame([(999, 1), (1, 999), (999, 999)], "user_id long, item_id long")
    assert all(1 <= r.prediction <= 5 for r in score_with_factors(spark, unknown, f"{scratch}/model").collect())


def test_learned_factors_are_no_worse_than_the_baseline(spark):
    folder = data_dir("sf0.01")
    assert _error(predict_by_learned_factors(spark, folder)) <= _error(predict_baseline(spark, folder))


def test_factors_do_not_work_through_the_ratings_again(spark):
    """What was learned reads stored offsets: its plan has no ratings in it."""
    pairs = [(u, i, float(1 + (u * i) % 5)) for u in range(8) for i in range(6)]
    _, viewers, titles = FA.learn(spark.createDataFrame(pairs, "user_id long, item_id long, rating double"), rounds=1)
    assert viewers.count() == 8 and titles.count() == 6
    for table in (viewers, titles):
        assert "rating#" not in table._jdf.queryExecution().analyzed().toString()


def test_a_viewer_cut_into_pieces_gives_the_same_similar_titles(spark, monkeypatch):
    dice = random.Random(5)
    rows = [(u, i, dice.uniform(-1, 1)) for u in range(12) for i in range(30) if dice.random() < 0.8]
    judged = spark.createDataFrame(rows, "user_id long, item_id long, deviation double")

    def found():
        return {(r.item_id, r.rank): (r.similar_item_id, r.common_viewers) for r in TA.similar_titles(judged).collect()}

    whole = found()
    monkeypatch.setattr(TA, "VIEWER_PIECE", 4)
    assert whole and found() == whole


def test_viewers_are_scored_once(spark):
    """Filling up the lists reads stored scores: the plan of the result has no similar titles in it."""
    judged = spark.createDataFrame([(u, i, 0.5 - (u + i) % 2) for u in range(6) for i in range(8) if i != u], "user_id long, item_id long, deviation double")
    similar = spark.createDataFrame([(i, (i + 2) % 8, 0.5) for i in range(8)], "item_id long, similar_item_id long, similarity double")
    lists = TA.recommend_by_taste(judged, similar, 2)
    assert {(r.user_id, r.rank): r.item_id for r in lists.collect()} == {(u, n): i for u in range(6) for n, i in enumerate([u], 1)}
    assert "similar_item_id" not in lists._jdf.queryExecution().analyzed().toString()


def test_merging_prefers_newer_ratings_and_then_the_feed(spark, scratch):
    now = int(BASE.timestamp())
    lines = [f"1\t1\t2\t{now + 60}", f"1\t2\t2\t{now}", "1\t3\t2", "1\t3\t4\tsoon", "2\t9\t5\t 7 \tmore", "broken"]
    folder = write_folder(spark, f"{scratch}/in", ratings=rating_rows([(1, 1, 5.0, 0), (1, 2, 5.0, 0), (3, 3, 9.0, 0)]),
                          rating_lines=[("a", n, line) for n, line in enumerate(lines, 1)])
    for _ in range(2):  # a rerun changes nothing
        merged = merge_uploaded_ratings(spark, folder, f"{scratch}/out", f"{scratch}/bad")
        rows = {(r.user_id, r.item_id): (r.rating, r.source, r.rated_at is None) for r in merged.collect()}
        assert rows == {(1, 1): (2.0, "upload", False), (1, 2): (5.0, "feed", False), (1, 3): (4.0, "upload", True),
                        (2, 9): (5.0, "upload", False)}


def test_many_pairs_of_titles_are_dealt_to_more_tasks(spark, monkeypatch):
    dice = random.Random(6)
    judged = spark.createDataFrame([(u, i, dice.uniform(-1, 1)) for u in range(20) for i in range(16)],
                                   "user_id long, item_id long, deviation double")

    def found():
        similar = TA.similar_titles(judged)
        dealt = similar._jdf.queryExecution().executedPlan().toString().count(", 30), REPARTITION_BY_NUM")
        return {(r.item_id, r.rank): (r.similar_item_id, r.common_viewers) for r in similar.collect()}, dealt

    few, _ = found()
    monkeypatch.setattr(TA, "PAIRS_PER_TASK", 80)  # 2,400 pairs
    many, dealt = found()
    assert few and many == few and dealt == 2
