"""Predictions for titles that nobody has rated, on tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cinerate.operators import new_titles as NT
from cinerate.plans.new_titles import predict_cold_titles, score_new_titles
from cinerate.plans.prediction import predict_baseline
from cinerate.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.fixtures import rating_rows, write_folder


def _error(predictions) -> float:
    return predictions.agg(F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()[0]


def test_genre_tastes_carry_over_to_new_titles(spark, scratch):
    dice = random.Random(11)

    def likes(user, item):
        return user, item, 4.0 if user % 2 == item % 2 else 2.0

    train = [likes(u, i) for u in range(60) for i in dice.sample(range(80), 30)]
    test = [likes(u, i) for u in range(60) for i in range(80, 90)]
    movies = [(i, f"Title {i}", None, None, None, ["War" if i % 2 else "Comedy"]) for i in range(90)]
    folder = write_folder(spark, f"{scratch}/in", ratings=rating_rows(train), heldout_ratings=rating_rows(test), movies=movies)
    found = predict_cold_titles(spark, folder, f"{scratch}/model")
    assert found.count() == len(test)
    assert _error(found) < _error(predict_baseline(spark, folder)) / 2

    # The stored model scores titles, genres and viewers that it never saw; a repeated title gives no repeated row.
    released = dt.date(1999, 1, 1)
    newer = spark.createDataFrame([(200, "New", released, None, None, ["War", None, "War"]), (200, "New", None, None, None, []),
                                   (201, "Other", released, None, None, ["Opera"]), (202, "Bare", None, None, None, None)], SCHEMAS["movies"])
    rows = spark.createDataFrame([(u, i) for u in (1, 999) for i in (200, 201, 202, 203)], "user_id long, item_id long")
    scored = {(r.user_id, r.item_id): r.prediction for r in score_new_titles(spark, rows, newer, f"{scratch}/model").collect()}
    assert len(scored) == 8 and all(1 <= p <= 5 for p in scored.values())
    assert scored[1, 200] > 3.5 and abs(scored[999, 203] - 3) < 0.2


def test_new_titles_are_predicted_no_worse_than_by_the_baseline(spark):
    folder = data_dir("sf0.01")
    found = predict_cold_titles(spark, folder)
    cold = predict_baseline(spark, folder).join(found.select("item_id").distinct(), "item_id", "left_semi")
    assert found.count() == cold.count() > 300
    assert _error(found) <= _error(cold)


def test_ratings_dealt_to_more_tasks_teach_the_same(spark, monkeypatch):
    monkeypatch.setattr(NT, "RATINGS_PER_TASK", 7)  # so that titles are spread too
    dice = random.Random(12)
    train = spark.createDataFrame([(u, i, float(dice.randint(1, 5))) for u in range(12) for i in range(10)], "user_id long, item_id long, rating double")
    movies = spark.createDataFrame([(i, f"Title {i}", None, None, None, ["War", "Drama"][:i % 3]) for i in range(10)], SCHEMAS["movies"])

    def tastes(tasks):
        viewers = NT.learn(train, movies, tasks)[1]
        plan = viewers._jdf.queryExecution().executedPlan().toString()
        return {r.user_id: {f: round(x, 9) for f, x in r.tastes.items()} for r in viewers.collect()}, ", 30), REPARTITION_BY_NUM" in plan

    dealt, usual = tastes(30), tastes(None)
    assert dealt[0] == usual[0] and len(usual[0]) == 12
    assert dealt[1] and not usual[1]
