"""Central titles against the dense solution of the same equations, on likes made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cinerate.operators import walk
from cinerate.plans import taste
from tests.fixtures import rating_rows, write_folder


def _dense(likes: set[tuple[int, int]], start_over: float) -> dict[int, float]:
    users, items = sorted({u for u, _ in likes}), sorted({i for _, i in likes})
    table = np.array([[(u, i) in likes for i in items] for u in users], float)
    step = (table / table.sum(1, keepdims=True)).T @ (table / table.sum(0))
    shares = np.linalg.solve(np.eye(len(items)) - (1 - start_over) * step, np.full(len(items), start_over / len(items)))
    return dict(zip(items, shares))


def test_shares_equal_the_dense_solution(spark, scratch, monkeypatch):
    dice = random.Random(2)
    likes = {(u, i) for u in range(40) for i in range(25) if dice.random() < 3 / (i + 3)} | {(100, 90), (100, 91), (101, 92)}
    rows = spark.createDataFrame(sorted(likes), "user_id long, item_id long")
    for start_over, rows_per_task in ((0.3, 7), (0.6, 1000)):
        monkeypatch.setattr(walk, "TARGET_ROWS_PER_TASK", rows_per_task)
        found = {r.item_id: r.share for r in walk.central_titles(rows, f"{scratch}/{start_over}", start_over, 1e-7).collect()}
        expected = _dense(likes, start_over)
        assert found.keys() == expected.keys()
        assert max(abs(found[i] - expected[i]) for i in expected) < 1e-6
        assert abs(sum(found.values()) - 1) < 1e-6
    assert walk.rounds_needed(0.3, 1e-7) <= 15


def test_only_current_likes_count(spark, scratch):
    ratings = [(1, 1, 5.0), (1, 2, 5.0), (1, 2, 1.0), (2, 3, 4.0), (2, 4, 3.0), (3, 1, 9.0)]
    folder = write_folder(spark, f"{scratch}/in", ratings=rating_rows(ratings), movies=[(1, "One", None, None, None, [])])
    rows = taste.central_titles(spark, folder).orderBy("item_id").collect()
    assert [(r.item_id, r.title, r.likes, round(r.share, 5)) for r in rows] == [(1, "One", 1, 0.5), (3, None, 1, 0.5)]
    empty = write_folder(spark, f"{scratch}/empty")
    assert taste.central_titles(spark, empty).select(F.col("share")).count() == 0
