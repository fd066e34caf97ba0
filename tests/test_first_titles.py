"""Titles to ask first against picking them one by one from plain sets, on made-up ratings."""

from __future__ import annotations

import datetime as dt
import random

from cinerate.plans.first_titles import titles_to_ask_first

RATINGS = "user_id long, item_id long, rating double, rated_at timestamp, received_at timestamp"


def test_titles_reach_most_viewers(spark, tmp_path):
    random_, now = random.Random(9), dt.datetime(2020, 1, 1)
    knows = {u: {int(random_.paretovariate(0.6)) % 90 for _ in range(random_.randint(1, 4))} for u in range(500)}
    rows = [(u, i, random_.choice([1.0, 4.0]), now, now) for u, own in knows.items() for i in own for _ in range(random_.choice([1, 1, 2]))]
    rows += [(900, 5, None, now, now), (901, 5, float("nan"), now, now), (902, 5, 9.0, now, now)]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    movies = "item_id long, title string, released_on date, video_released_on date, info_url string, genres array<string>"
    spark.createDataFrame([(i, f"t{i}", None, None, None, []) for i in range(0, 90, 2)], movies).write.parquet(f"{tmp_path}/movies.parquet")
    for k in (6, 200):
        left, expected = dict(knows), []
        while left and len(expected) < k:
            counts = {i: sum(i in own for own in left.values()) for own in left.values() for i in own}
            best = min(counts, key=lambda i: (-counts[i], i))
            left = {u: own for u, own in left.items() if best not in own}
            expected.append((len(expected) + 1, best, f"t{best}" if best % 2 == 0 else None, counts[best], 1 - len(left) / 500))
        found = sorted(map(tuple, titles_to_ask_first(spark, str(tmp_path), k).collect()))
        assert [r[:4] for r in found] == [r[:4] for r in expected]
        assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(found, expected))


def test_no_ratings(spark, tmp_path):
    spark.createDataFrame([], RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([], "item_id long, title string, released_on date, video_released_on date, info_url string, genres array<string>").write.parquet(f"{tmp_path}/movies.parquet")
    assert titles_to_ask_first(spark, str(tmp_path)).count() == 0
