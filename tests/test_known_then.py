"""Predictions as they would have been made at the time, against refitting for every test row."""

from __future__ import annotations

import datetime as dt
import random
from statistics import fmean

from pyspark.sql import functions as F

from cinerate.operators import as_of, known_then
from cinerate.operators.as_of import totals_before
from cinerate.operators.known_then import score_as_known_then

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _scale(x: float, mean: float) -> float:
    return 5 - mean if x > mean else mean - 1 if x < mean else 1


def _refit(train, user, item, at):
    """The five predictions of one test row from the ratings received before it."""
    known = [r for r in train if r[3] < at]
    if not known:
        return None
    g = fmean(r[2] for r in known)
    means = {u: fmean(r[2] for r in known if r[0] == u) for u in {r[0] for r in known}}
    if user not in means:
        return [g] * 5
    own, mean = [r for r in known if r[1] == item], means[user]
    if not own:
        return [g, mean, g, g, g]
    total = sum((r[2] - means[r[0]]) / _scale(r[2], means[r[0]]) for r in own)
    deviations = total / len(own), (total + 0.0013) / (len(own) + 0.0013 * len(means))
    return [g, mean, fmean(r[2] for r in own), *(mean + d * _scale(mean + d, mean) for d in deviations)]


def test_predictions_equal_refitting(spark, scratch, monkeypatch):
    random_ = random.Random(8)

    def moment() -> dt.datetime:
        return START + dt.timedelta(minutes=random_.choice([random_.randrange(4000), 60 * random_.randrange(60)]))

    # User 0 rates very often and title 0 is asked about very often, so that both ways to follow deviations are taken.
    train = [(random_.choice([0, 0, *range(1, 25)]), random_.choice([0, 0, *range(1, 30)]), random_.choice([1.0, 2.0, 3.5, 4.0, 5.0]), moment())
             for _ in range(400)]
    test = [(random_.randrange(28), random_.choice([0, 0, 0, *range(34)]), 3.0, moment(), i) for i in range(150)]
    spark.createDataFrame(train, "user_id long, item_id long, rating double, received_at timestamp").write.parquet(f"{scratch}/train")
    spark.createDataFrame(test, "user_id long, item_id long, rating double, rated_at timestamp, row long").write.parquet(f"{scratch}/test")
    ways = set()
    for name in ("_changes", "_answers"):
        monkeypatch.setattr(known_then, name, lambda ratings, *rest, own=getattr(known_then, name), n=name: (
            ways.add(n) if ratings.count() else None, own(ratings, *rest))[1])
    found = {r["row"]: r for r in score_as_known_then(spark.read.parquet(f"{scratch}/train"), spark.read.parquet(f"{scratch}/test")).collect()}
    assert ways == {"_changes", "_answers"}
    for user, item, _, at, row in test:
        expected = _refit(train, user, item, at)
        assert (row in found) == (expected is not None)
        if expected:
            got = [found[row][c] for c in ("pred_global", "pred_user", "pred_item", "pred_baseline", "pred_smoothed")]
            assert all(abs(a - b) < 1e-9 for a, b in zip(got, expected)), (row, got, expected)


def test_totals_before(spark):
    """Sums over hours, at the edges of hours and at equal moments."""
    events = [(k % 2, START + dt.timedelta(minutes=20 * k), float(k)) for k in range(40)]
    asks = [(k % 3, START + dt.timedelta(minutes=30 * k), k) for k in range(-1, 30)]
    found = totals_before(spark.createDataFrame(events, "key int, at timestamp, value double"),
                          spark.createDataFrame(asks, "key int, at timestamp, row int"), ["key"], "at", ["value"]).select("row", F.col("value")).collect()
    assert sorted(map(tuple, found)) == [(row, sum(v for k, t, v in events if k == key and t < at)) for key, at, row in asks]


def test_only_large_keys_are_cut_into_hours(spark, monkeypatch):
    """Key 0 is large and key 1 is not; for small keys, totals of hours would be as many rows as the events."""
    cut = []
    monkeypatch.setattr(as_of, "LARGE", 30)
    monkeypatch.setattr(as_of, "_carried", lambda rows, *rest, own=as_of._carried: (cut.extend(r.key for r in rows.select("key").distinct().collect()),
                                                                                    own(rows, *rest))[1])
    events = [(int(k % 5 == 0), START + dt.timedelta(minutes=20 * k), float(k)) for k in range(40)]
    asks = [(k % 3, START + dt.timedelta(minutes=30 * k), k) for k in range(-1, 30)]
    found = totals_before(spark.createDataFrame(events, "key int, at timestamp, value double"),
                          spark.createDataFrame(asks, "key int, at timestamp, row int"), ["key"], "at", ["value"]).select("row", "value").collect()
    assert sorted(map(tuple, found)) == [(row, sum(v for k, t, v in events if k == key and t < at)) for key, at, row in asks]
    assert cut == [0]
