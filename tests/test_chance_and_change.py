"""Confidence of error differences, returning viewers, shifts and learned factors, on tables made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.functions.lines import parse_profile_lines
from cinerate.operators.confidence import error_differences
from cinerate.operators.predict import METHODS, PREDICTION_COLUMNS
from cinerate.plans import analytics, approximate, factors

RATINGS = "user_id long, item_id long, rating double, rated_at timestamp, received_at timestamp"


def _moment(day: float) -> dt.datetime:
    return dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


@pytest.mark.parametrize("viewers", [12, 600])
def test_confidence_equals_plain_resampling(spark, viewers):
    random = np.random.default_rng(viewers)
    rows = [(u, 3.0, *(3 + random.normal(0.1 * k, 0.5) + (u % 5) / 5 for k in range(5))) for u in range(viewers) for _ in range(random.integers(1, 9))]
    scored = spark.createDataFrame(rows, ["user_id", "rating", *(PREDICTION_COLUMNS[m] for m in METHODS)])
    found = error_differences(scored).collect()
    assert sorted(found) == sorted(error_differences(scored.orderBy(F.desc("user_id")).repartition(3)).collect()) or np.allclose(
        [r[2:] for r in sorted(found)], [r[2:] for r in sorted(error_differences(scored.repartition(3)).collect())])
    sums = np.zeros((viewers, 6))
    for u, rating, *predictions in rows:
        sums[u] += [1, *(abs(p - rating) for p in predictions)]
    drawn = np.array([np.bincount(random.integers(0, viewers, viewers), minlength=viewers) @ sums for _ in range(20_000)])
    errors, exact = drawn[:, 1:] / drawn[:, :1], sums.sum(0)[1:] / sums.sum(0)[0]
    assert len(found) == 10
    for r in found:
        a, b = METHODS.index(r["method"]), METHODS.index(r["other_method"])
        low, high = np.quantile(errors[:, a] - errors[:, b], [0.025, 0.975])
        assert r["method"] < r["other_method"] and abs(r["difference"] - (exact[a] - exact[b])) < 1e-9
        assert max(abs(r["low"] - low), abs(r["high"] - high)) < 0.1 * (high - low)


def test_no_test_rows(spark):
    none = spark.createDataFrame([], "user_id long, rating double, " + ", ".join(f"{c} double" for c in PREDICTION_COLUMNS.values()))
    assert [tuple(r)[2:] for r in error_differences(none).collect()] == [(None, None, None)] * 10


def test_returning_viewers(spark, scratch):
    """Few viewers are counted exactly, many nearly so; nobody returns between the last two months."""
    active = {0: range(100_000), 31: range(70_000, 130_000), 60: range(90, 190), 91: range(150, 400), 121: range(1000, 1003)}
    rows = spark.createDataFrame([(day, min(own), max(own)) for day, own in active.items()], "day int, low long, high long")
    start = F.lit(_moment(0)).cast("timestamp")
    rows = rows.select(F.explode(F.sequence("low", "high")).alias("user_id"), F.lit(1).cast("long").alias("item_id"), F.lit(3.0).alias("rating"),
                       F.timestamp_add("DAY", F.col("day"), start).alias("rated_at"))
    rows.withColumn("received_at", F.col("rated_at")).write.parquet(f"{scratch}/ratings.parquet")
    found = approximate.returning_viewers(spark, scratch).collect()
    assert len(found) == 10
    days = {_moment(day).date().replace(day=1): set(own) for day, own in active.items()}
    for month, later_month, viewers, later, returning in found:
        one, other = days[month], days[later_month]
        both, either = len(one & other), len(one | other)
        slack = 0.1 * (both * either) ** 0.5 if either > 2000 else 0
        assert abs(returning - both) <= slack and abs(viewers - len(one)) <= 0.05 * len(one) and abs(later - len(other)) <= 0.05 * len(other)
        assert either > 2000 or (viewers, later) == (len(one), len(other))


def test_shifts_are_found_where_planted(spark, scratch):
    random = np.random.default_rng(5)
    rows = []
    for item in range(12):
        for day in range(120):
            low = item % 3 == 0 and day >= 70  # every third title is suddenly rated low
            rows.append((day, item, float(random.integers(1, 3) if low else random.integers(3, 6)), _moment(day), _moment(day)))
    rows += [(1, 50, 4.0, _moment(d), _moment(d)) for d in range(9)] + [(1, 51, 4.0, _moment(1), _moment(1)), (2, 51, 5.0, _moment(1.5), _moment(2))]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch}/ratings.parquet")
    found = {r["item_id"]: r for r in analytics.shifted_titles(spark, scratch).collect()}
    assert set(found) == set(range(12)) and {i for i, r in found.items() if r["shifted"]} == {0, 3, 6, 9}
    assert all(found[i]["shift_day"] == _moment(70).date() for i in (0, 3, 6, 9))


def test_factors_take_any_id(spark, scratch):
    big = 1 << 40
    rows = [(big + u, -big - i, 5.0 if (u + i) % 2 else 1.0, _moment(u), _moment(i)) for u in range(30) for i in range(20) if (u * i) % 7]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([r for r in rows if r[0] % 3 == 0], RATINGS).write.parquet(f"{scratch}/heldout_ratings.parquet")
    found = factors.predict_by_learned_factors(spark, scratch, f"{scratch}/model").collect()
    assert found and np.mean([abs(r["prediction"] - r["rating"]) for r in found]) < 1
    again = factors.score_with_factors(spark, spark.createDataFrame([(big, -big), (7, 7)], "user_id long, item_id long"), f"{scratch}/model")
    assert all(1 <= r["prediction"] <= 5 for r in again.collect())


def test_a_line_break_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([("5,Title,4\r",), ("5,Title,4\n",), ("5,Title,4",)], "line string")
    assert [r["well_formed"] for r in parse_profile_lines(lines).collect()] == [False, False, True]
