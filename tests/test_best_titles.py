"""The best unrated titles against scoring every title for every viewer."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinerate.operators.best_titles import best_unrated, title_depths
from cinerate.operators.predict import baseline_prediction


def _prediction(mean: float, score: float | None, g: float) -> float:
    if score is None:
        return g
    x = mean + score
    return mean + score * (5 - mean if x > mean else mean - 1 if x < mean else 1)


@pytest.fixture(scope="module")
def titles():
    """Deviations that tie exactly, tie only after rounding, or not at all, and titles without any."""
    random_ = random.Random(2)
    close = [random_.choice([1.0, 0.5, 0.0, -1.0]) + random_.choice([0, 1e-7, 3e-7, -1e-7, 2e-6]) for _ in range(150)]
    scores = [*close, *(random_.uniform(-1, 1) for _ in range(150)), *[1.0] * 40, *[None] * 60]
    random_.shuffle(scores)
    return list(enumerate(scores, 1000))


def test_lists_equal_full_rankings(spark, scratch, titles):
    random_, g = random.Random(4), 3.5
    # Made up for the test: means at both ends of the scale, where whole groups of titles tie, and someone who rated nearly all.
    viewers = {u: random_.choice([1.0, 5.0, 4.999999, 1.000001, 3.5, 3.0, random_.uniform(1, 5)]) for u in range(60)}
    order = sorted(titles, key=lambda t: -(t[1] or 0))
    rated = {u: {i for i, _ in random_.sample(order[:200], random_.choice([0, 1, 9, 60]))} for u in viewers}
    rated[7] = {i for i, _ in titles[:-2]}
    spark.createDataFrame([("m", i, s) for i, s in titles], "method string, item_id long, score double").repartition(3).write.parquet(f"{scratch}/titles")
    table = spark.createDataFrame([(u, len(rated[u]), m) for u, m in viewers.items()], "user_id long, rated long, mean double")
    pairs = spark.createDataFrame([(u, i) for u, own in rated.items() for i in own], "user_id long, item_id long")
    found = best_unrated(table, pairs, spark.read.parquet(f"{scratch}/titles"),
                         lambda _, score: baseline_prediction(F.col("mean"), score, F.lit(g), 1.0, 5.0)).collect()
    got = {u: [] for u in viewers}
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["user_id"]].append(r["item_id"])
    for u, mean in viewers.items():
        own = sorted((-round(_prediction(mean, s, g), 6), i) for i, s in titles if i not in rated[u])
        assert got[u] == [i for _, i in own[:5]], (u, mean)


def test_depths(spark, scratch, titles):
    spark.createDataFrame([("m", i, s) for i, s in titles], "method string, item_id long, score double").repartition(5).write.parquet(f"{scratch}/titles")
    expected = set()
    for i, score in titles:
        before = sum(1 for j, other in titles if j < i and (score is None) == (other is None) and (score is None or other >= score))
        if before < 8:
            expected.add((i, before))
    found = {(r["item_id"], r["depth"]) for r in title_depths(spark.read.parquet(f"{scratch}/titles"), 8).collect()}
    assert found == expected


def test_no_list_is_sorted_anew_for_each_viewer(spark, scratch, titles):
    spark.createDataFrame([("m", i, s) for i, s in titles], "method string, item_id long, score double").write.parquet(f"{scratch}/titles")
    viewers = spark.createDataFrame([(1, 1, 3.0)], "user_id long, rated long, mean double")
    rated = spark.createDataFrame([(1, 1000)], "user_id long, item_id long")
    found = best_unrated(viewers, rated, spark.read.parquet(f"{scratch}/titles"), lambda _, score: F.col("mean") + score)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(collect_list" in plan and "array_sort(" not in plan and "transform(" not in plan
