"""Properties: results ignore row order, partitioning and repeats; checks catch broken input."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerate.operators import checks as C
from cinerate.operators import model as MD
from cinerate.operators.predict import score
from cinerate.plans import approximate, sampling
from cinerate.plans.inputs import train_rows
from tests.compare import run_sql
from tests.conftest import data_dir

ratings = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 6), st.sampled_from([1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0])),
    min_size=1, max_size=40)


def _df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=ratings, test=ratings)
def test_invariants_hold_and_order_does_not_matter(spark, train, test):
    train_df = _df(spark, train)
    test_df = _df(spark, [t for t in test if t[0] in {u for u, _, _ in train}])
    model = MD.fit(train_df)
    devs = MD.deviations(train_df, model.users)
    assert C.ranges(devs, score(model, test_df).withColumnRenamed("pred_baseline", "prediction")).first()["passed"]
    assert C.join_preservation(train_df, devs).first()["passed"]
    cold = C.cold_items(train_df, test_df).first()
    assert cold["passed"] and cold["test_rows"] == len(test_df.collect())
    # Same predictions from reversed, repartitioned input.
    again = MD.fit(_df(spark, list(reversed(train))).repartition(3))
    a = sorted(map(tuple, score(model, test_df).select("user_id", "item_id", "pred_smoothed").collect()))
    b = sorted(map(tuple, score(again, test_df).select("user_id", "item_id", "pred_smoothed").collect()))
    assert all(x[:2] == y[:2] and math.isclose(x[2], y[2], abs_tol=1e-9) for x, y in zip(a, b))


def test_alpha_zero_smoothing_equals_plain_baseline(spark):
    train = train_rows(spark, data_dir("sf0.01"))
    scored = score(MD.fit(train), train.limit(500), alpha=0.0).collect()
    assert all(math.isclose(r["pred_baseline"], r["pred_smoothed"], abs_tol=1e-12) for r in scored)


def test_random_split_is_disjoint_complete_and_near_twenty_percent(spark):
    split = sampling.random_split(spark, data_dir("sf0.01"))
    rows = split.groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    n = sum(counts.values())
    assert n == train_rows(spark, data_dir("sf0.01")).count()
    assert abs(counts["test"] / n - 0.2) <= 5 * math.sqrt(0.16 / n)


def test_unique_pairs_check_catches_repeats(spark):
    rows = [(1, 1, 3.0), (1, 1, 4.0), (2, 1, 5.0)]
    r = C.unique_pairs(_df(spark, rows)).first()
    assert (r["rows"], r["pairs"], r["repeated_pairs"], r["passed"]) == (3, 2, 1, False)


def test_row_count_check(spark):
    assert not C.row_count(spark.range(4), "t", 5).first()["passed"]
    assert C.row_count(spark.range(4), "t", 4).first()["passed"]


EXACT = "WITH v AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5) "


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_tolerance(spark, scale):
    folder = data_dir(scale)
    got = approximate.approx_distinct_users(spark, folder).first()
    _, exact = run_sql(folder, EXACT + "SELECT count(DISTINCT user_id), count(DISTINCT item_id) FROM v")
    users, items = exact[0]
    assert abs(got["users"] - users) <= 0.05 * users
    assert abs(got["items"] - items) <= 0.05 * items
    raters = {r["item_id"]: r["raters"] for r in approximate.approx_raters_per_item(spark, folder).collect()}
    _, per_item = run_sql(folder, EXACT + "SELECT item_id, count(DISTINCT user_id) FROM v GROUP BY item_id")
    for item, n in per_item:
        assert abs(raters[item] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    _, means = run_sql(folder, "WITH t AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT "
                               "isnan(rating) AND rating BETWEEN 1 AND 5) SELECT avg(rating) FROM t GROUP BY user_id")
    values = sorted(m[0] for m in means)
    n = len(values)

    def q(p):
        p = min(max(p, 0.0), 1.0)
        k = max(math.ceil(p * n), 1)
        return values[k - 1]
    for r in approximate.approx_user_mean_quantiles(spark, folder).collect():
        assert q(r["p"] - 0.01) - 1e-9 <= r["value"] <= q(r["p"] + 0.01) + 1e-9


def test_approximate_top_items_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r["item_id"]: r["est_ratings"] for r in approximate.approx_most_rated_items(spark, folder).collect()}
    _, exact = run_sql(folder, "WITH t AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT "
                               "isnan(rating) AND rating BETWEEN 1 AND 5) SELECT item_id, count(*) FROM t "
                               "GROUP BY item_id ORDER BY 2 DESC")
    total = sum(c for _, c in exact)
    c20 = exact[min(19, len(exact) - 1)][1]
    counts = dict(exact)
    assert len(got) == min(20, len(exact))
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * total
        assert counts[item] >= c20 - 0.002 * total
    for item, c in exact:
        if c > c20 + 0.002 * total:
            assert item in got


def test_random_split_share_holds_within_time_slices(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    split = sampling.random_split(spark, data_dir("sf0.1"))
    sliced = split.withColumn("slice", F.ntile(10).over(Window.orderBy("rated_at")))
    for r in sliced.groupBy("slice").agg(F.count("*").alias("n"), F.avg((F.col("split") == "test").cast("double"))
                                         .alias("share")).collect():
        assert abs(r["share"] - 0.2) <= 5 * math.sqrt(0.16 / r["n"])


def test_random_split_labels_do_not_depend_on_partitioning(spark):
    rows = train_rows(spark, data_dir("sf0.01"))
    a = sampling.label_split(rows)
    b = sampling.label_split(rows.repartition(7))
    assert a.exceptAll(b).count() == 0
