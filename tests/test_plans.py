"""Physical plans: no Python evaluation, pruned scans, reused shuffles and bounded top-k."""

from __future__ import annotations

import pytest

from cinerate.plans import (analytics, approximate, checks, prediction, recommendation, statistics,
                            validation)
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def final_plan(df) -> str:
    """The adaptive plan as it ran (run through the DataFrame's own query execution)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0]


@pytest.mark.parametrize("job", [
    prediction.evaluate_predictors, prediction.predict_baseline, statistics.rating_statistics,
    recommendation.recommend_all_profiles, validation.cross_validated_mae, checks.ratings_quality_report,
    analytics.genre_mean_ratings])
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_training_rows_are_deduplicated_once(spark):
    plan = final_plan(prediction.predict_baseline(spark, data_dir("sf0.01")))
    # One scan of ratings and one of heldout_ratings: every other use is a reused exchange.
    assert plan.count("FileScan parquet") == 2
    assert "ReusedExchange" in plan


def test_scan_reads_only_needed_columns(spark):
    df = approximate.approx_distinct_users(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_profile_filter_reaches_the_scan(spark):
    lines = recommendation._profile(spark, data_dir("sf0.01"), 90000001)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(profile_id), EqualTo(profile_id,90000001)]" in plan


def test_top_k_is_take_ordered(spark):
    plan = analytics.most_rated_items(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_per_profile_top_k_limits_before_the_shuffle(spark):
    plan = recommendation.recommend_all_profiles(spark, data_dir("sf0.01"), write=False)._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in plan.toString()


def test_quality_report_joins_no_table(spark):
    plan = final_plan(checks.ratings_quality_report(spark, data_dir("sf0.01")))
    assert "HashJoin" not in plan and "SortMergeJoin" not in plan
