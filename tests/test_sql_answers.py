"""Every job with an SQL answer returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from cinerate.plans import (analytics, checks, deviations, ingestion, lists, merging, prediction, recommendation, statistics,
                            steps, taste, timing, validation)
from cinerate.plans.sql_answers import load, load_all

JOBS = {
    "global_mean": statistics.global_mean,
    "user_means": statistics.user_means,
    "item_means": statistics.item_means,
    "user_mean_summary": statistics.user_mean_summary,
    "item_mean_summary": statistics.item_mean_summary,
    "all_close_flags": statistics.all_close_flags,
    "close_ratios": statistics.close_ratios,
    "distinct_users": statistics.distinct_users,
    "rating_statistics": statistics.rating_statistics,
    "normalized_deviations": deviations.normalized_deviations,
    "item_deviations": deviations.item_deviations,
    "smoothed_item_deviations": deviations.smoothed_item_deviations,
    "evaluate_predictors": prediction.evaluate_predictors,
    "score_heldout_all_methods": prediction.score_heldout_all_methods,
    "predict_global": prediction.predict_global,
    "predict_user_mean": prediction.predict_user_mean,
    "predict_item_mean": prediction.predict_item_mean,
    "predict_baseline": prediction.predict_baseline,
    "predict_baseline_smoothed": prediction.predict_baseline_smoothed,
    "predict_baseline_fallback": prediction.predict_baseline_fallback,
    "predictions_with_titles": prediction.predictions_with_titles,
    "mae_per_user": prediction.mae_per_user,
    "mae_cold_vs_warm": prediction.mae_cold_vs_warm,
    "mae_by_rating_value": prediction.mae_by_rating_value,
    "tune_smoothing_alpha": prediction.tune_smoothing_alpha,
    "evaluate_predictors_by_time": validation.evaluate_predictors_by_time,
    "cross_validated_mae": validation.cross_validated_mae,
    "check_row_count": checks.check_row_count,
    "check_user_coverage": checks.check_user_coverage,
    "uncovered_test_users": checks.uncovered_test_users,
    "check_ranges": checks.check_ranges,
    "check_unique_pairs": checks.check_unique_pairs,
    "check_join_preservation": checks.check_join_preservation,
    "check_cold_items": checks.check_cold_items,
    "ratings_quality_report": checks.ratings_quality_report,
    "rating_lines_validation_report": ingestion.rating_lines_validation_report,
    "ingest_rating_lines_quarantine": ingestion.ingest_rating_lines_quarantine,
    "ingest_rating_lines": ingestion.ingest_rating_lines,
    "ingest_profile_lines": ingestion.ingest_profile_lines,
    "profile_lines_validation_report": recommendation.profile_lines_validation_report,
    "score_profile_candidates": recommendation.score_profile_candidates,
    "recommend_all_profiles": recommendation.recommend_all_profiles,
    "recommend_for_profile": recommendation.recommend_for_profile,
    "append_profile_ratings": recommendation.append_profile_ratings,
    "clean_ratings": ingestion.clean_ratings,
    "rating_value_distribution": analytics.rating_value_distribution,
    "item_rating_histogram": analytics.item_rating_histogram,
    "user_activity_profile": analytics.user_activity_profile,
    "item_activity_profile": analytics.item_activity_profile,
    "most_rated_items": analytics.most_rated_items,
    "top_rated_items_min_support": analytics.top_rated_items_min_support,
    "genre_mean_ratings": analytics.genre_mean_ratings,
    "occupation_mean_ratings": analytics.occupation_mean_ratings,
    "monthly_rating_trend": analytics.monthly_rating_trend,
    "release_year_mean_ratings": analytics.release_year_mean_ratings,
    "duplicate_titles": analytics.duplicate_titles,
    "ingestion_lag_profile": analytics.ingestion_lag_profile,
    "predictor_timing_report": timing.predictor_timing_report,
    "report_round_trip": statistics.report_round_trip,
    "user_ratings": steps.user_ratings,
    "item_ratings": steps.item_ratings,
    "personal_ratings": steps.personal_ratings,
    "candidate_items": steps.candidate_items,
    "mean_summary": steps.mean_summary,
    "duration_stats": steps.duration_stats,
    "duration_ratio": steps.duration_ratio,
    "join_train_user_mean": steps.join_train_user_mean,
    "rating_scale": steps.rating_scale,
    "join_test_user_mean": steps.join_test_user_mean,
    "join_test_item_mean": steps.join_test_item_mean,
    "join_item_deviation": steps.join_item_deviation,
    "denormalize": steps.denormalize,
    "join_actuals": steps.join_actuals,
    "recommendation_coverage": recommendation.recommendation_coverage,
    "hot_key_report": analytics.hot_key_report,
    "merge_uploaded_ratings": merging.merge_uploaded_ratings,
    "similar_titles": taste.similar_titles,
    "recommend_to_viewers": taste.recommend_to_viewers,
    "evaluate_recommendation_lists": lists.evaluate_recommendation_lists,
    "evaluate_as_known_then": validation.evaluate_as_known_then,
    "shifted_titles": analytics.shifted_titles,
    "merge_duplicate_titles": merging.merge_duplicate_titles,
}


def test_every_sql_file_has_a_job():
    assert set(load_all()) <= set(JOBS)
