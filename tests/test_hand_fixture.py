"""Exact values on a ten-rating example computed by hand with fractions."""

from __future__ import annotations

import pytest

from cinerate.plans import deviations, prediction, recommendation, statistics, validation
from tests.fixtures import TEST, TRAIN, rating_rows, write_folder

F3 = 16 / 5


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    profile = [(500, 1, "1,A,4"), (500, 2, "2,B,"), (500, 3, "3,C"), (500, 4, '4,"D, The",'), (500, 5, "9,E,-999")]
    # Invalid and repeated rows that must not change any result.
    clean = rating_rows(TRAIN)
    dirty = clean + [clean[0]] + rating_rows([(9, 9, float("nan")), (9, 9, None), (9, 9, 7.0)], start=100)
    write_folder(spark, folder, ratings=dirty, heldout_ratings=rating_rows(TEST, start=200),
                 movies=[(i, f"T{i}", None, None, None, []) for i in (1, 2, 3, 4, 9)],
                 profile_lines=profile)
    return folder


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_statistics(spark, hand):
    s = statistics.rating_statistics(spark, hand).first()
    assert s["global_mean"] == pytest.approx(F3)
    assert (s["user_mean_min"], s["user_mean_max"], s["user_mean_avg"]) == pytest.approx((2, 5, 7 / 2))
    assert (s["item_mean_min"], s["item_mean_max"], s["item_mean_avg"]) == pytest.approx((8 / 3, 5, 10 / 3))
    assert s["users_close_ratio"] == pytest.approx(1 / 4)
    assert s["items_close_ratio"] == pytest.approx(1 / 4)
    assert s["users_all_close"] is False and s["items_all_close"] is False


def test_item_deviations(spark, hand):
    d = by_key(deviations.item_deviations(spark, hand), "item_id")
    assert [d[(i,)]["item_deviation"] for i in (1, 2, 3, 4)] == pytest.approx([1, -1 / 3, -1 / 3, 0])
    s = by_key(deviations.smoothed_item_deviations(spark, hand), "item_id")
    assert [s[(i,)]["smoothed_deviation"] for i in (1, 2, 3, 4)] == pytest.approx(
        [0.998055, -0.332324, -0.332324, 0.000648], abs=1e-6)


EXPECTED = {
    # (user, item): global, per_user, per_item, baseline, smoothed
    (1, 4): (F3, 3, 3, 3, 3.001297),
    (2, 3): (F3, 4, 8 / 3, 3, 3.003028),
    (2, 9): (F3, 4, F3, F3, 3.2),
    (3, 1): (F3, 2, 5, 5, 4.994165),
    (4, 1): (F3, 5, 5, 5, 5.0),
    (4, 2): (F3, 5, 8 / 3, 11 / 3, 3.670704),
}


@pytest.mark.parametrize("job,column", [
    (prediction.predict_global, 0), (prediction.predict_user_mean, 1), (prediction.predict_item_mean, 2),
    (prediction.predict_baseline, 3), (prediction.predict_baseline_smoothed, 4)])
def test_predictions(spark, hand, job, column):
    got = by_key(job(spark, hand), "user_id", "item_id")
    assert set(got) == set(EXPECTED)
    for key, values in EXPECTED.items():
        assert got[key]["prediction"] == pytest.approx(values[column], abs=1e-6)


def test_mae(spark, hand):
    mae = {r["method"]: r["mae"] for r in prediction.evaluate_predictors(spark, hand).collect()}
    assert mae == pytest.approx({"global": 14 / 15, "per_user": 3 / 2, "per_item": 19 / 30,
                                 "baseline": 67 / 90, "baseline_smoothed": 0.746378}, abs=1e-6)


def test_alpha_zero_equals_baseline(spark, hand):
    rows = {r["alpha"]: r for r in prediction.tune_smoothing_alpha(spark, hand, grid=[0.0, 0.0013]).collect()}
    assert rows[0.0]["mae"] == pytest.approx(67 / 90)
    assert rows[0.0]["best"] and not rows[0.0013]["best"]


def test_recommendation_ranks_cold_item_and_ties(spark, hand):
    ranked = recommendation.recommend_for_profile(spark, hand, profile_id=500).collect()
    assert [r["item_id"] for r in ranked] == [4, 9, 2, 3]
    assert [r["prediction"] for r in ranked] == pytest.approx([4, 36 / 11, 3, 3])
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert ranked[0]["title"] == "D, The"


def test_append_profile_ratings(spark, hand):
    rows = recommendation.append_profile_ratings(spark, hand, profile_id=500).collect()
    assert len(rows) == 11
    assert (5, 1, 4.0) in [tuple(r) for r in rows]


def test_unknown_user_fails_strict_and_falls_back(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), ratings=rating_rows(TRAIN),
                          heldout_ratings=rating_rows(TEST + [(7, 1, 3.0)], start=200))
    with pytest.raises(Exception, match="no training rating"):
        prediction.predict_user_mean(spark, folder).collect()
    with pytest.raises(Exception, match="no training rating"):
        prediction.evaluate_predictors(spark, folder).collect()
    with pytest.raises(Exception, match="no training rating"):
        prediction.predict_baseline(spark, folder).count()
    item = by_key(prediction.predict_item_mean(spark, folder), "user_id", "item_id")
    assert item[(7, 1)]["prediction"] == pytest.approx(5)
    fb = by_key(prediction.predict_baseline_fallback(spark, folder), "user_id", "item_id")
    assert fb[(7, 1)]["prediction"] == pytest.approx(F3) and fb[(7, 1)]["known_user"] is False


def test_changed_mind_counts_twice_but_exact_repeat_once(spark, tmp_path):
    test = rating_rows(TEST, start=200)
    repeat_same = test + [test[0]]
    changed = test + rating_rows([(1, 4, 4.0)], start=300)
    a = write_folder(spark, str(tmp_path / "a"), ratings=rating_rows(TRAIN), heldout_ratings=repeat_same)
    b = write_folder(spark, str(tmp_path / "b"), ratings=rating_rows(TRAIN), heldout_ratings=changed)
    mae_a = {r["method"]: r["mae"] for r in prediction.evaluate_predictors(spark, a).collect()}
    mae_b = {r["method"]: r["mae"] for r in prediction.evaluate_predictors(spark, b).collect()}
    assert mae_a["baseline"] == pytest.approx(67 / 90)
    assert mae_b["baseline"] == pytest.approx(82 / 105)


def test_all_close_readings_differ(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), ratings=rating_rows([(1, 1, 1.0), (1, 2, 5.0), (2, 1, 5.0),
                                                                     (2, 2, 1.0)]))
    flags = {r["level"]: r for r in statistics.all_close_flags(spark, folder).collect()}
    assert flags["ratings"]["users_all_close"] is False
    assert flags["means"]["users_all_close"] is True and flags["means"]["items_all_close"] is True


def test_close_is_strict(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), ratings=rating_rows([(1, 1, 3.0), (2, 1, 4.0)]))
    r = statistics.close_ratios(spark, folder).first()
    assert r["users_close_ratio"] == 0.0 and r["items_close_ratio"] == 1.0


def _mean(values):
    return sum(values) / len(values)


def _refitted_errors(rows, fold):
    """Mean absolute error of four predictors on one fold, each fitted on the other folds row by row."""
    train = [r for r in rows if (r[0] + 2 * r[1]) % 5 != fold]
    g = _mean([r for _, _, r in train])
    user_mean = {u: _mean([r for v, _, r in train if v == u]) for u, _, _ in train}

    def room(x, m):
        return 5 - m if x > m else m - 1 if x < m else 1

    errors = {"global": [], "per_user": [], "per_item": [], "baseline": []}
    for u, i, rating in rows:
        if (u + 2 * i) % 5 != fold:
            continue
        own = [(v, r) for v, j, r in train if j == i]
        guess = dict.fromkeys(errors, g)
        if u in user_mean:
            m = guess["per_user"] = user_mean[u]
            if own:
                d = _mean([(r - user_mean[v]) / room(r, user_mean[v]) for v, r in own])
                guess |= {"per_item": _mean([r for _, r in own]), "baseline": m + d * room(m + d, m)}
        for method, value in guess.items():
            errors[method].append(abs(value - rating))
    return {method: _mean(own) for method, own in errors.items() if own}


def test_cross_validation_matches_brute_force(spark, hand):
    rows = validation.cross_validated_mae(spark, hand).collect()
    for fold in range(5):
        got = {r["method"]: r["mae"] for r in rows if r["fold"] == fold and r["method"] != "baseline_smoothed"}
        assert got == pytest.approx(_refitted_errors(TRAIN, fold))
    # Every row is a test row exactly once across the folds.
    per_fold = {}
    for r in rows:
        per_fold.setdefault(r["fold"], set()).add(r["test_rows"])
    assert all(len(v) == 1 for v in per_fold.values())
    assert sum(next(iter(v)) for v in per_fold.values()) == len(TRAIN)


def test_rejected_profile_fails(spark, tmp_path):
    lines = [(7, 1, "1,A,"), (7, 2, "2,B,"), (8, 1, "1,A,4"), (8, 2, "1,A again,"), (9, 1, "x,A,3")]
    folder = write_folder(spark, str(tmp_path), ratings=rating_rows(TRAIN), profile_lines=lines)
    for pid, reason in [(7, "no_rated_line"), (8, "repeated_item"), (9, "malformed_line")]:
        with pytest.raises(ValueError, match=reason):
            recommendation.recommend_for_profile(spark, folder, profile_id=pid)
    report = {r["profile_id"]: r for r in recommendation.profile_lines_validation_report(spark, folder).collect()}
    assert report[8]["repeated_items"] == 1 and not report[8]["accepted"]
    assert report[9]["malformed"] == 1
