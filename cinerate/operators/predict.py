"""The five rating predictors, evaluated together in one pass over the test rows.

For every test row:

* global: the training mean g;
* per_user: the user's training mean m_u;
* per_item: the item's training mean, or g for an item never rated in training;
* baseline: m_u + d_i * scale(m_u + d_i, m_u), or g for a cold item (not m_u);
* baseline_smoothed: the same with d_i = (sum_i + alpha) / (n_i + U * alpha).

A test user absent from training has no m_u. ``unknown_user`` decides:

* ``"fail"`` (default): the plan fails, as the strict predictors cannot score it;
* ``"keep"``: methods that need no user (global, per_item) predict as usual,
  the user-based ones (per_user, both baselines) predict g;
* ``"global_mean"``: every method predicts g for such rows.

Rows are flagged with ``known_user`` either way.

The test rows are joined to the user table and the item table once each;
the one-row totals are broadcast. Nothing is clamped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, denormalize, smoothed_deviation
from cinerate.operators.joins import key_counts, lookup_join
from cinerate.operators.model import RatingModel

METHODS = ["global", "per_user", "per_item", "baseline", "baseline_smoothed"]

PREDICTION_COLUMNS = {
    "global": "pred_global",
    "per_user": "pred_user",
    "per_item": "pred_item",
    "baseline": "pred_baseline",
    "baseline_smoothed": "pred_smoothed",
}

UNKNOWN_USER_MESSAGE = "a test rating's user has no training rating"


def require_known_users(scored: DataFrame, flag: str = "known_user") -> DataFrame:
    """Fail the plan when any row has an unknown user.

    The guard is a filter on ``assert_true``, which stays in the plan under
    column pruning, so every action over the result checks it.
    """
    return scored.where(F.assert_true(F.col(flag), F.lit(UNKNOWN_USER_MESSAGE)).isNull())


def baseline_prediction(user_mean: Column, item_deviation: Column, g: Column, lo: float, hi: float) -> Column:
    """The baseline rule with its fallbacks: g for a cold item or an unknown user."""
    return (F.when(user_mean.isNull() | item_deviation.isNull(), g)
            .otherwise(denormalize(user_mean, item_deviation, lo, hi)))


def score(model: RatingModel, test: DataFrame, alpha: float = DEFAULT_ALPHA,
          unknown_user: str = "fail") -> DataFrame:
    """Test rows plus pred_global, pred_user, pred_item, pred_baseline, pred_smoothed.

    Extra columns: known_user and cold_item. ``unknown_user`` is 'fail',
    'keep' or 'global_mean' (see the module documentation).
    """
    if unknown_user not in ("fail", "keep", "global_mean"):
        raise ValueError("unknown_user must be 'fail', 'keep' or 'global_mean'")
    users = model.users.select("user_id", "user_mean")
    items = model.items.select("item_id", "item_mean", "item_ratings", "deviation_sum", "item_deviation")
    totals = F.broadcast(model.totals.select(F.col("global_mean").alias("_g"), F.col("users").alias("_users")))
    # Test rows may concentrate on one viewer or one title: both lookups spread hot keys. The
    # user lookup keeps rows one to one, so titles are counted on the test rows themselves.
    with_users = lookup_join(test, users, "user_id")
    joined = lookup_join(with_users, items, "item_id", counts=key_counts(test, ["item_id"])).crossJoin(totals)
    g = F.col("_g")
    m = F.col("user_mean")
    known = m.isNotNull()
    smoothed = smoothed_deviation("deviation_sum", "item_ratings", "_users", alpha)
    item_prediction = F.coalesce(F.col("item_mean"), g)
    if unknown_user == "global_mean":
        item_prediction = F.when(known, item_prediction).otherwise(g)
    out = joined.select(
        *[F.col(c) for c in test.columns],
        g.alias("pred_global"),
        F.coalesce(m, g).alias("pred_user"),
        item_prediction.alias("pred_item"),
        baseline_prediction(m, F.col("item_deviation"), g, model.lo, model.hi).alias("pred_baseline"),
        baseline_prediction(m, smoothed, g, model.lo, model.hi).alias("pred_smoothed"),
        known.alias("known_user"),
        F.col("item_ratings").isNull().alias("cold_item"),
    )
    if unknown_user == "fail":
        out = require_known_users(out)
    return out


def single_method(scored: DataFrame, method: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` plus one method's prediction as ``prediction``."""
    return scored.select(*keep, F.col(PREDICTION_COLUMNS[method]).alias("prediction"))


def long_form(scored: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (test row, method): ``keep`` columns, method, prediction."""
    pairs = ", ".join(f"'{m}', {PREDICTION_COLUMNS[m]}" for m in METHODS)
    return scored.selectExpr(*keep, f"stack({len(METHODS)}, {pairs}) as (method, prediction)")
