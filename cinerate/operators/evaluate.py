"""Mean absolute error of the predictors, overall and by segment.

Errors of all five methods are taken in one aggregation over the scored
rows and then unpivoted to one row per method, so the test set is scanned
and joined once however many methods or segments are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.operators.predict import METHODS, PREDICTION_COLUMNS


def mae(scored: DataFrame, prediction: str = "prediction", rating: str = "rating") -> DataFrame:
    """One row: mae = mean |prediction - rating| (NULL on no rows)."""
    return scored.agg(F.avg(F.abs(F.col(prediction) - F.col(rating))).alias("mae"))


def _method_aggregates(with_bias: bool) -> list:
    aggs = []
    for method in METHODS:
        err = F.col(PREDICTION_COLUMNS[method]) - F.col("rating")
        aggs.append(F.avg(F.abs(err)).alias(f"mae__{method}"))
        if with_bias:
            aggs.append(F.avg(err).alias(f"bias__{method}"))
    return aggs


def _unpivot(agg: DataFrame, group_cols: list[str], with_bias: bool, with_rows: bool) -> DataFrame:
    fields = []
    for method in METHODS:
        parts = [F.lit(method).alias("method"), F.col(f"mae__{method}").alias("mae")]
        if with_bias:
            parts.append(F.col(f"bias__{method}").alias("bias"))
        fields.append(F.struct(*parts))
    keep = [F.col(c) for c in group_cols]
    if with_rows:
        keep.append(F.col("test_rows"))
    return agg.select(*keep, F.explode(F.array(*fields)).alias("_m")).select(*group_cols, *(
        ["test_rows"] if with_rows else []), "_m.*")


def mae_by_method(scored: DataFrame) -> DataFrame:
    """method, mae for the five methods."""
    agg = scored.agg(*_method_aggregates(False))
    return _unpivot(agg, [], False, False)


def mae_by_method_with_rows(scored: DataFrame) -> DataFrame:
    """method, test_rows, mae for the five methods."""
    agg = scored.agg(F.count(F.lit(1)).alias("test_rows"), *_method_aggregates(False))
    return _unpivot(agg, [], False, True).select("method", "test_rows", "mae")


def mae_by_group(scored: DataFrame, group_cols: list[str], with_bias: bool = False) -> DataFrame:
    """Per group and method: test_rows, mae (and bias = mean signed error)."""
    agg = scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("test_rows"),
                                          *_method_aggregates(with_bias))
    out = _unpivot(agg, group_cols, with_bias, True)
    cols = ["method", *group_cols, "test_rows", "mae"] + (["bias"] if with_bias else [])
    return out.select(*cols)
