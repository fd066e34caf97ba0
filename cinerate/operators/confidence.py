"""How much the difference between two predictors' errors may owe to chance.

Viewers are drawn anew with replacement, many times, and each draw brings all test rows of a viewer. Because only sums
matter, viewers are first dealt into ``GROUPS`` groups by a hash, and groups are drawn instead: with few viewers almost
every one has a group of their own, and with many the sums of groups vary just as those of viewers do. The groups are a
small table whatever the number of rows; the resamples are spread over tasks, and each has its own seed, so that the
result does not depend on the order of rows or on which task runs twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.operators.predict import METHODS, PREDICTION_COLUMNS

GROUPS = 1 << 14
RESAMPLES = 4000


def error_differences(scored: DataFrame, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """``method, other_method, difference, low, high`` for each pair of methods.

    ``scored`` has ``user_id, rating`` and the five predictions. ``difference`` is the first method's mean absolute error
    less the other's; 95 % of the resamples lie between ``low`` and ``high``. All three are NULL without test rows.
    """
    names = sorted(METHODS)
    errors = (F.sum(F.abs(F.col(PREDICTION_COLUMNS[name]) - F.col("rating"))).alias(name) for name in names)
    groups = scored.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("group")).agg(F.count(F.lit(1)).alias("rows"), *errors)
    sums = np.array([tuple(r) for r in groups.select("group", "rows", *names).collect()], float).reshape(-1, 2 + len(names))
    sums = sums[np.argsort(sums[:, 0]), 1:]  # at most GROUPS rows
    pairs = list(combinations(range(len(names)), 2))

    def differences(drawn: np.ndarray) -> list[float]:
        means = drawn[1:] / drawn[0]
        return [float(means[a] - means[b]) for a, b in pairs]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [differences(np.bincount(np.random.default_rng((seed, i)).integers(0, len(sums), len(sums)), minlength=len(sums)) @ sums)
                    for i in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["differences"])

    spark = scored.sparkSession
    exact = differences(sums.sum(0)) if len(sums) else [None] * len(pairs)
    named = spark.createDataFrame([(i, names[a], names[b], exact[i]) for i, (a, b) in enumerate(pairs)],
                                  "pair int, method string, other_method string, difference double")
    drawn = spark.range(resamples if len(sums) else 0).mapInArrow(draw, "differences array<double>").select(
        F.posexplode("differences").alias("pair", "drawn"))
    ends = drawn.groupBy("pair").agg(F.percentile("drawn", F.lit(0.025)).alias("low"), F.percentile("drawn", F.lit(0.975)).alias("high"))
    return named.join(ends, "pair", "left").select("method", "other_method", "difference", "low", "high")
