"""Random train/test split of the valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.plans.inputs import train_rows

TEST_SHARE = 0.2
SEED = 5

_UNIT = float(2 ** 53)


def uniform_draw(columns: list[str], seed: int):
    """A pseudo-random number in [0, 1) from a seeded 64-bit hash of the row's columns.

    Unlike ``rand()``, the draw depends only on the row and the seed: a task
    re-run after a lost executor, or a different partitioning, gives every
    row the same draw again.
    """
    h = F.xxhash64(*[F.col(c) for c in columns], F.lit(seed))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def label_split(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Every row once, with split 'test' (probability ``test_share``) or 'train'.

    One seeded draw per row labels it, so the two parts are disjoint and
    complete by construction.
    """
    draw = uniform_draw(rows.columns, seed)
    return rows.withColumn("split", F.when(draw < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def random_split(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Distinct valid ratings labelled 'test' (20%) or 'train' (80%) with seed 5."""
    return label_split(train_rows(spark, data_dir), test_share, seed)
