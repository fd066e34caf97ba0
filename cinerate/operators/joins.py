"""Joining many rows to a per-key lookup table when one key may hold a large share of the rows.

A lookup table (per-user means, per-item deviations, titles) has one row per
key, while the rows joined to it may concentrate on a few keys: one title or
one viewer can hold a third of all ratings. In a shuffled join every row of
such a key lands in one task. Spark's adaptive skew handling cannot split it
here, because the lookup side is usually an aggregate that keeps the
partitioning of its own shuffle, so the join has no second shuffle to
rebalance.

``lookup_join`` spreads each hot key explicitly. A key is hot when it has
more than ``target_rows`` rows; it then gets ``ceil(rows / target_rows)``
salts. Each of its rows takes the salt ``hash(row) mod salts`` (a function of
the row, so a re-run task salts identically) and its lookup row is copied
once per salt; the join is on (key, salt). The list of hot keys is broadcast
to both sides, so it holds the ``MOST_HOT_KEYS`` largest at most, whatever
the data; a key left out then holds less than 1 / ``MOST_HOT_KEYS`` of all
rows and is joined like any other. Keys under the target get salt 0, and when
no key is hot the join is an ordinary one on (key, 0). Rows with a NULL key
match nothing and are spread over all tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task should handle at most; more are spread over several tasks.
TARGET_ROWS_PER_TASK = 2_000_000

# Keys that are spread at most: some megabytes when broadcast.
MOST_HOT_KEYS = 100_000

SALT = "_salt"
SALTS = "_salts"
COUNT = "_key_rows"


def key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key (a partial/final aggregation, so a hot key costs one partial row per task)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def hot_keys(counts: DataFrame, keys: list[str], count_col: str = COUNT,
             target_rows: int | None = None) -> DataFrame:
    """Keys with more than ``target_rows`` rows, the largest if there are many, and the number of salts each gets."""
    target_rows = target_rows or TARGET_ROWS_PER_TASK
    return counts.where(F.col(count_col) > F.lit(target_rows)).select(
        *keys, F.ceil(F.col(count_col) / F.lit(target_rows)).cast("int").alias(SALTS)).orderBy(
        F.col(SALTS).desc(), *keys).limit(MOST_HOT_KEYS)


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left",
                counts: DataFrame | None = None, count_col: str = COUNT,
                target_rows: int | None = None, tasks: int | None = None) -> DataFrame:
    """``rows`` joined to ``lookup`` (one row per key) on ``keys``, spreading hot keys over several tasks.

    ``counts`` may supply the number of rows per key when it is already
    known (for example a per-user rating count); otherwise it is counted.
    ``tasks`` fixes the number of tasks, for callers whose next step needs much
    memory for each row; without it Spark chooses by the rows' bytes alone.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if counts is None:
        counts = key_counts(rows, keys)
        count_col = COUNT
    hot = F.broadcast(hot_keys(counts.select(*keys, count_col), keys, count_col, target_rows))
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    no_key = reduce(or_, [F.col(c).isNull() for c in keys])
    salted_rows = rows.join(hot, keys, "left").withColumn(
        SALT, F.when(no_key, F.pmod(row_hash, F.lit(1 << 20)).cast("int")).when(F.col(SALTS).isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, F.col(SALTS)).cast("int"))).drop(SALTS)
    salted_lookup = lookup.join(hot, keys, "left").withColumn(
        SALT, F.explode(F.when(F.col(SALTS).isNull(), F.array(F.lit(0)))
                        .otherwise(F.sequence(F.lit(0), F.col(SALTS) - 1)))).drop(SALTS)
    if tasks:
        salted_rows, salted_lookup = (side.repartition(tasks, *keys, SALT) for side in (salted_rows, salted_lookup))
    return salted_rows.join(salted_lookup, keys + [SALT], how).drop(SALT)
