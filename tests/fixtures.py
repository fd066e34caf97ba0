"""Small hand-made tables written as a data folder, for exact expected values."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from cinerate.sources.tables import SCHEMAS

BASE = dt.datetime(2020, 1, 1, 12, 0, 0)


def rating_rows(triples, start=0):
    """(user, item, rating[, minutes]) to full rows with distinct times."""
    out = []
    for i, t in enumerate(triples):
        minutes = t[3] if len(t) > 3 else start + i
        at = BASE + dt.timedelta(minutes=minutes)
        out.append((t[0], t[1], t[2], at, at + dt.timedelta(seconds=30)))
    return out


def write_folder(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples in schema order) as ``<name>.parquet`` in ``folder``."""
    defaults = {
        "ratings": [], "heldout_ratings": [], "movies": [], "viewers": [],
        "rating_lines": [], "profile_lines": [], "method_timings": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# The ten training ratings of the hand example: global mean 16/5.
TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 1.0),
         (2, 1, 5.0), (2, 2, 4.0), (2, 4, 3.0),
         (3, 2, 1.0), (3, 3, 2.0), (3, 4, 3.0),
         (4, 3, 5.0)]

# Test rows: zero, negative and positive deviation, a cold item, zero scale, a user mean at the bound.
TEST = [(1, 4, 4.0), (2, 3, 2.0), (2, 9, 4.0), (3, 1, 5.0), (4, 1, 4.0), (4, 2, 3.0)]
