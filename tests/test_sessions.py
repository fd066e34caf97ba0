"""Sittings from a feed that arrives in any order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinerate.sources.tables import SCHEMAS, read_table
from cinerate.streaming.sessions import RATING_SESSIONS_SQL, rating_sessions
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import BASE, rating_rows
from tests.streams import deliver, stage_files


def test_sessions_are_the_same_for_any_order_and_restart(spark, scratch):
    folder = data_dir("sf0.01")
    shuffled = read_table(spark, folder, "ratings").withColumn("order", F.xxhash64("item_id", "rated_at"))
    files = stage_files(shuffled, os.path.join(scratch, "staged"), 5, "order")
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    for arriving in (files[:3], files[3:4], files[4:], files[:0]):
        deliver(arriving, inbox)
        found = rating_sessions(spark, folder, work, inbox, max_files_per_trigger=1)
    assert_same_rows(found, folder, RATING_SESSIONS_SQL)


def test_a_late_rating_joins_two_sittings(spark, scratch):
    """Ratings made up for the test: minutes 29 and 59 are just too far apart, until one of minute 58 arrives."""
    inbox, work = f"{scratch}/inbox", f"{scratch}/work"

    def arrive(rows):
        spark.createDataFrame(rating_rows(rows), SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(inbox)
        found = rating_sessions(spark, "", work, inbox).withColumn("begin", F.unix_seconds("started_at")).collect()
        begin = spark.createDataFrame([(BASE,)], "at timestamp").select(F.unix_seconds("at")).first()[0]
        return sorted((r.user_id, (r.begin - begin) // 60, r.ratings, r.items, r.mean_rating) for r in found)

    assert arrive([(1, 1, 5.0, 0), (1, 2, 3.0, 59), (2, 1, 4.0, 7)]) == [(1, 0, 1, 1, 5.0), (1, 59, 1, 1, 3.0), (2, 7, 1, 1, 4.0)]
    assert arrive([(1, 1, 1.0, 29), (1, 2, 3.0, 59)]) == [(1, 0, 2, 1, 3.0), (1, 59, 1, 1, 3.0), (2, 7, 1, 1, 4.0)]
    assert arrive([(1, 3, 3.0, 58), (1, 3, 9.0, 80)]) == [(1, 0, 4, 3, 3.0), (2, 7, 1, 1, 4.0)]
