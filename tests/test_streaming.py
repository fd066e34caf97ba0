"""Streaming jobs: multi-batch runs, a stop and restart, and agreement with batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cinerate.plans import ingestion, prediction, statistics
from cinerate.plans.sql_answers import load
from cinerate.sources.tables import read_table
from cinerate.streaming import feeds, incremental, monitor
from tests.compare import assert_same_rows, run_sql
from tests.conftest import data_dir
from tests.streams import deliver, stage_files

SF = "sf0.01"


def _restartable(spark, scratch, table, order_by, job, parts=6, first=3, **kw):
    """Stage ``table`` as files, run the job on the first ones, then on all with the same work folder."""
    folder = data_dir(SF)
    files = stage_files(read_table(spark, folder, table), os.path.join(scratch, "staged"), parts, order_by)
    inbox = os.path.join(scratch, "inbox")
    work = os.path.join(scratch, "work")
    deliver(files[:first], inbox)
    job(spark, folder, work_dir=work, source=inbox, max_files_per_trigger=2, **kw).collect()
    deliver(files[first:], inbox)
    return job(spark, folder, work_dir=work, source=inbox, max_files_per_trigger=2, **kw)


def test_clean_ratings_stream_restart(spark, scratch):
    out = _restartable(spark, scratch, "ratings", "received_at", feeds.stream_clean_ratings)
    assert_same_rows(out, data_dir(SF), load("clean_ratings"))


def test_global_stats_stream(spark, scratch):
    out = _restartable(spark, scratch, "ratings", "received_at", feeds.stream_global_stats)
    expected = statistics.global_mean(spark, data_dir(SF)).first()
    got = out.first()
    assert got["ratings"] == expected["ratings"]
    assert abs(got["global_mean"] - expected["global_mean"]) < 1e-9


LATEST_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, received_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5) WHERE rn = 1
"""


def test_latest_rating_upsert_ignores_late_older_rows(spark, scratch):
    # Deliver in rated_at order reversed by arrival: newest files first, so older ratings arrive late.
    folder = data_dir(SF)
    files = stage_files(read_table(spark, folder, "ratings"), os.path.join(scratch, "staged"), 5, "rated_at")
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    deliver(files[3:], inbox)
    feeds.stream_latest_rating_upsert(spark, folder, work_dir=work, source=inbox).collect()
    deliver(files[:3], inbox)
    out = feeds.stream_latest_rating_upsert(spark, folder, work_dir=work, source=inbox, max_files_per_trigger=1)
    assert_same_rows(out, folder, LATEST_SQL)


DAILY_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS ratings, count(DISTINCT user_id) AS users,
       avg(rating) AS mean_rating
FROM v GROUP BY 1
"""


def test_daily_counts_with_late_rows(spark, scratch):
    out = _restartable(spark, scratch, "ratings", "received_at", feeds.stream_daily_rating_counts)
    assert_same_rows(out, data_dir(SF), DAILY_SQL)


def test_hourly_watermark_drops_rows_behind_the_watermark(spark, scratch):
    # Made-up feed rows, delivered in three files.
    def rows(*specs):
        return spark.createDataFrame(
            [(1, 1, 3.0, ts, ts) for ts in specs],
            "user_id bigint, item_id bigint, rating double, rated_at string, received_at string",
        ).select("user_id", "item_id", "rating", F.to_timestamp("rated_at").alias("rated_at"),
                 F.to_timestamp("received_at").alias("received_at"))
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    batches = [rows("2020-01-01 10:05:00", "2020-01-01 10:20:00"),
               rows("2020-01-01 12:30:00"),
               rows("2020-01-01 10:40:00", "2020-01-01 14:10:00")]
    for i, b in enumerate(batches):
        b.coalesce(1).write.parquet(os.path.join(scratch, f"f{i}"))
        deliver([os.path.join(scratch, f"f{i}", f) for f in os.listdir(os.path.join(scratch, f"f{i}"))
                 if f.endswith(".parquet")], inbox)
        out = feeds.stream_hourly_counts_watermark(spark, "unused", work_dir=work, source=inbox, lateness="1 hour")
    got = {r["window_start"].hour: r["ratings"] for r in out.collect()}
    # 10:00 closed when the watermark reached 11:30; the 10:40 row came after and is dropped.
    assert got[10] == 2
    assert got[12] == 1
    assert 14 not in got


def test_heldout_monitor_equals_batch_evaluation(spark, scratch):
    out = _restartable(spark, scratch, "heldout_ratings", "received_at", monitor.stream_heldout_mae_monitor,
                       parts=4, first=2)
    batch = {r["method"]: r["mae"] for r in prediction.evaluate_predictors(spark, data_dir(SF)).collect()}
    cols, rows = run_sql(data_dir(SF), "SELECT count(*) FROM (SELECT DISTINCT * FROM heldout_ratings "
                                       "WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 1 AND 5)")
    for r in out.collect():
        assert abs(r["mae"] - batch[r["method"]]) < 1e-9
        assert r["test_rows"] == rows[0][0]


def test_incremental_refresh_resumes_and_matches(spark, scratch):
    folder = data_dir(SF)
    store, report = os.path.join(scratch, "store"), os.path.join(scratch, "report")
    ratings = read_table(spark, folder, "ratings")
    ends = incremental.closed_increment_ends(ratings)
    for end in ends[:3]:
        incremental.merge_closed_days(ratings, store, end)
    # A rerun of an increment already merged changes nothing.
    incremental.merge_closed_days(ratings, store, ends[2])
    out = incremental.incremental_statistics_refresh(spark, folder, store_path=store, report_path=report)
    assert_same_rows(out, folder, load("rating_statistics"))


def test_quarantine_ingest_rerun_adds_nothing(spark, scratch):
    folder = data_dir(SF)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    once = ingestion.ingest_rating_lines_quarantine(spark, folder, table, quarantine).count()
    twice = ingestion.ingest_rating_lines_quarantine(spark, folder, table, quarantine).count()
    assert once == twice


def test_upsert_logs_compact_without_changing_results(spark, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 2)
    folder = data_dir(SF)
    files = stage_files(read_table(spark, folder, "ratings"), os.path.join(scratch, "staged"), 7, "received_at")
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    deliver(files, inbox)
    out = feeds.stream_item_means_upsert(spark, folder, work_dir=work, source=inbox, max_files_per_trigger=1)
    assert os.path.isdir(os.path.join(work, "table", "_bases", "base=4"))
    assert_same_rows(out, folder, load("item_means"))
    daily = feeds.stream_daily_rating_counts(spark, folder, work_dir=os.path.join(scratch, "daily"), source=inbox,
                                             max_files_per_trigger=1)
    assert_same_rows(daily, folder, DAILY_SQL)
