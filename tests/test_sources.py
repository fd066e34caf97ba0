"""Text readers, JSON reports and versioned tables: round trips and malformed input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinerate.plans import statistics, timing
from cinerate.sources.reports import read_report
from cinerate.sources.text import read_personal, read_ratings_text, write_personal_text, write_ratings_text
from cinerate.sources.versioned import committed_versions, read_all_versions, read_current, read_keyed, write_version
from tests.conftest import data_dir


def _lines(spark, folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_ratings_text_round_trip(spark, scratch):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.01"), "ratings.parquet")).where(
        "rating between 1 and 5").select("user_id", "item_id", "rating")
    path = os.path.join(scratch, "ratings_txt")
    write_ratings_text(rows, path)
    back = read_ratings_text(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_ratings_text_accepts_padding_and_extra_fields(spark, scratch):
    path = _lines(spark, scratch, ["1\t2\t3\t881250949", " 4 \t 5 \t 2.5 \r", "6\t7\t5\tx\ty"])
    assert sorted(map(tuple, read_ratings_text(spark, path).collect())) == [(1, 2, 3.0), (4, 5, 2.5), (6, 7, 5.0)]


@pytest.mark.parametrize("bad", ["1\t2", "x\t2\t3", "1\t2\tNaN", "1,2,3", "1\t2\t6"])
def test_ratings_text_rejects_malformed(spark, scratch, bad):
    path = _lines(spark, scratch, ["1\t2\t3", bad])
    with pytest.raises(Exception, match="malformed rating line"):
        read_ratings_text(spark, path).count()


def test_personal_file(spark, scratch):
    path = _lines(spark, scratch, ["1,A,5", "2,B,", "3,C", '4,"D, The",2', "5,E,-999"])
    got = {r["item_id"]: (r["title"], r["rating"]) for r in read_personal(spark, path).collect()}
    assert got == {1: ("A", 5.0), 2: ("B", None), 3: ("C", None), 4: ("D, The", 2.0), 5: ("E", None)}


def test_personal_file_rejects_unquoted_comma(spark, scratch):
    path = _lines(spark, scratch, ["1,A,5", "5,E, The (1994),"])
    with pytest.raises(Exception, match="malformed catalogue line"):
        read_personal(spark, path).count()


def test_personal_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, 'Say "Hi", there', 4.0), (2, "Plain", None)],
                                 "item_id bigint, title string, rating double")
    path = os.path.join(scratch, "personal")
    write_personal_text(rows, path)
    assert sorted(map(tuple, read_personal(spark, path).collect())) == sorted(map(tuple, rows.collect()))


def test_statistics_report_round_trip(spark, scratch):
    report = os.path.join(scratch, "report")
    stats = statistics.rating_statistics(spark, data_dir("sf0.01"), report_path=report).first()
    statistics.rating_statistics(spark, data_dir("sf0.01"), report_path=report)
    assert len(committed_versions(spark, report)) == 2
    schema = statistics.nested_report(statistics.rating_statistics(spark, data_dir("sf0.01"))).schema
    back = read_report(spark, report, schema).first()
    assert back["global_mean"] == pytest.approx(stats["global_mean"])
    assert back["users"]["close_ratio"] == pytest.approx(stats["users_close_ratio"])
    assert back["items"]["all_close"] == stats["items_all_close"]


def test_timing_report_written(spark, scratch):
    report = os.path.join(scratch, "timing")
    rows = timing.predictor_timing_report(spark, data_dir("sf0.01"), report_path=report).count()
    assert read_current(spark, report, fmt="json").count() == rows


def test_versioned_write_keeps_old_versions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_version(spark.range(3), path)
    write_version(spark.range(5), path)
    assert read_current(spark, path).count() == 5
    assert len(committed_versions(spark, path)) == 2
    # A replayed batch id leaves the committed version as it was.
    write_version(spark.range(7).withColumn("x", F.lit(1)), path, version=1)
    write_version(spark.range(9).withColumn("x", F.lit(1)), path, version=1)
    assert spark.read.parquet(os.path.join(path, "version=1", "attempt=0")).count() == 7


def test_failed_attempt_is_skipped_and_nothing_is_deleted(spark, scratch):
    path = os.path.join(scratch, "log")
    write_version(spark.range(3), path, version=0)
    # Simulate an attempt of version 1 that died before committing.
    broken = os.path.join(path, "version=1", "attempt=0")
    spark.range(100).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    write_version(spark.range(5), path, version=1)
    assert os.path.isdir(broken)
    log = read_all_versions(spark, path)
    assert log.count() == 8
    assert sorted(r["version"] for r in log.select("version").distinct().collect()) == [0, 1]


def test_a_keyed_table_of_one_version_is_read_without_a_merge(spark, scratch):
    path = f"{scratch}/keyed"
    write_version(spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (None, 4.0)], "key long, value double"), path)
    one = read_keyed(spark, path, ["key"])
    assert sorted(map(tuple, one.collect())) == [(1, 1.0), (1, 2.0), (2, 3.0)]
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    write_version(spark.createDataFrame([(1, 5.0)], "key long, value double"), path)
    assert sorted(map(tuple, read_keyed(spark, path, ["key"]).collect())) == [(1, 5.0), (2, 3.0)]
